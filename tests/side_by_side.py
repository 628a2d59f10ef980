"""Run small queries concurrently, since query planning dominates their runtime."""

from concurrent.futures import ThreadPoolExecutor


def run_selected_queries(request, spark, queries, folder, spark_conf=None):
    """Run the ``name`` query of each selected test in the class, each in its own SparkSession.

    Returns a completed future of rows per query name, so each failure surfaces in its own test.
    """

    def run_query(name):
        session = spark.newSession()
        for key, value in (spark_conf or {}).items():
            session.conf.set(key, value)
        return queries[name](session, folder).collect()

    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in reversed(query_names)}
