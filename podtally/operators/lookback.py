"""Match each request to other user agents seen at the same IP address within a lookback window.

A generic system player does not identify its app, but the app often makes its own request
seconds earlier. Time is split into buckets (the ``cell`` columns) as long as the lookback. Each
sighting is replicated to its own bucket and the next, so a request only needs to join one
bucket, and a high-traffic gateway is spread across one group per bucket.

Times are compared in whole seconds. Both bounds are exclusive: gaps of zero seconds and of
exactly the lookback do not match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from podtally.functions.requests import has_generic_agent
from podtally.operators.columns import with_columns_no_pushdown
from podtally.operators.downloads import find_downloads, filter_valid_timestamps
from podtally.operators.joins import Lookup, join_lookup, join_salted, join_skewed
from podtally.operators.players import UNKNOWN, Players
from podtally.sources.scratch import stage_to_parquet

LOOKBACK_SECONDS = 300

# Matching is partitioned into segments of this many buckets, so few sightings are replicated.
_CELLS_PER_SEGMENT = 12


def get_sightings(events: DataFrame) -> DataFrame:
    """Return the encoded IP, user agent and ``unix_time`` of each event with a valid timestamp."""
    unix_time = unix_seconds("event_ts").alias("unix_time")
    return filter_valid_timestamps(events).select("encoded_ip", "user_agent", unix_time)


def time_bucket(lookback: int) -> Column:
    """Return the index of the time bucket containing ``unix_time``."""
    return expr(f"floor(unix_time / {lookback})")


def explode_lookback_buckets(lookback: int) -> Column:
    """Explode a row into the two buckets whose requests can look back to ``unix_time``."""
    return explode(array(time_bucket(lookback), time_bucket(lookback) + 1))


def with_earlier_agents(
    events: DataFrame, lookback: int = LOOKBACK_SECONDS, task_rows: int = 50_000
) -> DataFrame:
    """Add the ``ip_user_agents`` array, newest first, to each event with a valid timestamp.

    The array has one ``(user_agent, unix_time)`` per event from the same IP in the lookback
    window whose agent is neither generic nor the event's own. Buckets with more than
    ``task_rows`` events are salted to spread them across tasks.
    """
    requests = (
        filter_valid_timestamps(events)
        .select(*events.columns, unix_seconds("event_ts").alias("unix_time"))
        .withColumn("_cell", time_bucket(lookback))
    )
    joined = join_salted(
        requests,
        _collect_sightings_by_bucket(events, lookback),
        ["encoded_ip", "_cell"],
        "left",
        ways=_estimate_tasks_per_bucket(events, lookback, task_rows),
        condition=expr("_sole_agent IS NULL OR _sole_agent <> user_agent"),
    )
    bucket_offset = f"int(pmod(unix_time, {lookback}))"
    start = f"_newer[{bucket_offset} + {lookback}]"
    end = f"_newer[{bucket_offset} + 1]"
    slice_sql = f"if(_newer IS NULL, _seen, slice(_seen, {start} + 1, {end} - {start}))"
    entries_sql = f"""flatten(transform(
        filter(_near, seen ->
            unix_time - seen.unix_time BETWEEN 1 AND {lookback - 1}
            AND seen.user_agent <> user_agent),
        seen -> array_repeat(struct(seen.user_agent, seen.unix_time), int(seen.copies))))"""
    return with_columns_no_pushdown(joined, _near=expr(slice_sql)).select(
        *events.columns,
        expr(f"coalesce({entries_sql}, array())").alias("ip_user_agents"),
    )


def _estimate_tasks_per_bucket(
    events: DataFrame, lookback: int, task_rows: int
) -> DataFrame:
    """Estimate the tasks needed per IP and bucket. Sampling about 50 rows per task is enough."""
    fraction = min(50 / task_rows, 1.0)
    return (
        get_sightings(events.sample(fraction, seed=0))
        .groupBy("encoded_ip", time_bucket(lookback).alias("_cell"))
        .agg(ceil(count("*") / (fraction * task_rows)).alias("ways"))
    )


def _collect_sightings_by_bucket(events: DataFrame, lookback: int) -> DataFrame:
    """Collect the non-generic sightings in range of each IP and bucket (``_seen``), newest first.

    Duplicates are collapsed into a count, so a crawler burst adds one entry per second and a
    bucket is not much larger than the arrays built from it. Two helper columns avoid a full scan
    per request: ``_sole_agent`` is set if the bucket has only one agent, and for large buckets
    ``_newer`` holds the number of entries at or after each second in range, found by binary search.
    """
    entry = struct("unix_time", "user_agent", "copies")
    return (
        get_sightings(events.filter(~has_generic_agent()))
        .groupBy("encoded_ip", "user_agent", "unix_time")
        .agg(count("*").alias("copies"))
        .withColumn("_cell", explode_lookback_buckets(lookback))
        .groupBy("encoded_ip", "_cell")
        .agg(sort_array(collect_list(entry), asc=False).alias("_seen"))
        .selectExpr(
            "*",
            "if(size(array_distinct(_seen.user_agent)) = 1, _seen[0].user_agent, NULL)"
            " AS _sole_agent",
            f"""if(size(_seen) <= {2 * lookback}, NULL, transform(
                sequence((_cell - 1) * {lookback}, (_cell + 1) * {lookback}),
                since -> aggregate(
                    sequence(int(log2(size(_seen))) + 1, 0), 0,
                    (found, bit) -> if(
                        get(_seen, found + (1 << bit) - 1).unix_time >= since,
                        found + (1 << bit), found)))) AS _newer""",
        )
    )


def find_generic_downloads(
    events: DataFrame,
    rules: Players,
    lookback: int = LOOKBACK_SECONDS,
    **aggregates: Column,
) -> DataFrame:
    """Return the downloads of generic agents, each with its ``candidates``, smallest gap first.

    A candidate is a known, non-bot app seen at the same IP before the download, stored as
    ``(gap_seconds, app)`` with that app's smallest gap. Candidates are computed once per IP and
    second, so the work per bucket is bounded by its length and the apps in the rule list.
    """
    players = rules.for_traffic(events)
    downloads = find_downloads(
        events.filter(has_generic_agent()), players, **aggregates
    )
    downloads = stage_to_parquet(
        downloads.withColumn("unix_time", unix_seconds("first_ts")), "generic"
    )
    known_apps = players.attach(
        events.filter(~has_generic_agent()), "app", "bot"
    ).filter(~col("bot") & (col("app") != UNKNOWN))
    app_sightings = (
        filter_valid_timestamps(known_apps)
        .select("encoded_ip", "app", unix_seconds("event_ts").alias("unix_time"))
        .distinct()
        .withColumn("cell", time_bucket(lookback))
        .withColumnRenamed("unix_time", "seen_at")
    )
    # Downloads are the smaller side of this join, so replicate them to two buckets instead.
    candidates = (
        downloads.select("encoded_ip", "unix_time")
        .distinct()
        .withColumn(
            "cell", explode(array(time_bucket(lookback) - 1, time_bucket(lookback)))
        )
        .join(app_sightings, ["encoded_ip", "cell"])
        .filter(f"unix_time - seen_at BETWEEN 1 AND {lookback - 1}")
        .groupBy("encoded_ip", "unix_time", "app")
        .agg(expr("int(min(unix_time - seen_at))").alias("gap_seconds"))
        .groupBy("encoded_ip", "unix_time")
        .agg(sort_array(collect_list(struct("gap_seconds", "app"))).alias("candidates"))
    )
    return (
        join_skewed(downloads, candidates, ["encoded_ip", "unix_time"], "left")
        .withColumn("candidates", coalesce("candidates", array()))
        .drop("unix_time")
    )


def find_latest_matches(
    sightings: DataFrame,
    lookback: int = LOOKBACK_SECONDS,
    is_new: Column | None = None,
    task_rows: int = 50_000,
) -> DataFrame:
    """Match each generic sighting to the latest non-generic one in its lookback window.

    Adds ``earlier_agent``, ``earlier_time`` and the distinct count ``other_agents``. To avoid a
    pairwise join, a running count is incremented when an agent enters the window and decremented
    when it leaves. With ``is_new``, matches unaffected by new sightings may be omitted.

    Sightings are shuffled once, by IP and time segment (``stretch``). Segments with more than
    about ``task_rows`` rows are split across tasks. Sampling detects them and never affects results.
    """
    segment_seconds = _CELLS_PER_SEGMENT * lookback
    range_end = col("unix_time") + when(has_generic_agent(), 0).otherwise(lookback - 1)
    segments = explode(
        sequence(time_bucket(segment_seconds), floor(range_end / segment_seconds))
    )
    flagged = sightings.withColumn("is_new", lit(True) if is_new is None else is_new)
    segmented = flagged.dropna(subset=["encoded_ip", "user_agent"]).withColumn(
        "stretch", segments
    )
    segment_key = ["encoded_ip", "stretch"]
    fraction = min(50 / task_rows, 1.0)
    sampled = sightings.sample(fraction, seed=0).groupBy(
        "encoded_ip", time_bucket(segment_seconds).alias("stretch")
    )
    hot_keys = Lookup.of_result(
        sampled.count().filter(col("count") > fraction * task_rows)
    )
    columns = [*sightings.columns, "earlier_agent", "earlier_time", "other_agents"]
    if hot_keys.is_empty:
        return _match_by_sweep(segmented, lookback).select(columns)
    regular, skewed = (
        join_lookup(segmented, hot_keys, segment_key, how)
        for how in ("left_anti", "left_semi")
    )
    skewed_matches = _match_by_aggregation(skewed.select(sightings.columns), lookback)
    return (
        _match_by_sweep(regular, lookback).select(columns).unionByName(skewed_matches)
    )


def _match_by_sweep(segmented: DataFrame, lookback: int) -> DataFrame:
    """Find matches with a single sweep-line pass over the sightings of each IP and segment."""
    agent_window = Window.partitionBy("encoded_ip", "stretch", "user_agent").orderBy(
        "unix_time"
    )
    expires_at = least(
        col("unix_time") + lookback, lead("unix_time").over(agent_window) + 1
    )
    query_point = expr("array(struct(unix_time AS second, 0 AS step))")
    interval_endpoints = expr(
        "array(struct(unix_time + 1 AS second, 1 AS step), struct(until AS second, -1 AS step))"
    )
    running_window = Window.partitionBy("encoded_ip", "stretch").orderBy("second")
    running_aggs = {
        "other_agents": "sum(step)",
        "newest": "max(if(step = 1, struct(unix_time, user_agent), NULL))",
        "last_new": "max(if(is_new, unix_time, NULL))",
    }
    return (
        segmented.repartition("encoded_ip", "stretch")
        .withColumn("until", expires_at)
        .select(
            "*",
            inline(
                when(has_generic_agent(), query_point).otherwise(interval_endpoints)
            ),
        )
        .withColumns(
            {name: expr(sql).over(running_window) for name, sql in running_aggs.items()}
        )
        .filter(f"step = 0 AND other_agents > 0 AND last_new > unix_time - {lookback}")
        .selectExpr(
            "*",
            "newest.user_agent AS earlier_agent",
            "newest.unix_time AS earlier_time",
        )
    )


def _match_by_aggregation(sightings: DataFrame, lookback: int) -> DataFrame:
    """Find matches using several shuffles that reduce each bucket to at most one row per second."""
    generic_sightings = sightings.filter(has_generic_agent())
    agent_window = Window.partitionBy("encoded_ip", "cell", "user_agent").orderBy(
        "unix_time"
    )
    expires_at = least(
        col("unix_time") + lookback, lead("unix_time").over(agent_window) + 1
    )
    interval_endpoints = (
        sightings.filter(~has_generic_agent())
        .withColumn("cell", explode_lookback_buckets(lookback))
        .withColumn("until", expires_at)
        .selectExpr(
            "encoded_ip",
            "cell",
            "stack(2, unix_time + 1, 1, struct(unix_time, user_agent), until, -1, NULL)"
            " AS (second, step, sighting)",
        )
        .filter(f"second < (cell + 1) * {lookback}")
    )
    query_points = generic_sightings.select(
        "encoded_ip",
        time_bucket(lookback).alias("cell"),
        col("unix_time").alias("second"),
        lit(True).alias("asked"),
    )
    running_window = Window.partitionBy("encoded_ip", "cell").orderBy("second")
    matches_by_second = (
        interval_endpoints.unionByName(query_points, allowMissingColumns=True)
        .groupBy("encoded_ip", "cell", "second")
        .agg(
            F.sum("step").alias("step"),
            F.max("sighting").alias("sighting"),
            bool_or("asked").alias("asked"),
        )
        .withColumns(
            {
                "other_agents": F.sum("step").over(running_window),
                "newest": F.max("sighting").over(running_window),
            }
        )
        .filter("asked AND other_agents > 0")
        .selectExpr(
            "encoded_ip",
            "second AS unix_time",
            "newest.user_agent AS earlier_agent",
            "newest.unix_time AS earlier_time",
            "other_agents",
        )
    )
    return join_skewed(
        generic_sightings, matches_by_second, ["encoded_ip", "unix_time"]
    )
