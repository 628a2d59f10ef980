"""SparkSession helpers with settings tuned for these jobs.

The library gives the same results in any session. These settings only affect performance.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
_JVM_THROUGHPUT_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and memory settings to ``spark-submit``."""
    builder = SparkSession.builder.appName("podtally")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_local_session(
    cores: int | str = "*",
    memory: str = "4g",
    partitions: int = 8,
    checkpoints: str | None = None,
) -> SparkSession:
    """Get or create a local session with the JVM tuned for throughput.

    ``checkpoints`` is the checkpoint directory, which defaults to one under the warehouse.
    """
    return get_session(
        {
            **({"spark.checkpoint.dir": checkpoints} if checkpoints else {}),
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": f"-Xms{memory} {_JVM_THROUGHPUT_OPTIONS}",
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.ui.showConsoleProgress": "false",
        }
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not set in the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
