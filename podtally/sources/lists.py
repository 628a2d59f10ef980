"""Readers for the published reference lists: user agent rules and datacenter IP ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, posexplode

from podtally.functions.text import CSV_ESCAPE_OPTIONS

_RULE_ENTRIES = (
    "array<struct<user_agents: array<string>, app: string, device: string, os: string,"
    " bot: boolean, description: string>>"
)
RANGE_COLUMNS = (
    "range_start string, range_end string, owner_name string, owner_url string"
)


def read_agent_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read player and bot rules from a JSON array file. ``rule_no`` is the 1-based position."""
    entries = from_json("value", _RULE_ENTRIES, {"mode": "FAILFAST"})
    return (
        spark.read.text(path, wholetext=True)
        .select(posexplode(entries).alias("position", "entry"))
        .select((col("position") + 1).cast("long").alias("rule_no"), "entry.*")
    )


def read_datacenter_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Read IP ranges from a headerless CSV file of start, end, owner name and owner URL."""
    return spark.read.csv(path, RANGE_COLUMNS, **CSV_ESCAPE_OPTIONS)
