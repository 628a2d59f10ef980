"""Input table schemas and helpers for reading and writing Parquet tables."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from podtally.session import temporary_settings, get_unset_defaults
from podtally.sources.folders import Location
from podtally.sources.lists import RANGE_COLUMNS

EVENT_COLUMNS = (
    "encoded_ip string, user_agent string, http_method string, event_time string,"
    " episode_id string, byte_range_start int, byte_range_end int"
)
_RULE_COLUMNS = (
    "rule_no long, user_agents array<string>, app string, device string, os string,"
    " bot boolean, description string"
)

# Timestamps are stored in UTC without a time zone. Declaring timestamp_ltz reads them as instants.
TABLE_SCHEMAS = {
    "request_events": f"{EVENT_COLUMNS}, delivered_at timestamp_ltz",
    "access_log": (
        "request_id long, ip_address string, user_agent string, http_method string,"
        " started_at string, enclosure_url string, byte_range_start string,"
        " byte_range_end string, country string, region_code string"
    ),
    "log_uploads": (
        "upload_id long, source_id long, file_name string, file_format string,"
        " received_at timestamp_ltz, body string"
    ),
    "log_sources": (
        "source_id long, source_name string, window_offset int,"
        " mappings array<struct<raw_key: string, target_field: string>>"
    ),
    "agent_rules": _RULE_COLUMNS,
    "agent_rules_next": _RULE_COLUMNS,
    "datacenter_ranges": RANGE_COLUMNS,
    "episode_catalog": (
        "episode_id string, show_id long, title string, published_at timestamp_ltz,"
        " file_bytes long, duration_seconds int"
    ),
    "dashboard_claims": (
        "claim_id long, show_id long, claim_day date, claimed_downloads long,"
        " reported_at timestamp_ltz"
    ),
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, path: str, table_name: str, **options: str | int
) -> DataFrame:
    """Stream the Parquet files arriving under ``path``, using the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return reader.options(recursiveFileLookup=True, **options).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the number of file listing tasks. By default, Spark starts one per folder."""
    max_tasks = str(2 * spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": max_tasks}
    return temporary_settings(spark, get_unset_defaults(spark, settings))


def pack_small_files(spark: SparkSession) -> AbstractContextManager:
    """Temporarily lower the 4 MiB default open cost so a task can read hundreds of small files."""
    settings = {"spark.sql.files.openCostInBytes": str(64 * 1024)}
    return temporary_settings(spark, get_unset_defaults(spark, settings))


def read_or_empty(table: Location, schema: str) -> DataFrame:
    """Read a Parquet table in schema column order, or return an empty DataFrame if it is absent."""
    paths = [table.path] if table.exists() else []
    return (
        table.spark.read.schema(schema)
        .parquet(*paths)
        .select(StructType.fromDDL(schema).names)
    )


def repartition_if_needed(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan across all cores if its partitions would use at most half of them.

    Input splits are based on compressed size, and log text compresses so well that a small table
    can be expensive to process. Large tables are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *key_cols)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )
