"""An event store partitioned by event date, with redelivered events deduplicated."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from podtally.functions.times import format_time, utc_day
from podtally.operators.downloads import with_event_ts
from podtally.schemas import EVENT_FIELDS
from podtally.sources.folders import claim_output_path
from podtally.sources.tables import EVENT_COLUMNS, TABLE_SCHEMAS, write_table

_STORE_SCHEMA = f"{EVENT_COLUMNS}, copies long, first_delivered string, event_day date"


class EventStore:
    """Stores unique events in ``<base_dir>/events`` and bad rows in ``<base_dir>/quarantine``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._events = claim_output_path(spark, base_dir, "events")
        self._quarantine = claim_output_path(spark, base_dir, "quarantine")

    def rewrite(self, raw_df: DataFrame) -> None:
        """Overwrite the store with deduplicated events, comparing timestamps by parsed value."""
        parsed_df = with_event_ts(raw_df)
        write_table(
            parsed_df.filter("event_ts IS NULL").drop("event_ts"), self._quarantine
        )
        (
            parsed_df.filter("event_ts IS NOT NULL")
            .groupBy(
                *[name for name in EVENT_FIELDS if name != "event_time"], "event_ts"
            )
            .agg(
                count("*").alias("copies"), F.min("delivered_at").alias("delivered_at")
            )
            .withColumn("event_day", utc_day("event_ts"))
            .hint("rebalance", "event_day")
            .withColumn("event_time", format_time("event_ts"))
            .withColumn("first_delivered", format_time("delivered_at"))
            .select(*EVENT_FIELDS, "copies", "first_delivered", "event_day")
            .write.partitionBy("event_day")
            .option("partitionOverwriteMode", "static")
            .parquet(self._events, mode="overwrite")
        )

    def read(
        self,
        start_date: datetime.date | None = None,
        end_date: datetime.date | None = None,
    ) -> DataFrame:
        """Read events in an inclusive date range, pruning all other partitions."""
        events_df = self._spark.read.schema(_STORE_SCHEMA).parquet(self._events)
        if start_date:
            events_df = events_df.filter(col("event_day") >= start_date)
        if end_date:
            events_df = events_df.filter(col("event_day") <= end_date)
        return events_df.select(*EVENT_FIELDS, "event_day", "copies", "first_delivered")

    def quarantined(self) -> DataFrame:
        """Read the raw rows that were quarantined for having an invalid timestamp."""
        return self._spark.read.schema(TABLE_SCHEMAS["request_events"]).parquet(
            self._quarantine
        )
