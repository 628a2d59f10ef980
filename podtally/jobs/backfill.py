"""Date-partitioned download records that can be backfilled with a new rule list."""

import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from podtally.functions.times import utc_day
from podtally.operators.downloads import (
    as_download_records,
    find_downloads,
    filter_valid_timestamps,
)
from podtally.operators.players import RuleList
from podtally.schemas import DOWNLOAD_FIELDS
from podtally.sources.folders import Location, claim_output_path

_ARCHIVE_SCHEMA = ", ".join(
    f"{name} string" for name in (*DOWNLOAD_FIELDS, "rule_list")
)


class DownloadArchive:
    """Download records partitioned by UTC date and tagged with the rule list that produced them."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._days = Location(spark, claim_output_path(spark, base_dir, "downloads"))

    def read(self) -> DataFrame:
        """Read the stored records, including ``rule_list`` and ``download_day``."""
        return self._spark.read.schema(f"{_ARCHIVE_SCHEMA}, download_day date").parquet(
            self._days.path
        )

    def recount(
        self,
        events_df: DataFrame,
        rules: RuleList,
        rule_list_name: str,
        effective: datetime.date | None = None,
    ) -> None:
        """Recount and overwrite partitions from ``effective`` onward (all if None) using ``rules``.

        Earlier partitions are left unchanged. The new partitions do not depend on previous output,
        so the backfill is idempotent and safe to rerun after an interruption.
        """
        candidate_df = (
            _filter_with_lookback(events_df, effective) if effective else events_df
        )
        players = rules.for_traffic(candidate_df)
        if effective:
            events_df = filter_valid_timestamps(candidate_df).filter(
                utc_day("event_ts") >= effective
            )
        downloads_df = find_downloads(events_df, players).withColumns(
            {"rule_list": lit(rule_list_name), "download_day": utc_day("window_start")}
        )
        records_df = as_download_records(
            downloads_df, players, "rule_list", "download_day"
        )

        observation = Observation()
        (
            records_df.hint("rebalance", "download_day")
            .observe(
                observation,
                collect_set(col("download_day").cast("string")).alias("days"),
            )
            .write.partitionBy("download_day")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self._days.path, mode="overwrite")
        )
        for day in set(self._days.values("download_day=")) - set(
            observation.get["days"]
        ):
            if not effective or day >= effective.isoformat():
                stale_partition = self._days / f"download_day={day}"
                records_df.drop("download_day").limit(0).write.parquet(
                    stale_partition.path, mode="overwrite"
                )


def _filter_with_lookback(events_df: DataFrame, day: datetime.date) -> DataFrame:
    # A UTC offset shifts the date by at most one day. Comparing strings allows predicate pushdown.
    return events_df.filter(
        col("event_time") >= (day - datetime.timedelta(days=1)).isoformat()
    )
