"""Counts of download records: in total, by hour, and by any of their fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, grouping, lit, when

from podtally.functions.times import HOUR, format_time, window_start
from podtally.operators.downloads import with_event_ts


def count_total(records: DataFrame) -> DataFrame:
    """Return the total download count, or an empty DataFrame if there are no downloads."""
    return records.agg(count("*").alias("downloads")).filter("downloads > 0")


def count_by(records: DataFrame, attribute: str) -> DataFrame:
    """Count all-time downloads grouped by one column, such as ``app`` or ``episode_id``."""
    return records.groupBy(attribute).agg(count("*").alias("downloads"))


def count_by_attributes(records: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count all-time downloads per value of each given column in a single pass."""
    return (
        records.unpivot([], list(attributes), "attribute", "attribute_value")
        .groupBy("attribute", "attribute_value")
        .agg(count("*").alias("downloads"))
    )


def count_by_hour(records: DataFrame, offset: int | None = 0) -> DataFrame:
    """Count downloads per 24-hour window and UTC hour.

    If ``offset`` is not a whole hour, one hour per day spans two windows and produces two rows.
    """
    return (
        _with_window_and_hour(records, offset)
        .groupBy("window_start", "hour_start")
        .agg(count("*").alias("downloads"))
        .withColumns(
            {name: format_time(name) for name in ("window_start", "hour_start")}
        )
    )


def build_report_lines(
    records: DataFrame, offset: int | Column | None = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Build all four reports as ``(report, label, downloads)`` rows in a single pass.

    The reports are ``count``, ``hourly``, ``episodes`` and ``apps``. They are computed separately
    for each group of the ``by`` columns.
    """
    breakdowns = [[], ["window_start", "hour_start"], ["episode_id"], ["app"]]
    report = (
        when(grouping("hour_start") == 0, "hourly")
        .when(grouping("episode_id") == 0, "episodes")
        .when(grouping("app") == 0, "apps")
        .otherwise("count")
    )
    label = coalesce(format_time("hour_start"), "episode_id", "app", lit(""))
    return (
        _with_window_and_hour(records, offset)
        .groupingSets(
            [[*by, *columns] for columns in breakdowns], *by, *sum(breakdowns, [])
        )
        .agg(report.alias("report"), count("*").alias("downloads"))
        .filter("downloads > 0")
        .select(*by, "report", label.alias("label"), "downloads")
    )


def _with_window_and_hour(records: DataFrame, offset: int | Column | None) -> DataFrame:
    return with_event_ts(records).withColumns(
        {
            "window_start": window_start("event_ts", offset=offset),
            "hour_start": window_start("event_ts", HOUR),
        }
    )
