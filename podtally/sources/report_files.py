"""The four report files: ``count.txt``, ``hourly.csv``, ``episodes.csv`` and ``apps.csv``."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract, when

from podtally.functions.text import CSV_ESCAPE_OPTIONS, quote_csv_field, null_to_empty
from podtally.sources.folders import Location, WorkFolder

REPORT_FILES = {
    "count": "count.txt",
    "hourly": "hourly.csv",
    "episodes": "episodes.csv",
    "apps": "apps.csv",
}


def write_reports(df: DataFrame, folder: str) -> None:
    """Write ``(report, label, downloads)`` rows as one headerless file per report.

    Lines are sorted, and a report with no rows produces an empty file. Each file is published
    atomically, replacing any previous version.
    """
    _write_report_sets(df.withColumn("report_set", lit(0)), folder, {0: folder})


def write_source_reports(df: DataFrame, folder: str, source_ids: Iterable[int]) -> None:
    """Write the four reports for each source to its ``source_id=`` partition folder."""
    target_paths = {
        source_id: f"{folder}/source_id={source_id}" for source_id in source_ids
    }
    _write_report_sets(
        df.withColumnRenamed("source_id", "report_set"), folder, target_paths
    )


def _write_report_sets(
    df: DataFrame, folder: str, target_paths: Mapping[int, str]
) -> None:
    spark = df.sparkSession
    label = when(col("report") != "count", quote_csv_field(col("label")))
    with WorkFolder(Location(spark, folder), "_reports") as staging_folder:
        # Each file is written by a single task, so aggregation happens before this final shuffle.
        (
            df.select(
                concat_ws("_", "report", "report_set").alias("file"),
                concat_ws(",", label, "downloads").alias("line"),
            )
            .repartition("file")
            .sortWithinPartitions("file", "line")
            .write.partitionBy("file")
            .option("maxRecordsPerFile", 0)
            .text((staging_folder / "parts").path, compression="none")
        )
        for report_set, target_path in target_paths.items():
            for report, file_name in REPORT_FILES.items():
                partition_folder = staging_folder / f"parts/file={report}_{report_set}"
                output_file = Location(spark, target_path) / file_name
                part_suffixes = partition_folder.values("part-")
                if part_suffixes:
                    (partition_folder / f"part-{part_suffixes[0]}").publish_as(
                        output_file
                    )
                else:
                    output_file.write_empty_file()


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the four reports in ``folder`` as ``(report, label, downloads)`` rows."""
    return _read_report_sets(spark, folder).drop("file_path")


def read_source_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read every source's reports as ``(source_id, report, label, downloads)`` rows."""
    if not Location(spark, folder).values("source_id="):
        return spark.read.csv(
            [], "source_id long, report string, label string, downloads long"
        )
    source_id = regexp_extract("file_path", r"source_id=(-?\d+)/[^/]+$", 1).cast("long")
    df = _read_report_sets(spark, f"{folder}/source_id=*")
    return df.select(source_id.alias("source_id"), "report", "label", "downloads")


def _read_report_sets(spark: SparkSession, path_glob: str) -> DataFrame:
    def read_report(report: str, file_name: str) -> DataFrame:
        has_labels = report != "count"
        schema = "label string, downloads long" if has_labels else "downloads long"
        df = spark.read.csv(
            f"{path_glob}/{file_name}",
            schema,
            multiLine=True,
            lineSep="\n",
            **CSV_ESCAPE_OPTIONS,
        )
        return df.select(
            lit(report).alias("report"),
            (null_to_empty("label") if has_labels else lit("")).alias("label"),
            "downloads",
            "_metadata.file_path",
        )

    return reduce(
        DataFrame.union, (read_report(*entry) for entry in REPORT_FILES.items())
    )
