"""Episode-level download reports: rankings, release curves, spikes and audio coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from podtally.functions.requests import is_full_file_request
from podtally.functions.times import DAY, HOUR, MICROS, format_time, window_start
from podtally.operators.catalog import with_catalog
from podtally.operators.downloads import audio_fetches, daily_downloads, find_downloads
from podtally.operators.intervals import split_into_blocks, remove_overlaps
from podtally.operators.joins import Lookup, join_lookup, join_skewed
from podtally.operators.players import Players
from podtally.schemas import DOWNLOAD_KEY
from podtally.sources.scratch import checkpoint_eagerly

_BYTE_BLOCK_BITS = 22
# Assign several salted episode buckets to each task to keep task sizes balanced.
_PARTS_PER_TASK = 4
# A download with its episode's size. ``lot``, a hash of the key, comes first to speed up sorts.
_SIZED_DOWNLOAD_COLUMNS = [
    "lot",
    *DOWNLOAD_KEY,
    "download_day",
    "file_bytes",
    "duration_seconds",
]


def count_daily_episode_downloads(events: DataFrame, rules: Players) -> DataFrame:
    """Count downloads per episode and UTC day."""
    return (
        daily_downloads(events, rules)
        .groupBy("episode_id", "download_day")
        .agg(count("*").alias("downloads"))
    )


def rank_daily_episodes(
    events: DataFrame, rules: Players, top_n: int = 10
) -> DataFrame:
    """Return each day's top episodes by downloads, with their overall rank on the previous day.

    To avoid ranking a full day, the previous rank is one plus the number of episodes ahead.
    """
    counts = checkpoint_eagerly(count_daily_episode_downloads(events, rules))
    by_day = Window.partitionBy("download_day").orderBy(desc("downloads"), "episode_id")
    ranked = counts.withColumn("place", row_number().over(by_day)).filter(
        col("place") <= top_n
    )
    previous_counts = counts.select(
        date_add("download_day", 1).alias("download_day"),
        "episode_id",
        col("downloads").alias("own_downloads"),
    )
    join_keys = ["download_day", "episode_id"]
    previous_for_top = join_skewed(
        previous_counts, ranked.select(join_keys), join_keys, "left_semi"
    )
    previous_ranks = (
        join_skewed(
            previous_counts.toDF("download_day", "rival_id", "rival_downloads"),
            previous_for_top,
            ["download_day"],
            condition=expr(
                "rival_downloads + int(rival_id <= episode_id) > own_downloads"
            ),
        )
        .groupBy(join_keys)
        .agg(count("*").cast("int").alias("previous_place"))
    )
    return ranked.join(previous_ranks, join_keys, "left").select(
        "download_day", "place", "episode_id", "downloads", "previous_place"
    )


def compute_release_curve(
    events: DataFrame, rules: Players, catalog: DataFrame
) -> DataFrame:
    """Count each episode's downloads by whole days since release, with a running total."""
    released = catalog.filter("published_at IS NOT NULL")
    age = floor(
        (unix_micros("first_ts") - unix_micros("published_at")) / (DAY * MICROS)
    )
    by_age = Window.partitionBy("episode_id").orderBy("age_days")
    return (
        with_catalog(find_downloads(events, rules), released, "show_id", "published_at")
        .groupBy("episode_id", age.cast("int").alias("age_days"), "show_id")
        .agg(count("*").alias("downloads"))
        .withColumn("cumulative", F.sum("downloads").over(by_age))
    )


def detect_spikes(
    events: DataFrame,
    rules: Players,
    min_downloads: int = 10,
    factor: int = 20,
    history_hours: int = 168,
) -> DataFrame:
    """Find hours when an episode's downloads reach ``factor`` times its trailing hourly mean."""
    trailing_window = (
        Window.partitionBy("episode_id")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-history_hours * HOUR, -HOUR)
    )
    downloads = find_downloads(events, rules).withColumn(
        "hour_start", window_start("first_ts", HOUR)
    )
    hourly_keys = ["episode_id", "hour_start"]
    spikes = (
        downloads.groupBy(hourly_keys)
        .agg(count("*").alias("downloads"))
        .withColumn(
            "prior_downloads", zeroifnull(F.sum("downloads").over(trailing_window))
        )
        .filter(col("downloads") >= min_downloads)
        .filter(col("downloads") * history_hours >= col("prior_downloads") * factor)
    )
    return (
        join_skewed(downloads, spikes, hourly_keys)
        .groupBy(spikes.columns)
        .agg(
            count_distinct("encoded_ip").alias("addresses"),
            count_distinct("user_agent").alias("agents"),
        )
        .withColumn("hour_start", format_time("hour_start"))
    )


def compute_audio_coverage(
    events: DataFrame,
    rules: Players,
    catalog: DataFrame,
    min_seconds: int = 60,
    task_rows: int = 200_000,
) -> DataFrame:
    """Count each episode's downloads, and those covering ``min_seconds`` of audio or the full file.

    The coverage metrics are null for an episode without a positive size and duration.

    Each task processes about ``task_rows`` requests regardless of input size. Sampling identifies
    the skewed episodes and downloads that need splitting. Neither affects the result.
    """
    is_measurable = expr("file_bytes > 0 AND duration_seconds > 0")
    file_bytes = when(is_measurable, col("file_bytes")).alias("file_bytes")
    episode_sizes = catalog.select("episode_id", file_bytes, "duration_seconds")
    players = rules.for_traffic(events)
    rows_per_bucket = task_rows / _PARTS_PER_TASK
    sample_fraction = min(50 / rows_per_bucket, 1.0)
    fetches, sample = (
        audio_fetches(df, players).withColumn(
            "lot", xxhash64(*DOWNLOAD_KEY, "download_day")
        )
        for df in (events, events.sample(sample_fraction, seed=0))
    )
    sample = checkpoint_eagerly(sample.select("episode_id", "lot"))
    num_buckets = ceil(count("*") / (sample_fraction * rows_per_bucket)).alias("parts")
    hot_episodes, hot_downloads = (
        Lookup.of_result(sample.groupBy(key).agg(num_buckets).filter("parts > 1"))
        for key in ("episode_id", "lot")
    )
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max((events.count() + catalog.count()) // task_rows, parallelism)
    if hot_downloads.is_empty:
        downloads = _compute_coverage_by_episode(
            fetches, episode_sizes, hot_episodes, num_partitions
        )
    else:
        regular, skewed = (
            join_lookup(fetches, hot_downloads, ["lot"], how)
            for how in ("left_anti", "left_semi")
        )
        downloads = _compute_coverage_by_episode(
            regular, episode_sizes, hot_episodes, num_partitions
        )
        downloads = downloads.union(_compute_coverage_by_block(skewed, episode_sizes))
    metrics = {
        "one_minute": "count_if(covered = file_bytes OR cast(covered AS decimal(20))"
        f" * duration_seconds >= cast(file_bytes AS decimal(20)) * {min_seconds})",
        "complete": "count_if(covered = file_bytes)",
        "covered_bytes": "sum(covered)",
    }
    return (
        downloads.groupBy("episode_id", "file_bytes")
        .agg(
            count("*").alias("downloads"),
            *[
                when(col("file_bytes").isNotNull(), expr(agg_expr)).alias(name)
                for name, agg_expr in metrics.items()
            ],
        )
        .drop("file_bytes")
    )


def _compute_coverage_by_episode(
    fetches: DataFrame,
    episode_sizes: DataFrame,
    hot_episodes: Lookup,
    num_partitions: int,
) -> DataFrame:
    """Compute coverage in one shuffle by episode, salting hot episodes by download hash."""
    num_buckets = coalesce("parts", lit(1))
    join_keys = ["episode_id", "part"]

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = join_lookup(df, hot_episodes, ["episode_id"], "left").withColumn(
            "part", salt
        )
        return salted.drop("parts").repartition(num_partitions, *join_keys)

    salted_sizes = repartition_with_salt(
        episode_sizes, explode(sequence(lit(0), num_buckets - 1))
    ).hint("shuffle_hash")
    ranges = _with_byte_ranges(
        repartition_with_salt(fetches, pmod("lot", num_buckets)).join(
            salted_sizes, join_keys
        )
    )
    group_keys = [*_SIZED_DOWNLOAD_COLUMNS, "part"]
    return _sum_covered_bytes(remove_overlaps(ranges, group_keys), group_keys)


def _compute_coverage_by_block(
    fetches: DataFrame, episode_sizes: DataFrame
) -> DataFrame:
    """Compute coverage in 4 MiB blocks, keeping one row per start offset.

    This bounds the size of each sort regardless of how many requests a download has.
    """
    ranges = _with_byte_ranges(
        with_catalog(fetches, episode_sizes, "file_bytes", "duration_seconds")
    )
    block_ranges = (
        split_into_blocks(ranges, _BYTE_BLOCK_BITS)
        .groupBy(*_SIZED_DOWNLOAD_COLUMNS, "block", "first")
        .agg(F.max("last").alias("last"))
    )
    return _sum_covered_bytes(
        remove_overlaps(block_ranges, [*_SIZED_DOWNLOAD_COLUMNS, "block"]),
        _SIZED_DOWNLOAD_COLUMNS,
    )


def _with_byte_ranges(fetches: DataFrame) -> DataFrame:
    """Add the ``first`` and ``last`` byte offsets of each fetch, clamped to the file size."""
    first = expr("greatest(least(byte_range_start, byte_range_end), 0L)")
    last = expr("least(greatest(byte_range_start, byte_range_end), file_bytes - 1)")
    is_full = is_full_file_request() | ((first == 0) & (last == col("file_bytes") - 1))
    is_partial = ~is_full & (first <= last) & col("file_bytes").isNotNull()
    # Full and empty fetches need no range merging, so they use sentinel offsets -1 and -2.
    return fetches.select(
        "*",
        when(is_partial, first).when(is_full, -1).otherwise(-2).alias("first"),
        when(is_partial, last).when(is_full, -1).otherwise(-2).alias("last"),
    )


def _sum_covered_bytes(disjoint_ranges: DataFrame, group_keys: list[str]) -> DataFrame:
    """Sum the ``covered`` bytes per download, keeping the episode ID, size and duration."""
    covered = (
        "if(bool_or(first = -1), file_bytes, sum(if(first < 0, 0, last - first + 1)))"
    )
    by_download = disjoint_ranges.groupBy(group_keys).agg(
        expr(covered).alias("covered")
    )
    return by_download.select("episode_id", "file_bytes", "duration_seconds", "covered")
