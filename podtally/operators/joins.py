"""Join strategies for skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from podtally.sources.scratch import checkpoint_eagerly

BROADCAST_LIMIT_SETTING = "spark.podtally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return this package's broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size in bytes, erring on the high side."""
    terms = [f"{16 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            terms.append(f"4L * coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return expr(" + ".join(terms))


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with a measured upper bound on its size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of_table(cls, df: DataFrame) -> "Lookup":
        """Build a lookup from a DataFrame that is cheap to re-read, scanning it for its size."""
        return cls(df, df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0] or 0)

    @classmethod
    def of_result(cls, df: DataFrame) -> "Lookup":
        """Build a lookup by checkpointing a DataFrame, measuring its size in the same pass."""
        observation = Observation()
        checkpointed = checkpoint_eagerly(
            df.observe(observation, F.sum(estimate_row_bytes(df.schema)).alias("size"))
        )
        return cls(checkpointed, observation.get["size"] or 0)

    @property
    def is_empty(self) -> bool:
        return self.size == 0

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= get_broadcast_limit(self.rows.sparkSession)


def join_lookup(
    df: DataFrame,
    lookup: Lookup,
    on: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
) -> DataFrame:
    """Broadcast-join the lookup if it fits, otherwise fall back to a skew-aware shuffle join."""
    if lookup.fits_broadcast:
        return _join(df, broadcast(lookup.rows), on, how, condition)
    return join_skewed(df, lookup.rows, on, how, condition=condition)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
) -> DataFrame:
    """Join to a lookup of any size so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed partition only if both sides are shuffled for the join alone. A lookup
    that was just aggregated by the key, or a downstream aggregation by the key, would share
    its partitioning with the join and so pin a hot key to one task. Adding a hash of the key as
    an extra join column forces dedicated shuffles for the join.
    """
    key_hash = xxhash64(*on)
    df, lookup = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return _join(df, lookup, ["_key_hash", *on], how, condition).drop("_key_hash")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    ways: DataFrame,
    condition: Column | None = None,
) -> DataFrame:
    """Run :func:`join_skewed` on salted keys, with ``ways`` giving each key's bucket count.

    Use this when join cost is not proportional to shuffle size, which AQE uses to detect skew.
    ``ways`` may be an estimate: it affects load balancing but never the result.
    The lookup is never broadcast.
    """
    hot_keys = Lookup.of_result(
        ways.filter("ways > 1").selectExpr(*on, "int(ways) AS _ways")
    )
    if hot_keys.is_empty:
        return join_skewed(df, lookup.hint("merge"), on, how, condition=condition)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return join_lookup(side, hot_keys, on, "left").select(
            *side.columns, salt.alias("_salt")
        )

    # Hashing the partition ID spreads duplicate rows. Unlike a random salt, it is stable on retry.
    num_buckets = coalesce("_ways", lit(1))
    return join_skewed(
        add_salt(df, pmod(F.hash(spark_partition_id(), *df.columns), num_buckets)),
        add_salt(lookup, explode(sequence(lit(0), num_buckets - 1))).hint("merge"),
        [*on, "_salt"],
        how,
        condition=condition,
    ).drop("_salt")


def join_tiled(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    condition: Column | None = None,
    tile_rows: int = 512,
) -> DataFrame:
    """Run a many-to-many inner join, splitting large key groups into tiles that run in parallel.

    AQE detects skew by join input size, so it misses a small group with a large Cartesian
    product. Here each key gets a grid whose tiles hold about ``tile_rows`` rows from each side.
    A left row is replicated across one grid row, and a right row across one grid column.
    """
    tagged_keys = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    grid_sizes = Lookup.of_result(
        tagged_keys.groupBy(*on)
        .agg(
            expr(f"int(ceil(count_if(is_left) / {tile_rows}))").alias("_rows"),
            expr(f"int(ceil(count_if(NOT is_left) / {tile_rows}))").alias("_columns"),
        )
        .filter("least(_rows, _columns) > 0 AND greatest(_rows, _columns) > 1")
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        num_buckets, num_replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (hash_axis, replica_axis)
        )
        return join_lookup(df, grid_sizes, on, "left").select(
            *df.columns,
            pmod(F.hash(*df.columns), num_buckets).alias(hash_axis),
            explode(sequence(lit(0), num_replicas - 1)).alias(replica_axis),
        )

    # An explicit partition count stops AQE from coalescing the small tiles back into one task.
    tile_key = [*on, "_row", "_column"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _join(
        assign_tiles(left, "_row", "_column").repartition(num_partitions, *tile_key),
        assign_tiles(right, "_column", "_row")
        .repartition(num_partitions, *tile_key)
        .hint("merge"),
        tile_key,
        "inner",
        condition,
    ).drop("_row", "_column")


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Equi-join on shared keys and an optional condition, preserving the left column order."""
    right_aliases = {name: f"_right_{name}" for name in on}
    predicates = [col(name) == col(alias) for name, alias in right_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    join_condition = reduce(lambda acc, predicate: acc & predicate, predicates)
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
