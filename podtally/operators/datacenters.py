"""Datacenter IP ranges, used to identify requests from servers rather than listeners."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftright, struct, when

from podtally.functions.addresses import ipv4_number, format_ipv4
from podtally.operators.columns import with_columns_no_pushdown
from podtally.operators.intervals import (
    split_into_blocks,
    merge_intervals,
    remove_overlaps,
)
from podtally.operators.joins import Lookup, join_lookup

_BLOCK_BITS = 16
_JOIN_COLUMN_ALIASES = {"block": "_block", "first": "_first", "last": "_last"}


class DatacenterList:
    """IP address lookup over a table of ``range_start``, ``range_end`` and ``owner_name``.

    Ranges are split at /16 boundaries, which turns the range join into a hash join on the block
    with a few comparisons per row. An address that is not valid IPv4 never matches.
    """

    def __init__(self, ranges: DataFrame):
        fault = (
            when(col("first").isNull(), "invalid_start")
            .when(col("last").isNull(), "invalid_end")
            .when(col("first") > col("last"), "reversed")
        )
        self._checked = with_columns_no_pushdown(
            ranges,
            first=ipv4_number(col("range_start")),
            last=ipv4_number(col("range_end")),
        ).withColumn("fault", fault)
        valid_ranges = self._checked.filter("fault IS NULL").select(
            "first",
            "last",
            col("first").alias("range_first"),
            (col("last") - col("first") + 1).alias("range_size"),
            coalesce("owner_name", lit("Unknown")).alias("owner_name"),
        )
        self._pieces = split_into_blocks(valid_ranges, _BLOCK_BITS)

    def unusable_rows(self) -> DataFrame:
        """Return the invalid ranges, with the reason in ``fault``."""
        return self._checked.filter("fault IS NOT NULL").drop("first", "last")

    def spans(self) -> DataFrame:
        """Merge overlapping and adjacent ranges into spans, counting the source rows of each."""
        range_start_flag = (col("first") == col("range_first")).cast("long")
        block_spans = merge_intervals(
            self._pieces.withColumn("rows", range_start_flag), ["block"], "rows"
        )
        # Only spans at a boundary can merge across blocks: at most two in each of 65,536 blocks.
        block_size = 2**_BLOCK_BITS
        at_boundary = (col("first") % block_size == 0) | (
            col("last") % block_size == block_size - 1
        )
        regrouped = block_spans.withColumn("block", when(~at_boundary, col("block")))
        return merge_intervals(regrouped, ["block"], "rows").select(
            format_ipv4("first").alias("first_address"),
            format_ipv4("last").alias("last_address"),
            (col("last") - col("first") + 1).alias("addresses"),
            col("rows").alias("source_rows"),
        )

    def mark_listed(self, df: DataFrame, ip_column: str = "ip") -> DataFrame:
        """Flag datacenter addresses in a boolean ``listed`` column. Supports streaming."""
        joined = _join_ranges(df, ip_column, self._disjoint, "left")
        flagged = joined.withColumn("listed", col("_first").isNotNull())
        return flagged.drop("_number", *_JOIN_COLUMN_ALIASES.values())

    def drop_listed(self, df: DataFrame, ip_column: str = "ip") -> DataFrame:
        """Drop rows whose address is in a datacenter range. Supports streaming."""
        return _join_ranges(df, ip_column, self._owned, "left_anti").drop(
            "_number", "_block"
        )

    def listed_with_owner(self, df: DataFrame, ip_column: str = "ip") -> DataFrame:
        """Return distinct datacenter rows with the narrowest matching range's ``owner_name``."""
        narrowest = F.min(struct("range_size", "owner_name"))
        return (
            _join_ranges(df, ip_column, self._owned, "inner")
            .groupBy(df.columns)
            .agg(narrowest["owner_name"].alias("owner_name"))
        )

    @cached_property
    def _owned(self) -> Lookup:
        return Lookup.of_table(self._pieces.withColumnsRenamed(_JOIN_COLUMN_ALIASES))

    @cached_property
    def _disjoint(self) -> Lookup:
        disjoint_ranges = remove_overlaps(
            self._pieces.select(*_JOIN_COLUMN_ALIASES), ["block"]
        )
        return Lookup.of_result(
            disjoint_ranges.withColumnsRenamed(_JOIN_COLUMN_ALIASES)
        )


def _join_ranges(df: DataFrame, ip_column: str, ranges: Lookup, how: str) -> DataFrame:
    parsed = with_columns_no_pushdown(df, _number=ipv4_number(col(ip_column)))
    return join_lookup(
        parsed.withColumn("_block", shiftright("_number", _BLOCK_BITS)),
        ranges,
        ["_block"],
        how,
        condition=expr("_first <= _number AND _number <= _last"),
    )
