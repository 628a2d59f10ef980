"""An inverted trigram index with Boolean search, implemented in pure Spark SQL.

Posting lists are stored as one bitmap per block of 64 document ids. This distributes very common
trigrams across blocks and lets posting lists be intersected with bitwise operators.
"""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    struct,
    try_element_at,
)

from podtally.llm.corpus import doc_id
from podtally.llm.trigram_query import Query
from podtally.operators.columns import with_columns_no_pushdown

# Up to this many trigrams, a substring search for each is cheaper than extracting all trigrams.
_FEW_TRIGRAMS = 256


def posting_id() -> Column:
    """Return a document's id in the index. Id collisions only add false-positive candidates."""
    return coalesce(doc_id(), lit(0)).alias("posting_id")


def build_trigram_postings(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build (``trigram``, ``block``, ``bitmap``) postings from the lower-cased texts.

    A persisted index should include all trigrams. If the queries are known in advance, pass their
    trigrams as ``vocabulary`` to index only those, making the index far smaller than the text.
    """
    text = col("lowered")
    trigrams = array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))
    if vocabulary is not None:
        targets = lit(sorted(vocabulary)).cast("array<string>")
        matches = F.filter(targets, lambda trigram: text.contains(trigram))
        trigrams = (
            matches
            if len(vocabulary) <= _FEW_TRIGRAMS
            else array_intersect(trigrams, targets)
        )
    return (
        with_columns_no_pushdown(
            docs.select(posting_id(), "text"), lowered=lower("text")
        )
        .select("posting_id", explode_outer(trigrams).alias("trigram"))
        .filter("trigram IS NOT NULL")
        .groupBy("trigram", expr("posting_id >> 6 AS block"))
        .agg(expr("bit_or(1L << int(posting_id & 63)) AS bitmap"))
    )


def search(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``posting_id`` matching any query, with the matching query names as ``hits``."""
    trigrams = sorted(set().union(*(query.trigrams for query in queries.values())))
    posting_lists = map_from_entries(collect_list(struct("trigram", "bitmap"))).alias(
        "lists"
    )
    query_results = [
        struct(lit(name).alias("name"), _query_bitmap(query).alias("bitmap"))
        for name, query in queries.items()
    ]
    return (
        postings.filter(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(posting_lists)
        .select("block", array(*query_results).alias("answers"))
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .selectExpr(
            "(block << 6) | bit AS posting_id",
            "filter(answers, answer -> getbit(answer.bitmap, bit) = 1).name AS hits",
        )
        .filter("size(hits) > 0")
    )


def _query_bitmap(query: Query | str) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at("lists", lit(query)), lit(0).cast("long"))
    bitmaps = map(_query_bitmap, query.terms)
    return reduce(
        lambda acc, x: acc.bitwiseAND(x) if query.needs_all else acc.bitwiseOR(x),
        bitmaps,
    )
