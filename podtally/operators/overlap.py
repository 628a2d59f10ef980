"""Compute each show's exact top-k other shows by number of shared listeners.

A regular listener has only a few shows, so its show pairs are counted directly. A *wide*
(high-degree) listener, such as a generic player behind a carrier gateway, has nearly all shows,
so its pairs are never enumerated. Instead, each show stores its wide listeners as a bitset, and
a pair is scored by intersecting two bitsets only if it could reach the show's top k. Pruning
uses the prefix and positional filters of set-similarity joins (Xiao, Wang, Lin and Yu, WWW 2008).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    sort_array,
)

from podtally.operators.joins import Lookup, join_tiled, join_lookup, join_skewed
from podtally.schemas import LISTENER_KEY
from podtally.sources.scratch import checkpoint_eagerly

_PAIR_KEY = ["show_id", "other_show_id"]


def find_top_overlaps(
    audiences: DataFrame, top_k: int = 5, wide_threshold: int = 512
) -> DataFrame:
    """Return each show's ``top_k`` overlaps by ``shared`` listeners, breaking ties by lower ID.

    ``audiences`` is a materialized table of distinct listener-show pairs. Listeners with more than
    ``wide_threshold`` shows are treated as wide, which affects the algorithm but not the result.
    """
    wide_listeners = Lookup.of_result(
        audiences.groupBy(*LISTENER_KEY)
        .agg(count("*").alias("shows"))
        .filter(col("shows") > max(wide_threshold, top_k))
    )
    pairs = _count_pairs(
        join_lookup(audiences, wide_listeners, LISTENER_KEY, "left_anti")
    )
    if wide_listeners.is_empty:
        return _get_top_pairs(pairs, top_k)

    search = _WideListenerSearch(audiences, wide_listeners.rows, top_k)
    initial_scores = pairs.union(search.seeds().withColumn("shared", lit(0)))
    scored = search.score(
        initial_scores.groupBy(_PAIR_KEY).agg(F.sum("shared").alias("shared"))
    )
    top_pairs = checkpoint_eagerly(_get_top_pairs(scored, top_k))
    # Lower IDs win ties, so scoring them first tightens the threshold for the larger later tiers.
    for tier in range(search.tiers):
        candidates = search.challengers(top_pairs, tier).withColumn("shared", lit(0))
        # A candidate may already have a score that includes its regular listeners, so keep the max.
        combined = top_pairs.drop("place").unionByName(search.score(candidates))
        top_pairs = checkpoint_eagerly(
            _get_top_pairs(
                combined.groupBy(_PAIR_KEY).agg(F.max("shared").alias("shared")), top_k
            )
        )
    return top_pairs


def _count_pairs(regular_audiences: DataFrame) -> DataFrame:
    return (
        regular_audiences.groupBy(*LISTENER_KEY)
        .agg(sort_array(collect_list("show_id")).alias("shows"))
        .selectExpr("shows", "posexplode(shows) AS (at, low)")
        .selectExpr("low", "explode(slice(shows, at + 2, size(shows))) AS high")
        .groupBy("low", "high")
        .agg(count("*").alias("shared"))
        .selectExpr(
            "stack(2, low, high, high, low) AS (show_id, other_show_id)", "shared"
        )
    )


def _get_top_pairs(pairs: DataFrame, top_k: int) -> DataFrame:
    rank_window = Window.partitionBy("show_id").orderBy(desc("shared"), "other_show_id")
    return pairs.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_k
    )


class _WideListenerSearch:
    """Finds and scores the show pairs that could reach the top k through wide listeners.

    Wide listeners are indexed by ascending show count. A show's ``ceiling`` at a listener is the
    number of its wide listeners at or after that index. It is an upper bound on the wide listeners
    shared with any show for which that listener is the first in common.
    """

    def __init__(self, audiences: DataFrame, wide_listeners: DataFrame, top_k: int):
        self._places = top_k
        listener_index = Lookup.of_result(
            wide_listeners.orderBy("shows", *LISTENER_KEY).withColumn(
                "listener", monotonically_increasing_id()
            )
        )
        show_window = Window.partitionBy("show_id")
        suffix_window = show_window.orderBy(desc("word"))
        self._words = checkpoint_eagerly(
            join_lookup(audiences, listener_index, LISTENER_KEY)
            .groupBy("show_id", expr("listener div 64").alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(listener % 64)))").alias("bits"))
            .withColumn("degree", F.sum(bit_count("bits")).over(show_window))
            .withColumn("word_ceiling", F.sum(bit_count("bits")).over(suffix_window))
        )
        min_id, max_id, num_shows = self._words.agg(
            F.min("show_id"), F.max("show_id"), count_if(expr("word_ceiling = degree"))
        ).first()
        self.tiers = (num_shows.bit_length() + 5) // 6
        self._entries = (
            self._words.selectExpr("*", "explode(sequence(0, 63)) AS bit")
            .filter("getbit(bits, bit) = 1")
            .select(
                "show_id",
                "degree",
                expr("word * 64 + bit").alias("listener"),
                expr(
                    "word_ceiling - bit_count(bits) + bit_count(shiftrightunsigned(bits, bit))"
                ).alias("ceiling"),
                self._tier(min_id, max_id, num_shows).alias("tier"),
            )
        )

    def _tier(self, min_id: int, max_id: int, num_shows: int) -> Column:
        """Bucket shows into tiers by ascending ID, each about 64 times the size of the previous."""
        approx_rank = (col("show_id").cast("double") - min_id) * (
            num_shows / (max_id - min_id + 1)
        )
        return least(floor(log2(approx_rank + 1) / 6), lit(self.tiers - 1))

    def seeds(self) -> DataFrame:
        """Pair each show with the highest-degree shows of its wide listeners.

        This fills the show's top k, which sets an initial pruning threshold.
        """
        rank_window = Window.partitionBy("listener").orderBy(desc("degree"), "show_id")
        top_shows = (
            self._entries.withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= self._places + 1)
            .select("listener", col("show_id").alias("other_show_id"))
        )
        pairs = join_skewed(self._entries, top_shows, ["listener"])
        return pairs.filter("show_id <> other_show_id").select(_PAIR_KEY)

    def challengers(self, top_pairs: DataFrame, tier: int) -> DataFrame:
        """Return candidate pairs with a show in this tier that could outrank the k-th pair."""
        thresholds = top_pairs.filter(col("place") == self._places).selectExpr(
            "show_id", "shared AS bar", "other_show_id AS holder"
        )
        probes = join_skewed(
            self._entries, thresholds, ["show_id"], condition=expr("ceiling >= bar")
        )
        tier_entries = self._entries.filter(col("tier") == tier).selectExpr(
            "listener", "ceiling AS other_ceiling", "show_id AS other_show_id"
        )
        group_key = ["listener", "other_ceiling"]
        group_min_ids = tier_entries.groupBy(group_key).agg(
            F.min("other_show_id").alias("other_show_id")
        )
        can_outrank = expr(
            "least(ceiling, other_ceiling) + int(other_show_id < holder) > bar"
        )
        # Prune whole groups by their minimum show ID before expanding them into pairs.
        candidate_groups = checkpoint_eagerly(
            join_skewed(probes, group_min_ids, ["listener"], condition=can_outrank)
        )
        return (
            join_tiled(
                candidate_groups.drop("other_show_id"),
                tier_entries,
                group_key,
                condition=can_outrank,
            )
            .filter("show_id <> other_show_id")
            .select(_PAIR_KEY)
            .distinct()
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's common wide listeners to ``shared``, scanning the smaller bitset."""
        degrees = self._words.filter("word_ceiling = degree").select(
            "show_id", "degree"
        )
        for name in _PAIR_KEY:
            pairs = join_skewed(
                pairs, degrees.toDF(name, f"{name}_degree"), [name], "left"
            )
        show_is_smaller = (
            "coalesce(show_id_degree, 0) <= coalesce(other_show_id_degree, 0)"
        )
        oriented = pairs.selectExpr(
            *_PAIR_KEY,
            "shared",
            f"if({show_is_smaller}, show_id, other_show_id) AS smaller",
            f"if({show_is_smaller}, other_show_id, show_id) AS larger",
        )
        words = self._words.select("show_id", "word", "bits")
        oriented = join_skewed(
            oriented, words.toDF("smaller", "word", "bits"), ["smaller"], "left"
        )
        oriented = join_skewed(
            oriented, words.toDF("larger", "word", "mask"), ["larger", "word"], "left"
        )
        total = expr("max(shared) + coalesce(sum(bit_count(bits & mask)), 0)")
        return oriented.groupBy(_PAIR_KEY).agg(total.alias("shared"))
