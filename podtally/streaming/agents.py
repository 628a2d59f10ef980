"""Streaming jobs that track user agents sharing an IP address.

Both jobs match an event with others that may arrive any time before or after it. A streaming
self-join would hold a gateway's entire history under a single state key. Instead, each
micro-batch is pre-aggregated and appended to a table, and only affected results are recomputed.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    explode,
    floor,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from podtally.functions.requests import has_generic_agent
from podtally.functions.times import HOUR, utc_day
from podtally.operators.agent_pairs import (
    count_incremental_agent_pairs,
    count_requests_by_address_and_agent,
    symmetrise_pairs,
)
from podtally.operators.joins import join_skewed
from podtally.operators.lookback import (
    LOOKBACK_SECONDS,
    find_latest_matches,
    time_bucket,
    get_sightings,
)
from podtally.schemas import LISTENER_KEY
from podtally.sources.merged_table import MergedTable
from podtally.sources.scratch import checkpoint_eagerly, create_work_folder
from podtally.sources.tables import write_table
from podtally.streaming.job import StreamJob

_SIGHTING_COLUMNS = "encoded_ip string, user_agent string, unix_time long"

# Above these limits, a pushed-down filter costs more to evaluate than data skipping saves.
_MAX_PUSHDOWN_RANGES = 32
_MAX_PUSHDOWN_ADDRESSES = 1_000
# Semi-join pruning only pays off when stored sightings outnumber the batch by this factor.
_PRUNING_RATIO = 4


class LookbackStream(StreamJob):
    """Matches generic-player requests to agents seen at the same IP within the lookback window."""

    def __init__(
        self, spark: SparkSession, folder: str, lookback: int = LOOKBACK_SECONDS
    ):
        super().__init__(spark, folder)
        self._lookback = lookback
        self._seen = MergedTable(
            spark,
            f"{folder}/sightings",
            f"{_SIGHTING_COLUMNS}, day date",
            {},
            "day",
            "unix_time",
        )
        # Merging with max is safe: new events can only increase a match's time and agent count.
        self._matches = MergedTable(
            spark,
            f"{folder}/matches",
            f"{_SIGHTING_COLUMNS}, newest struct<earlier_time: long, earlier_agent: string>,"
            " other_agents long, day date",
            {"newest": F.max, "other_agents": F.max},
            day="day",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"matches": get_sightings(stream).writeStream.foreachBatch(self._match)}

    def result(self) -> DataFrame:
        return self._matches.read().select(
            "encoded_ip",
            "user_agent",
            "unix_time",
            "newest.earlier_agent",
            "newest.earlier_time",
            "other_agents",
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        day = utc_day(timestamp_seconds("unix_time"))
        latest = struct("earlier_time", "earlier_agent")
        with create_work_folder(self.spark, "sightings") as staging_folder:
            incoming = write_table(batch_df, staging_folder.path)
            existing = self._around(incoming).withColumn("arrived", lit(False))
            sightings = existing.unionByName(incoming.withColumn("arrived", lit(True)))
            matches = find_latest_matches(
                sightings, self._lookback, is_new=col("arrived")
            )
            self._matches.upsert(
                matches.withColumns({"newest": latest, "day": day}), batch_id
            )
            self._seen.upsert(incoming.withColumn("day", day), batch_id)

    def _around(self, incoming: DataFrame) -> DataFrame:
        """Return a superset of the stored sightings needed to recompute the affected matches."""
        bucket = time_bucket(self._lookback)
        last_bucket = when(has_generic_agent(), bucket).otherwise(bucket + 1)
        buckets = incoming.select(
            "encoded_ip", explode(sequence(bucket - 1, last_bucket)).alias("cell")
        )

        bounds = (
            col("cell") * self._lookback + offset for offset in (0, self._lookback - 1)
        )
        hour_range = sequence(*(floor(bound / HOUR) for bound in bounds))
        affected_hours = buckets.select(explode(hour_range).alias("hour"))
        day = utc_day(timestamp_seconds(col("hour") * HOUR)).cast("string")
        hours, days = affected_hours.agg(collect_set("hour"), collect_set(day)).first()
        existing = self._seen.deltas(set(days)).filter(
            _build_time_range_filter(sorted(hours))
        )
        if existing.count() <= _PRUNING_RATIO * incoming.count():
            return existing.drop("day")
        pruned = join_skewed(
            existing.withColumn("cell", bucket),
            buckets.distinct(),
            ["encoded_ip", "cell"],
            "left_semi",
        )
        return checkpoint_eagerly(pruned.drop("day", "cell"))


class AgentPairStream(StreamJob):
    """Maintains the event pair count for each pair of user agents that share an IP address."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._presence = MergedTable(
            spark,
            f"{folder}/presence",
            "encoded_ip string, user_agent string, requests long",
            {"requests": F.sum},
            cluster_by="encoded_ip",
        )
        self._pairs = MergedTable(
            spark,
            f"{folder}/pairs",
            "agent_a string, agent_b string, event_pairs long",
            {"event_pairs": F.sum},
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "pairs": stream.select(*LISTENER_KEY).writeStream.foreachBatch(self._count)
        }

    def result(self) -> DataFrame:
        return symmetrise_pairs(self._pairs.read())

    def _count(self, events: DataFrame, batch_id: int) -> None:
        # Commit the pairs first: they depend on the presence table as it was before this batch.
        batch_counts = checkpoint_eagerly(count_requests_by_address_and_agent(events))
        if not self._pairs.has_batch(batch_id):
            self._pairs.upsert(
                count_incremental_agent_pairs(
                    self._presence_around(batch_counts), batch_counts
                ),
                batch_id,
            )
        self._presence.upsert(batch_counts, batch_id, is_folded=True)

    def _presence_around(self, batch_counts: DataFrame) -> DataFrame:
        """Return the stored request counts, filtered to the batch's IP addresses if it has few.

        The address predicate lets Bloom filters skip most row groups.
        """
        existing = self._presence.deltas()
        if (
            batch_counts.agg(approx_count_distinct("encoded_ip")).first()[0]
            > _MAX_PUSHDOWN_ADDRESSES
        ):
            return existing
        addresses = batch_counts.agg(collect_set("encoded_ip")).first()[0]
        return existing.filter(col("encoded_ip").isin(addresses))


def _build_time_range_filter(hours: Sequence[int]) -> Column:
    """Build a ``unix_time`` range filter covering the sorted hours, excluding the widest gaps."""
    gaps = sorted(pairwise(hours), key=lambda gap: gap[0] - gap[1])[
        : _MAX_PUSHDOWN_RANGES - 1
    ]
    gap_bounds = (hour for gap in gaps if gap[1] > gap[0] + 1 for hour in gap)
    bounds = sorted([*hours[:1], *gap_bounds, *hours[-1:]])
    predicates = [
        col("unix_time").between(first_hour * HOUR, (last_hour + 1) * HOUR - 1)
        for first_hour, last_hour in zip(bounds[::2], bounds[1::2])
    ]
    return reduce(lambda acc, predicate: acc | predicate, predicates, lit(False))
