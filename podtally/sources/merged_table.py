"""A merge-on-read Parquet table that applies each batch of changes exactly once, by batch ID."""

import json
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    from_json,
    lit,
    try_element_at,
)
from pyspark.sql.types import StructType

from podtally.sources.folders import Location, claim_output_path
from podtally.sources.tables import limit_listing_parallelism

# Manifest key for tables that are not partitioned by day.
_ALL_DAYS = "all"
_ROW_GROUP_BYTES = 16 * 1024 * 1024


@dataclass
class _Manifest:
    """Tracks the committed batch IDs and each day's active delta folders (slots).

    ``slots`` maps each folder to its compaction level. ``resting`` lists the folders replaced by
    the day's last compaction, which are retained because a reader may still be using them.
    """

    batches_below: int = 0
    later_batches: list[int] = field(default_factory=list)
    slots: dict[str, dict[str, int]] = field(default_factory=dict)
    resting: dict[str, list[str]] = field(default_factory=dict)

    def has_batch(self, batch_id: int) -> bool:
        return 0 <= batch_id < self.batches_below or batch_id in self.later_batches

    def add_batch(self, batch_id: int) -> None:
        self.later_batches.append(batch_id)
        while self.batches_below in self.later_batches:
            self.later_batches.remove(self.batches_below)
            self.batches_below += 1

    def free_slot(self, day: str) -> str:
        used_slots = {*self.slots.get(day, ()), *self.resting.get(day, ())}
        return next(slot for slot in map(str, count()) if slot not in used_slots)


class MergedTable:
    """Appends each batch as a delta and merges the deltas on read.

    ``aggregations`` maps each value column to an aggregate such as ``F.sum`` or ``F.min``; the
    other columns form the key. A batch writes only its own rows. When a day has ``fan_in`` deltas
    at one level, they are compacted into one delta at the next level, so write amplification is
    logarithmic. Files are sorted by ``cluster_by``, so filters on it can skip most of the data.

    Writes always go to an unused folder and are committed by atomically replacing the manifest.
    A failure leaves at most an orphaned folder, and readers never see a partial batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        aggregations: Mapping[str, Callable[[str], Column]],
        day: str | None = None,
        cluster_by: str | None = None,
        fan_in: int = 8,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._combine = aggregations
        self._day = [day] if day else []
        self._cluster_by = [cluster_by] if cluster_by else []
        self._fan_in = fan_in
        self._table = Location(spark, claim_output_path(spark, folder, "table"))
        self._manifest_file = Location(spark, folder) / "manifest.json"

    def read(self) -> DataFrame:
        """Return one merged row per key, or an empty DataFrame before the first batch."""
        slots = self._manifest().slots
        deltas = self._scan(slots)
        return (
            self._fold(deltas)
            if any(len(ids) > 1 for ids in slots.values())
            else deltas
        )

    def deltas(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the unmerged rows for the given ISO dates (default: all). Keys may repeat."""
        slots = self._manifest().slots
        return self._scan(
            {day: slots[day] for day in slots if days is None or day in days}
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._manifest().has_batch(batch_id)

    def upsert(
        self, changes: DataFrame, batch_id: int, *, is_folded: bool = False
    ) -> None:
        """Upsert a batch of rows, unless ``batch_id`` has already been committed.

        Set ``is_folded`` if the batch already has one row per key, to skip the aggregation shuffle.
        """
        manifest = self._manifest()
        if not manifest.has_batch(batch_id):
            for day in self._write(
                changes if is_folded else self._fold(changes), manifest
            ):
                manifest.slots.setdefault(day, {})[manifest.free_slot(day)] = 0
            manifest.add_batch(batch_id)
            self._publish(manifest)
        while to_compact := self._due_for_compaction(manifest):
            for day in self._write(self._fold(self._scan(to_compact)), manifest):
                slots, target_slot = manifest.slots[day], manifest.free_slot(day)
                slots[target_slot] = 1 + max(
                    [slots.pop(slot) for slot in to_compact[day]]
                )
                manifest.resting[day] = to_compact[day]
            self._publish(manifest)

    def _due_for_compaction(self, manifest: _Manifest) -> dict[str, list[str]]:
        """Return each day's slots to compact: a full level and any levels it would fill in turn."""
        to_compact = {}
        for day, slots in manifest.slots.items():
            sizes = Counter(slots.values())
            new_level = next(
                level for level in count() if sizes[level] + (level > 0) < self._fan_in
            )
            if new_level:
                to_compact[day] = [
                    slot for slot, level in slots.items() if level < new_level
                ]
        return to_compact

    def _fold(self, df: DataFrame) -> DataFrame:
        key_cols = [name for name in self._schema.names if name not in self._combine]
        aggs = [
            aggregate(name).alias(name) for name, aggregate in self._combine.items()
        ]
        merged = (
            df.groupBy(key_cols).agg(*aggs) if aggs else df.select(key_cols).distinct()
        )
        return merged.select(self._schema.names)

    def _scan(self, slots_by_day: Mapping[str, Collection[str]]) -> DataFrame:
        paths = [
            "/".join(
                [
                    self._table.path,
                    *(f"{name}={day}" for name in self._day),
                    f"slot={slot}",
                ]
            )
            for day, slots in slots_by_day.items()
            for slot in slots
        ]
        reader = self._spark.read.schema(self._schema)
        if paths:
            reader = reader.option("basePath", self._table.path)
        with limit_listing_parallelism(self._spark):
            return reader.parquet(*paths).select(self._schema.names)

    def _write(self, df: DataFrame, manifest: _Manifest) -> Sequence[str]:
        """Write merged rows to each day's next free slot and return the days written."""
        day = col(self._day[0]).cast("string") if self._day else lit(_ALL_DAYS)
        free_slots_json = json.dumps(
            {key: manifest.free_slot(key) for key in manifest.slots}
        )
        slot = try_element_at(
            from_json(lit(free_slots_json), "map<string, string>"), day
        )
        observation = Observation()
        if self._day:
            df = df.hint("rebalance", *self._day)
        (
            df.observe(observation, collect_set(day).alias("days"))
            .withColumn("slot", coalesce(slot, lit("0")).cast("int"))
            .sortWithinPartitions(*self._day, "slot", *self._cluster_by)
            .write.partitionBy(*self._day, "slot")
            .option("partitionOverwriteMode", "dynamic")
            .option("parquet.block.size", _ROW_GROUP_BYTES)
            .options(
                **{
                    f"parquet.bloom.filter.enabled#{name}": True
                    for name in self._cluster_by
                }
            )
            .option("parquet.bloom.filter.adaptive.enabled", True)
            .parquet(self._table.path, mode="overwrite")
        )
        return observation.get["days"]

    def _manifest(self) -> _Manifest:
        file = self._manifest_file
        return (
            _Manifest(**json.loads(file.read_text())) if file.exists() else _Manifest()
        )

    def _publish(self, manifest: _Manifest) -> None:
        self._manifest_file.replace_text(json.dumps(asdict(manifest)))
