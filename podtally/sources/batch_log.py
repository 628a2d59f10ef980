"""A Parquet table appended to in numbered batches, each of which can be overwritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from podtally.sources.folders import Location
from podtally.sources.tables import read_or_empty


class BatchLog:
    """Stores each batch in its own ``batch=<n>`` partition so that retries are idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any earlier attempt with the same ID."""
        df.select(self._columns).write.parquet(
            self._batch(batch_id).path, mode="overwrite"
        )

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        batch_ids = sorted(map(int, self._folder.values("batch=")), reverse=True)
        return next(
            (
                batch_id + 1
                for batch_id in batch_ids
                if self._batch(batch_id).is_finished()
            ),
            0,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or those with an ID below ``before``."""
        df = read_or_empty(self._folder, f"{self._schema}, batch long")
        upper_bound = self.next_batch() if before is None else before
        return df.filter(col("batch") < upper_bound).select(self._columns)

    def stream(self) -> DataFrame:
        """Read the table as a stream. Overwritten batches are delivered again."""
        self._folder.make_folder()
        reader = self._spark.readStream.schema(self._schema).option(
            "ignoreMissingFiles", True
        )
        return reader.parquet(self._folder.path, recursiveFileLookup=True)

    def _batch(self, batch_id: int) -> Location:
        return self._folder / f"batch={batch_id}"
