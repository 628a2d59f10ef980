"""Read and write event and download files in the fixed schemas hosts and podcasters exchange.

The time field is named ``timestamp`` in files and ``event_time`` in DataFrames. Avro is the
exchange format. Parquet holds the same fields and is faster to scan.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from podtally.errors import MissingFieldError
from podtally.functions.text import null_to_empty
from podtally.schemas import DOWNLOAD_SCHEMA, EVENT_SCHEMA
from podtally.sources.tables import limit_listing_parallelism

# Spark SQL ships the Avro source itself; only the short name "avro" needs an extra package.
RECORD_FORMATS = {
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
    "parquet": "parquet",
}

# On the local file system, each file gets a checksum sidecar, which costs a shell command. Avro's
# Snappy blocks already include checksums.
_BUILTIN_CHECKSUM_OPTIONS = {
    "compression": "snappy",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class RecordFiles:
    """Reads and writes files with a fixed record schema."""

    def __init__(self, name: str, schema: StructType):
        self.name = name
        self.schema = schema

    def write(
        self,
        records: DataFrame,
        path: str,
        record_format: str = "avro",
        *,
        folder_by: Sequence[str] = (),
        only_their_folders: bool = False,
        checksum_files: bool = True,
    ) -> None:
        """Write the schema's fields to ``path``, overwriting existing output.

        ``folder_by`` lists the partition columns, which are not stored in the files.
        ``only_their_folders`` enables dynamic partition overwrite, which preserves partitions that
        receive no records. Disabling ``checksum_files`` speeds up writing many small Avro files.
        """
        columns = [
            (col(field.name) if field.nullable else null_to_empty(field.name)).alias(
                field.name
            )
            for field in self.schema
        ]
        df = records.select(*columns, *folder_by)
        df = df.withColumnRenamed("event_time", "timestamp")
        writer = df.write.format(_get_spark_format(record_format)).mode("overwrite")
        if record_format == "avro":
            writer = writer.option(
                "avroSchema", self._avro_schema(df.drop(*folder_by).schema)
            )
            writer = writer.options(
                **({} if checksum_files else _BUILTIN_CHECKSUM_OPTIONS)
            )
        if folder_by:
            writer = writer.partitionBy(*folder_by)
        writer.save(
            path, partitionOverwriteMode="dynamic" if only_their_folders else "static"
        )

    def read(
        self,
        spark: SparkSession,
        path: str,
        record_format: str = "avro",
        *,
        keep: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Read a file, folder or glob, raising ``MissingFieldError`` if a schema field is missing.

        ``keep`` lists the partition columns to include in the result.
        """
        with limit_listing_parallelism(spark):
            df = spark.read.format(_get_spark_format(record_format)).load(
                path, **options
            )
        df = df.withColumnRenamed("timestamp", "event_time")
        missing = [name for name in self.schema.names if name not in df.columns]
        if missing:
            raise MissingFieldError(f"The files at {path} lack {', '.join(missing)}.")
        return df.to(
            StructType([*self.schema.toNullable(), *(df.schema[k] for k in keep)])
        )

    def _avro_schema(self, schema: StructType) -> str:
        fields = []
        for field in schema:
            avro_type = field.dataType.simpleString()
            fields.append(
                {
                    "name": field.name,
                    "type": [avro_type, "null"] if field.nullable else avro_type,
                }
            )
        return json.dumps(
            {
                "type": "record",
                "namespace": "podtally",
                "name": self.name,
                "fields": fields,
            }
        )


def _get_spark_format(record_format: str) -> str:
    if record_format not in RECORD_FORMATS:
        raise ValueError(
            f"Unknown record format {record_format!r}; use avro or parquet."
        )
    return RECORD_FORMATS[record_format]


EVENT_FILES = RecordFiles("Event", EVENT_SCHEMA)
DOWNLOAD_FILES = RecordFiles("Download", DOWNLOAD_SCHEMA)
