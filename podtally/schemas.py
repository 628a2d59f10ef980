"""Record schemas and the key columns that identify listeners and downloads."""

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

EVENT_SCHEMA = StructType(
    [
        StructField("encoded_ip", StringType(), nullable=False),
        StructField("user_agent", StringType(), nullable=False),
        StructField("http_method", StringType(), nullable=False),
        StructField("event_time", StringType(), nullable=False),
        StructField("episode_id", StringType(), nullable=False),
        StructField("byte_range_start", IntegerType()),
        StructField("byte_range_end", IntegerType()),
    ]
)

DOWNLOAD_SCHEMA = StructType(
    [
        StructField(name, StringType(), nullable=False)
        for name in (
            "id",
            "encoded_ip",
            "user_agent",
            "event_time",
            "episode_id",
            "app",
        )
    ]
)

EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
DOWNLOAD_FIELDS = tuple(DOWNLOAD_SCHEMA.names)

TEXT_FIELDS = ("user_agent", "http_method", "episode_id")
RANGE_FIELDS = ("byte_range_start", "byte_range_end")

LISTENER_KEY = ("encoded_ip", "user_agent")
DOWNLOAD_KEY = (*LISTENER_KEY, "episode_id")
