"""Message topics: the envelope, reading a topic, and publishing to one.

A topic here is a directory of Parquet files that hold message envelopes,
the same columns a Kafka source yields. A caller with a broker passes
``kafka_options`` instead and gets ``format("kafka")``; everything downstream
only sees the envelope columns, so the jobs do not change.

A message is named by (topic, partition, offset). A dump can hold the same
message more than once (a producer retry), so every job first keeps one row
per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

MESSAGE_ID = ["topic", "partition", "offset"]


def utf8_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def distinct_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per message id, keeping the id and ``columns`` (default: all).

    Repeated deliveries are exact copies, so this is a hash ``distinct`` over
    the projected columns: it combines copies map-side and, unlike
    deduplicating on the id alone, never falls back to sorting every message
    (a binary value cannot sit in a hash-aggregate buffer, but it can be part
    of a hash key).
    """
    keep = list(dict.fromkeys(MESSAGE_ID + (columns if columns is not None else messages.columns)))
    return messages.select(*keep).distinct()


def read_topic(spark: SparkSession, topic_dir: str, file_glob: str | None = None) -> DataFrame:
    """Read every message of a topic directory as a batch DataFrame."""
    reader = spark.read.schema(ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(topic_dir)


def stream_topic(
    spark: SparkSession,
    topic_dir: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a topic from its earliest offset as a streaming DataFrame.

    With ``kafka_options`` (bootstrap servers, subscribe, ...) this reads a
    broker with ``startingOffsets=earliest``; otherwise it tails a directory
    of envelope files in file-modification order.
    """
    if kafka_options is not None:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return reader.load().withColumnRenamed("timestampType", "timestamp_type")
    reader = spark.readStream.schema(ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic_dir)


def as_envelope(df: DataFrame, topic: str, batch_id: int = 0) -> DataFrame:
    """Shape ``key``/``value`` columns (binary or text) as message envelopes.

    The writing task's number is the partition. Offsets count its rows from
    ``batch_id * 2**33``, so batches with different ids never share a message
    id, and a batch that is written again uses the same range. The timestamp
    is the time of writing.
    """
    key = F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary")
    return df.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(batch_id * 2**33) + F.monotonically_increasing_id().bitwiseAND(2**33 - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestamp_type"),
    )


def write_topic_batch(df: DataFrame, topic_dir: str, topic: str, batch_id: int = 0) -> None:
    """Publish a batch DataFrame with ``key``/``value`` columns to a file topic.

    Further batches for the same topic need a ``batch_id`` of their own.
    """
    as_envelope(df, topic, batch_id).write.mode("append").parquet(topic_dir)
