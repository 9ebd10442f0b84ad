"""Streaming sources: landing folders, Parquet tables, broker topics, sockets and the rate source.

Every source returns a streaming DataFrame; the transforms in :mod:`feedyard.streaming.parsing`
work the same on these and on batch frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import is_folder
from feedyard.sources.tables import table_path
from feedyard.streaming.parsing import accept_repeated_keys, is_one_json_object

# Column layout of a broker message, as a Kafka source delivers it.
BROKER_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the rows of ``<folder>/<name>.parquet`` (and any file of that name landing later)."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_lines(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Text files landing in a folder or below, one row per line (``value``), with the name and path of their file."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path).select("value", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("file_path"))


def stream_csv(spark: SparkSession, path: str, schema, max_files: int | None = 2, sep: str = ",") -> DataFrame:
    """Headerless CSV files landing in a folder, typed by ``schema``, at most ``max_files`` per batch."""
    reader = spark.readStream.schema(schema).option("sep", sep).option("header", False)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.csv(path)


def stream_json(spark: SparkSession, path: str, max_files: int | None = 2) -> DataFrame:
    """JSON-lines files landing in a folder or below, at most ``max_files`` per batch: every line that is one complete
    object (``value``), with the name and path of its file. Other lines are left out."""
    accept_repeated_keys(spark)
    return stream_lines(spark, path, max_files).filter(is_one_json_object("value"))


def subscribe(spark: SparkSession, servers: str, topics, starting_offsets: str = "earliest",
              max_offsets_per_trigger: int | None = None, group_id: str | None = None) -> DataFrame:
    """Subscribe to broker topics (Kafka). A restarted query resumes from its checkpoint; a new
    query starts at ``starting_offsets``. Needs the Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics) if not isinstance(topics, str) else topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load()


def broker_stream(spark: SparkSession, folder: str | None = None, topics=None, servers: str | None = None,
                  max_files: int | None = None, **kafka_options) -> DataFrame:
    """Broker messages with the Kafka column layout: from live topics when ``servers`` is given,
    else replayed from the ``broker_messages`` table kept in ``folder`` (``max_files`` per batch)."""
    if servers:
        sdf = subscribe(spark, servers, topics, **kafka_options)
    else:
        sdf = stream_table(spark, folder, "broker_messages", max_files)
        if topics:
            sdf = sdf.filter(F.col("topic").isin(*([topics] if isinstance(topics, str) else topics)))
    return sdf.select(*BROKER_COLUMNS)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read over TCP (not replayable: for demonstrations, never for exactly-once jobs)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def stream_rate(spark: SparkSession, rows_per_second: int = 1, rows_per_batch: int | None = None) -> DataFrame:
    """Generated ``(timestamp, value)`` rows: at a fixed rate, or a fixed count per micro-batch."""
    if rows_per_batch:
        return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
