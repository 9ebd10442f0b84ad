"""Running streaming queries and delivering their batches exactly once.

* :func:`run_to_end` processes everything available, then stops (``availableNow``), which honours
  per-batch limits such as ``maxFilesPerTrigger``.
* :func:`append_once_to_database` appends a micro-batch to a JDBC table so that a retried batch
  writes nothing twice: every row carries its batch id and a stable row id, and a retry skips
  the rows an earlier attempt already committed.
* :func:`keep_batch` writes a micro-batch into its own ``_batch=<id>`` folder (overwrite), so a
  replay replaces rather than duplicates.
* :func:`keep_snapshot` and :func:`keep_changes` hold running results in a fixed number of folders, however many
  batches there were: the last whole results, or the rows that changed lately and all earlier ones merged by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import path_exists
from feedyard.sources.jdbc import BUCKET_COL, BUCKETS, JdbcTarget, quoted, read_jdbc_query, read_jdbc_table, write_jdbc

BATCH_COL = "_batch"
ROW_COL = "_row"


def run_to_end(writer, checkpoint: str, name: str | None = None):
    """Start ``writer`` (a DataStreamWriter) with a durable checkpoint, process all available
    input and wait for the end. Raises if the query failed."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def start(writer, checkpoint: str, processing_time: str | None = None, name: str | None = None):
    """Start a long-running query: micro-batches every ``processing_time`` (e.g. ``"10 seconds"``)
    or as fast as input arrives. Returns the running query; its checkpoint makes a restart resume."""
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _table_exists(spark: SparkSession, target: JdbcTarget, table: str) -> bool:
    """Whether the table can be read. Only the database's refusal of the statement means that it doesn't exist;
    other errors, of the connection for instance, are raised."""
    try:
        read_jdbc_query(spark, target, f"SELECT 1 AS one FROM {table} WHERE 1 = 0").schema
        return True
    except Exception as error:
        if "JDBC_EXTERNAL_ENGINE_SYNTAX_ERROR" in str(error):
            return False
        raise


EQUAL_ROWS = 100_000  # numbered by one task


def with_row_identity(batch: DataFrame) -> DataFrame:
    """Add ``_row``: the hash of a row's contents and a number that tells equal rows of the batch apart, and a bucket
    for reading the rows back in parallel. Both are the same in every attempt, however the batch is split.

    Equal rows are counted, which combines them before they are moved, and come back from their count in blocks, so
    no task numbers more than a block of them.
    """
    content = F.md5(F.to_json(F.struct(*batch.columns), {"ignoreNullFields": "false"}))
    counted = batch.groupBy(content.alias("_content")).agg(F.first(F.struct(*batch.columns)).alias("_r"), F.count("*").alias("_n"))
    blocks = counted.withColumn("_from", F.explode(F.expr(f"sequence(1L, _n, {EQUAL_ROWS}L)"))).repartition("_content", "_from")
    numbers = F.sequence("_from", F.least(F.col("_n"), F.col("_from") + EQUAL_ROWS - 1))
    rows = blocks.select("_r.*", "_content", F.explode(numbers).alias("_number"))
    return rows.withColumn(ROW_COL, F.concat_ws("-", "_content", "_number")).withColumn(
        BUCKET_COL, F.pmod(F.xxhash64(ROW_COL), F.lit(BUCKETS)).cast("int")).drop("_content", "_number")


def append_once_to_database(batch: DataFrame, batch_id: int, target: JdbcTarget, table: str) -> None:
    """Append one micro-batch to a database table exactly once.

    Rows carry ``_batch`` (the batch id) and ``_row`` (see :func:`with_row_identity`; added here unless the
    batch has it). On a retry, rows of this batch already in the table are left out, so a batch whose
    earlier attempt committed some partitions is completed, not duplicated. Empty batches write nothing.
    """
    spark = batch.sparkSession
    rows = batch if ROW_COL in batch.columns else with_row_identity(batch)
    tagged = rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).persist()
    try:
        if tagged.isEmpty():
            return
        new = tagged
        if _table_exists(spark, target, table):
            row, own = (quoted(spark, target, c) for c in (ROW_COL, BATCH_COL))
            done = read_jdbc_query(spark, target, f"SELECT {row} FROM {table} WHERE {own} = {int(batch_id)}")
            new = tagged.join(done, ROW_COL, "left_anti")
        write_jdbc(new, target, table, mode="append")
    finally:
        tagged.unpersist()


def read_database_rows(spark: SparkSession, target: JdbcTarget, table: str, keep_batch: bool = False) -> DataFrame:
    """Rows of a table written by :func:`append_once_to_database`, without the bookkeeping columns."""
    rows = read_jdbc_table(spark, target, table)
    return rows.drop(ROW_COL) if keep_batch else rows.drop(BATCH_COL, ROW_COL)


def keep_batch(batch: DataFrame, batch_id: int, path: str, fmt: str = "parquet") -> None:
    """Write a micro-batch into ``<path>/_batch=<id>``, replacing an earlier attempt of it."""
    batch.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_COL}={int(batch_id)}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All kept micro-batches with their ``_batch`` id."""
    return spark.read.option("basePath", path).parquet(path)


def _kept_rows(spark: SparkSession, folders: list[str]) -> DataFrame | None:
    """The rows in those of ``folders`` that exist, with the ``_batch`` that wrote them."""
    there = [folder for folder in folders if path_exists(spark, folder)]
    return spark.read.parquet(*there) if there else None


def _keep_in(batch: DataFrame, batch_id: int, folder: str) -> None:
    batch.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long")).write.mode("overwrite").parquet(folder)


def keep_snapshot(batch: DataFrame, batch_id: int, path: str) -> None:
    """Keep the whole result after a batch in place of the one before last, so one is there while the other is written."""
    _keep_in(batch, batch_id, f"{path}/whole-{batch_id % 2}")


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The last result kept by :func:`keep_snapshot`; None if there is none."""
    kept = _kept_rows(spark, [f"{path}/whole-{i}" for i in range(2)])
    if kept is None:
        return None
    last = kept.agg(F.max(BATCH_COL)).first()[0]
    return kept.filter(F.col(BATCH_COL) == F.lit(last)).drop(BATCH_COL)


CHANGES = 8  # batches whose changed rows are kept apart before all are merged


def _changes_and_merged(path: str) -> tuple[list[str], list[str]]:
    return [f"{path}/changed-{i}" for i in range(CHANGES)], [f"{path}/merged-{i}" for i in range(2)]


def _newest_per_key(kept: DataFrame, keys) -> DataFrame:
    cols = [c for c in kept.columns if c != BATCH_COL]
    newest = kept.groupBy(*keys).agg(F.max_by(F.struct(*cols), BATCH_COL).alias("_r"), F.max(BATCH_COL).alias(BATCH_COL))
    return newest.select("_r.*", BATCH_COL)


def keep_changes(batch: DataFrame, batch_id: int, path: str, keys) -> None:
    """Upsert a batch of rows, one per key, into the keyed table in ``path``.

    A batch writes only its own rows. After every ``CHANGES`` batches all rows are merged by key into one of two
    folders in turn, and the folders of the batches are used again. A newer row of a key always wins when the table is
    read, so what a folder still holds of earlier batches does no harm, and a replayed batch changes nothing.
    """
    changed, merged = _changes_and_merged(path)
    _keep_in(batch, batch_id, changed[batch_id % CHANGES])
    if batch_id % CHANGES == CHANGES - 1:
        into = batch_id // CHANGES % 2
        kept = _kept_rows(batch.sparkSession, [*changed, merged[1 - into]])
        _newest_per_key(kept, keys).write.mode("overwrite").parquet(merged[into])


def latest_per_key(spark: SparkSession, path: str, keys, keys_once: bool = False) -> DataFrame | None:
    """The keyed table written by :func:`keep_changes`: for each key its newest row; None if no batch was kept.

    With ``keys_once``, no batch held a key twice. The rows of a single batch are then the table, without a search for newer ones.
    """
    changed, merged = _changes_and_merged(path)
    there = [folder for folder in [*changed, *merged] if path_exists(spark, folder)]
    kept = _kept_rows(spark, there)
    if kept is None:
        return None
    newest = kept if keys_once and len(there) == 1 else _newest_per_key(kept, keys)
    return newest.drop(BATCH_COL)


def print_batch(batch: DataFrame) -> None:
    """Console delivery: every task prints its rows of the micro-batch."""
    def show(rows):
        for row in rows:
            print(*row, sep="\t")

    batch.foreachPartition(show)
