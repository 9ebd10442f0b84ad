"""Streaming jobs. Each ``*_stream_job`` style function wires a source, transforms and a sink;
each registered report ``name(spark, folder)`` runs the job over the raw tables in ``folder``
until all input is processed and returns what the sink holds, read back as a batch frame.

Every query keeps its own durable checkpoint under the shared checkpoint folder, so a stopped
query restarts where it left off and a retried micro-batch is delivered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.labels import join_fields
from feedyard.functions.parse import integer_text, utc_date, utc_timestamp
from feedyard.operators.joins import join_facts
from feedyard.session import stage, work_dir
from feedyard.sinks.files import read_back_csv
from feedyard.sources.jdbc import JdbcTarget, read_jdbc_table, upsert_jdbc
from feedyard.sources.tables import read_table
from feedyard.streaming import parsing as P
from feedyard.streaming.delivery import (
    append_once_to_database, keep_batch, keep_changes, keep_snapshot, latest_per_key, latest_snapshot, print_batch, read_batches,
    read_database_rows, run_to_end, with_row_identity,
)
from feedyard.streaming.sources import broker_stream, stream_table

MARK_TOPIC, TXN_TOPIC, KEY_TOPIC = "marks", "txns", "txnkeys"
ALL_TOPICS = (TXN_TOPIC, KEY_TOPIC, MARK_TOPIC)


class Run:
    """The folder of a streaming job, with its checkpoint and output.

    A new one by default. Given the ``base`` of an earlier run, the job goes on where that run ended. With ``servers``,
    broker jobs subscribe to live topics there instead of replaying the ``broker_messages`` table.
    """

    def __init__(self, spark: SparkSession, name: str, base: str | None = None, servers: str | None = None):
        self.spark = spark
        self.servers = servers
        self.base = base or work_dir(spark, name)
        self.checkpoint = f"{self.base}/checkpoint"
        self.output = f"{self.base}/output"
        self.suffix = self.base.rsplit("-", 1)[-1]


def to_files(sdf: DataFrame, run: Run, fmt: str = "parquet", **options) -> DataFrame:
    """Append a stream to files (exactly once through the file sink's log) and read them back."""
    writer = sdf.writeStream.format(fmt).option("path", run.output).outputMode("append")
    for k, v in options.items():
        writer = writer.option(k, v)
    run_to_end(writer, run.checkpoint)
    return run.spark.read.format(fmt).load(run.output) if fmt == "parquet" else None


def to_snapshots(sdf: DataFrame, run: Run) -> DataFrame:
    """Keep the whole result after every micro-batch, in place of older ones; return the last. For small results."""
    run_to_end(sdf.writeStream.outputMode("complete").foreachBatch(lambda df, i: keep_snapshot(df, i, run.output)), run.checkpoint)
    kept = latest_snapshot(run.spark, run.output)
    return run.spark.createDataFrame([], sdf.schema) if kept is None else kept


def to_upserts(sdf: DataFrame, run: Run, keys) -> DataFrame:
    """Upsert the totals by ``keys`` that each micro-batch changed, one row per key; return the keyed table."""
    run_to_end(sdf.writeStream.outputMode("update").foreachBatch(lambda df, i: keep_changes(df, i, run.output, keys)), run.checkpoint)
    kept = latest_per_key(run.spark, run.output, keys, keys_once=True)
    return run.spark.createDataFrame([], sdf.schema) if kept is None else kept


def to_database(sdf: DataFrame, run: Run, target: JdbcTarget, table: str, stamp: dict | None = None) -> DataFrame:
    """Append every non-empty micro-batch to a database table exactly once, stamped per batch."""
    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = with_row_identity(batch)  # before the stamps, which differ from attempt to attempt
        for name, make in (stamp or {}).items():
            batch = batch.withColumn(name, make(batch_id))
        append_once_to_database(batch, batch_id, target, table)

    run_to_end(sdf.writeStream.foreachBatch(deliver), run.checkpoint)
    return read_database_rows(run.spark, target, table)


def load_time(_batch_id):
    """Stamp for the time a micro-batch is written."""
    return F.current_timestamp()


# ================================================================ broker messages

def messages(run: Run, folder: str, topics, max_files: int | None = None) -> DataFrame:
    """The messages a job reads: live topics if its run names servers, else the table in ``folder``."""
    return broker_stream(run.spark, folder, topics, run.servers, max_files)


def broker_value_decode(spark: SparkSession, folder: str, topics=ALL_TOPICS, run: Run | None = None) -> DataFrame:
    """Messages of the given topics from the earliest offset, value decoded as text."""
    run = run or Run(spark, "broker_decode")
    return to_files(P.decoded(messages(run, folder, topics)).select("topic", "partition", "offset", "value"), run)


def student_marks_totals(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Marks messages parsed leniently with the total of the three marks."""
    run = run or Run(spark, "marks_totals")
    return to_files(P.marks(messages(run, folder, MARK_TOPIC)), run)


def publish(sdf: DataFrame, run: Run, topic: str, servers: str | None = None) -> DataFrame:
    """Publish the ``value`` column to a topic. Without ``servers`` the topic is a folder of
    messages in the broker's layout, kept under the run's output."""
    if servers:
        writer = (sdf.select("value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers).option("topic", topic))
        run_to_end(writer, run.checkpoint)
        return run.spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option(
            "subscribe", topic).load().select("topic", F.col("value").cast("string").alias("value"))
    return to_files(sdf.select(F.lit(topic).alias("topic"), "value"), run)


def student_marks_to_broker(spark: SparkSession, folder: str, topic: str = "marks_out",
                            servers: str | None = None, run: Run | None = None) -> DataFrame:
    """Each marks message republished as one comma line with its total."""
    run = run or Run(spark, "marks_broker", servers=servers)
    parsed = P.marks(messages(run, folder, MARK_TOPIC))
    out = publish(parsed.select(P.marks_message(parsed).alias("value")), run, topic, servers)
    return out.select("value")


def student_marks_to_database(spark: SparkSession, folder: str, target: JdbcTarget | None = None, run: Run | None = None) -> DataFrame:
    """Parsed marks with total, message text, load date and batch id, appended batch by batch."""
    run = run or Run(spark, "marks_db")
    parsed = P.marks(messages(run, folder, MARK_TOPIC))
    rows = parsed.select(*P.MARK_FIELDS, "TotalMarks", P.marks_message(parsed).alias("value"))
    table = f"STUDENT_MARKS_{run.suffix.upper()}"
    result = to_database(rows, run, target or JdbcTarget.from_session(spark), table, stamp={
        "current_dt": lambda i: F.current_date(), "Batch": lambda i: F.lit(i).cast("long")})
    return result.select(*P.MARK_FIELDS, "current_dt", "TotalMarks", "value", "Batch")


def student_running_sum(spark: SparkSession, folder: str, max_files: int | None = None, run: Run | None = None) -> DataFrame:
    """Running sum of the first mark and message count per student, kept across restarts."""
    run = run or Run(spark, "marks_running")
    parsed = P.marks(messages(run, folder, MARK_TOPIC, max_files))
    totals = parsed.groupBy("Studid", "StudName").agg(
        F.sum(integer_text("Mark1", "bigint")).alias("total_mark1"), F.count("*").alias("messages"))
    return to_upserts(totals, run, ["Studid", "StudName"])


MARKS_CSV_SCHEMA = "Studid string, StudName string, Mark1 string, Mark2 string, Mark3 string, TotalMarks double"


def student_marks_to_files(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Parsed marks with totals appended to CSV files, read back from the folder."""
    run = run or Run(spark, "marks_files")
    parsed = P.marks(messages(run, folder, MARK_TOPIC))
    to_files(parsed, run, fmt="csv", header="false", escape='"')
    return read_back_csv(spark, run.output, MARKS_CSV_SCHEMA)


# ================================================================ transactions

def txn_stream_to_database(spark: SparkSession, folder: str, target: JdbcTarget | None = None,
                           servers: str | None = None, run: Run | None = None) -> DataFrame:
    """Typed transaction messages appended batch by batch with their load time."""
    run = run or Run(spark, "txn_db", servers=servers)
    rows = P.txn_rows_for_database(messages(run, folder, TXN_TOPIC))
    table = f"TXNS_{run.suffix.upper()}"
    return to_database(rows, run, target or JdbcTarget.from_session(spark), table, stamp={"load_ts": load_time})


def txn_stream_json(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Each nine-field transaction message as a one-line JSON object, delivered as it comes."""
    run = run or Run(spark, "txn_json")
    return to_files(P.txn_json(messages(run, folder, TXN_TOPIC)), run)


def dedup_txns(typed: DataFrame) -> DataFrame:
    """Per txnid, the message with the smallest (partition, offset); as a streaming aggregation
    each batch emits the ids it changed, and the latest emitted row per id is the answer."""
    cols = ["txnid", "event_time", "custid", "amount", "category", "product", "city", "state", "paytype"]
    first = F.min_by(F.struct(*cols), F.struct("partition", "offset"))
    return typed.groupBy("txnid").agg(first.alias("_m")).select("_m.*")


def deduplicated_txns(spark: SparkSession, folder: str, run: Run, max_files: int | None = None) -> DataFrame:
    """Run the deduplicating stream for ``run`` and return one row per transaction id."""
    typed = P.typed_txns(messages(run, folder, TXN_TOPIC, max_files))
    return to_upserts(dedup_txns(typed), run, ["txnid"])


def txn_stream_dedup(spark: SparkSession, folder: str, max_files: int | None = None, run: Run | None = None) -> DataFrame:
    """One typed row per transaction id; ids stay remembered across batches and restarts."""
    return deduplicated_txns(spark, folder, run or Run(spark, "txn_dedup"), max_files)


def hourly_category_sales(txns: DataFrame) -> DataFrame:
    """Transactions and amount per whole UTC hour of event time and category."""
    w = F.window("event_time", "1 hour")
    return (
        txns.filter(F.col("event_time").isNotNull())
        .groupBy(w.alias("w"), "category")
        .agg(F.count("*").alias("txns"), F.sum("amount").cast("decimal(22,2)").alias("amount"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "category",
                "txns", "amount")
    )


def txn_hourly_category_sales(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Hourly sales per category over the deduplicated transaction stream, late messages included."""
    return hourly_category_sales(deduplicated_txns(spark, folder, run or Run(spark, "txn_hourly")))


def hourly_customer_sales(txns: DataFrame) -> DataFrame:
    """Transactions and amount per whole UTC hour of event time and customer id (as written)."""
    w = F.window("event_time", "1 hour")
    return (
        txns.filter(F.col("event_time").isNotNull())
        .groupBy(w.alias("w"), "custid")
        .agg(F.count("*").alias("txns"), F.sum("amount").cast("decimal(22,2)").alias("amount"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "custid",
                "txns", "amount")
    )


def txn_customer_hourly_sales(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Hourly sales per customer over the deduplicated transaction stream; a customer holding a
    large share of the stream is summed map-side before the shuffle, like any other."""
    return hourly_customer_sales(deduplicated_txns(spark, folder, run or Run(spark, "txn_customer_hourly")))


def txn_hourly_sales_watermarked(spark: SparkSession, folder: str, delay: str = "1 hour", run: Run | None = None) -> DataFrame:
    """Hourly sales per category in append mode: a window is final once the event-time
    watermark (latest event time minus ``delay``) passes its end; messages later than that are
    dropped, and redeliveries within the delay are dropped too."""
    run = run or Run(spark, "txn_hourly_wm")
    typed = P.typed_txns(messages(run, folder, TXN_TOPIC)).filter(F.col("event_time").isNotNull())
    deduped = typed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["txnid"])
    return to_files(hourly_category_sales(deduped), run)


def txn_state_running_totals(spark: SparkSession, folder: str, max_files: int | None = None, run: Run | None = None) -> DataFrame:
    """Transactions and amount per state since the start, each transaction id counted once.

    Of messages that share an id, the one with the smallest (partition, offset) counts, whichever batch it
    comes in: the stream keeps that message per id, and the totals are those of the kept messages.
    """
    return deduplicated_txns(spark, folder, run or Run(spark, "txn_states"), max_files).groupBy("state").agg(
        F.count("*").alias("txns"), F.sum("amount").cast("decimal(22,2)").alias("amount"))


def txn_message_lateness(spark: SparkSession, folder: str, max_files: int | None = None, run: Run | None = None) -> DataFrame:
    """Per broker UTC day: messages, late ones (over an hour), unparsed times and the largest lag."""
    run = run or Run(spark, "txn_lateness")
    t = P.txn_fields(messages(run, folder, TXN_TOPIC, max_files))
    event = utc_timestamp("f_txndate")
    lag = F.floor((F.unix_micros("timestamp") - F.unix_micros(event)) / F.lit(1000000)).cast("bigint")
    per_day = (
        t.select(utc_date("timestamp").alias("broker_date"), event.alias("event_time"), lag.alias("lag"))
        .groupBy("broker_date")
        .agg(F.count("*").alias("messages"), F.count_if(F.col("lag") > 3600).alias("late"),
             F.count_if(F.col("event_time").isNull()).alias("unparsed"), F.max("lag").alias("max_lag"))
    )
    return to_snapshots(per_day, run)


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_store")


def lookup(keys: DataFrame, store: DataFrame) -> DataFrame:
    """Each row of ``keys`` with the store row of the same ``txnid``, NULL cells when there is none.

    The distinct keys are looked up first and joined back: Spark can send a batch's few keys to the store, so the store isn't
    moved, and a key asked for often is looked up once.
    """
    wanted = stage(keys.select("txnid").distinct(), "wanted-keys")
    return join_facts(keys, store.join(wanted, "txnid"), "txnid")


def _requested_keys(run: Run, folder: str, max_files: int | None = None) -> DataFrame:
    return P.decoded(messages(run, folder, KEY_TOPIC, max_files)).select("timestamp", F.col("value").alias("txnid"))


def txn_lookup_lines(spark: SparkSession, folder: str, max_files: int | None = None, run: Run | None = None) -> DataFrame:
    """Each streamed key with its store cells as one comma line, ``null`` for missing cells."""
    run = run or Run(spark, "txn_lookup_lines")
    line = join_fields(["txnid", *P.STORE_CELLS], ",", "null")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        keep_batch(lookup(batch.select("txnid"), _store(batch.sparkSession, folder)).select(line.alias("value")), batch_id, run.output)

    run_to_end(_requested_keys(run, folder, max_files).writeStream.foreachBatch(deliver), run.checkpoint)
    return read_batches(spark, run.output).drop("_batch")


def _looked_up_rows(batch: DataFrame, folder: str) -> DataFrame:
    """One row per distinct key of a batch, with the cells that the store holds now."""
    return lookup(batch.select("txnid").distinct(), _store(batch.sparkSession, folder)).select(
        "txnid", "txndate", F.col("txncustid").alias("custid"), F.col("amount").alias("amt"), "category",
        "product", "city", "state", F.col("paymenttype").alias("paytype"))


def txn_lookup_upsert(spark: SparkSession, folder: str, max_files: int | None = None, run: Run | None = None) -> DataFrame:
    """Looked-up keys upserted by txnid into a target table; the store is read fresh per batch."""
    run = run or Run(spark, "txn_upsert")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keep_changes(_looked_up_rows(batch, folder), batch_id, run.output, ["txnid"])

    run_to_end(_requested_keys(run, folder, max_files).writeStream.foreachBatch(upsert), run.checkpoint)
    return latest_per_key(spark, run.output, ["txnid"])


def txn_lookup_database_upsert(spark: SparkSession, folder: str, max_files: int | None = None,
                               target: JdbcTarget | None = None, run: Run | None = None) -> DataFrame:
    """Looked-up keys merged by txnid into a database table, batch by batch. A replayed batch changes nothing."""
    run, target = run or Run(spark, "txn_merge"), target or JdbcTarget.from_session(spark)
    table = f"TXN_LOOKUPS_{run.suffix.upper()}"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_jdbc(_looked_up_rows(batch, folder), target, table, ["txnid"])

    run_to_end(_requested_keys(run, folder, max_files).writeStream.foreachBatch(upsert), run.checkpoint)
    return read_jdbc_table(spark, target, table)


def txn_lookup_hit_rate(spark: SparkSession, folder: str, max_files: int | None = None, run: Run | None = None) -> DataFrame:
    """Per UTC hour of broker time: streamed keys, how many the store holds, and the share.

    Each batch keeps its own counts per hour, a few rows, and they are added up when read.
    """
    run = run or Run(spark, "txn_hits")

    def count(batch: DataFrame, batch_id: int) -> None:
        known = _store(batch.sparkSession, folder).select("txnid", F.lit(True).alias("hit"))
        hour = F.window("timestamp", "1 hour")["start"]
        keep_batch(lookup(batch, known).groupBy(hour.alias("hour_start")).agg(
            F.count("*").alias("keys"), F.count("hit").alias("hits")), batch_id, run.output)

    run_to_end(_requested_keys(run, folder, max_files).writeStream.foreachBatch(count), run.checkpoint)
    hourly = read_batches(spark, run.output).groupBy("hour_start").agg(F.sum("keys").alias("keys"), F.sum("hits").alias("hits"))
    return hourly.select("hour_start", "keys", "hits", (F.col("keys") - F.col("hits")).alias("misses"),
                         (F.col("hits") / F.col("keys")).alias("hit_rate"))


# ================================================================ customers, movies, books, words

def customer_stream_to_database(spark: SparkSession, folder: str, target: JdbcTarget | None = None, run: Run | None = None) -> DataFrame:
    """Customer lines of the mixed file, streamed, appended with their load time."""
    run = run or Run(spark, "cust_db")
    rows = P.customers(stream_table(spark, folder, "cust_state_lines"))
    table = f"CUSTOMERS_{run.suffix.upper()}"
    return to_database(rows, run, target or JdbcTarget.from_session(spark), table, stamp={"created_dt": load_time})


def movie_stream_enrich(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Streamed movies joined to the static movie country file; unmatched movies vanish."""
    movies = P.movies(stream_table(spark, folder, "movie_lines"))
    countries = read_table(spark, folder, "movie_country").select("movieid", "country")
    return to_files(movies.join(countries, "movieid"), run or Run(spark, "movie_enrich"))


def movie_stream_to_database(spark: SparkSession, folder: str, target: JdbcTarget | None = None, run: Run | None = None) -> DataFrame:
    """Parsed movie lines appended batch by batch to a database table with their load time."""
    run = run or Run(spark, "movie_db")
    rows = P.movies(stream_table(spark, folder, "movie_lines"))
    table = f"MOVIES_{run.suffix.upper()}"
    return to_database(rows, run, target or JdbcTarget.from_session(spark), table, stamp={"created_dt": load_time})


def movie_batch_sort(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Every micro-batch of parsed movies delivered sorted by year, NULL years first."""
    run = run or Run(spark, "movie_sort")
    movies = P.movies(stream_table(spark, folder, "movie_lines"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        keep_batch(batch.orderBy(F.asc_nulls_first("year")), batch_id, run.output)

    run_to_end(movies.writeStream.foreachBatch(deliver), run.checkpoint)
    return read_batches(spark, run.output).drop("_batch")


def book_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Book lines that are not exactly one JSON object, written to their own folder."""
    P.accept_repeated_keys(spark)
    out = f"{work_dir(spark, 'book_quarantine')}/quarantine"
    bad = read_table(spark, folder, "book_lines").filter(~P.is_one_json_object("value"))
    bad.select("line_id", "file_name", "value").write.mode("overwrite").json(out)
    return spark.read.schema("line_id bigint, file_name string, value string").json(out)


def recent_books(lines: DataFrame, after: int = 1900, view: str = "books_stream") -> DataFrame:
    """Books written after ``after``, selected with a SQL filter over the (streaming) view."""
    P.books(lines).createOrReplaceTempView(view)
    return lines.sparkSession.sql(
        f"SELECT line_id, title, author, year_written, edition, price FROM {view} WHERE year_written > {int(after)}")


def word_tokens(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Every token of the streamed text lines with its position in the line."""
    return to_files(P.line_tokens(stream_table(spark, folder, "word_lines")), run or Run(spark, "word_tokens"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences per token (word) of the lines."""
    return P.line_tokens(lines, keep=()).groupBy(F.col("token").alias("word")).agg(F.count("*").alias("count"))


def word_running_count(spark: SparkSession, folder: str, max_files: int | None = None, run: Run | None = None) -> DataFrame:
    """Running count per word since the start, every word kept for ever; a batch writes the words it changed."""
    lines = stream_table(spark, folder, "word_lines", max_files)
    return to_upserts(word_counts(lines), run or Run(spark, "word_running"), ["word"])


def word_running_count_updates(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Per batch, only the words whose running counts changed, with the batch id."""
    run = run or Run(spark, "word_updates")
    counts = word_counts(stream_table(spark, folder, "word_lines"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, i: keep_batch(df, i, run.output))
    run_to_end(writer, run.checkpoint)
    return read_batches(spark, run.output).withColumnRenamed("_batch", "batch_id")


# Sliding arrival-time windows: 15 s long, every 10 s, starting 5 s past each multiple of 10 s.
WINDOW_LENGTH, WINDOW_SLIDE, WINDOW_OFFSET = "15 seconds", "10 seconds", "5 seconds"


def sliding_windows(ts_col: str = "arrived"):
    """The 15-second windows every 10 seconds, offset by 5 seconds, of an arrival time."""
    return F.window(ts_col, WINDOW_LENGTH, WINDOW_SLIDE, WINDOW_OFFSET)


def word_sliding_window_rows(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Every line once per sliding window containing its arrival time, without aggregating."""
    lines = stream_table(spark, folder, "word_lines")
    rows = lines.select("line_id", sliding_windows().alias("w"), "value").select(
        "line_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value")
    return to_files(rows, run or Run(spark, "word_windows"))


def word_windowed_counts(spark: SparkSession, folder: str, watermark: str | None = None, run: Run | None = None) -> DataFrame:
    """Token counts per sliding arrival-time window.

    Without ``watermark`` every window is kept in state and the counts of all windows are final at the end. With a ``watermark`` (e.g. ``"1 minute"``) windows are emitted once,
    when the watermark passes their end, and their state is dropped: the form for a stream that
    runs for ever, at the price of dropping lines that arrive later than the watermark.
    """
    lines = stream_table(spark, folder, "word_lines")
    if watermark:
        lines = lines.withWatermark("arrived", watermark)
    toks = P.line_tokens(lines.withColumn("w", sliding_windows()), keep=("w",))
    counts = toks.groupBy("w", F.col("token").alias("word")).agg(F.count("*").alias("count"))
    run = run or Run(spark, "word_window_counts")
    result = to_files(counts, run) if watermark else to_upserts(counts, run, ["w", "word"])
    return result.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def heavy_hitters(counts: DataFrame, share: float = 1 / 1000) -> DataFrame:
    """Words (the empty token aside) whose count is at least ``share`` of all non-empty tokens.

    Counts are exact per-word aggregates, distributed by word; only words above the threshold
    are reported, so the report stays small however large the vocabulary is.
    """
    words = counts.filter(F.col("word") != "")
    total = words.agg(F.sum("count")).first()[0] or 0
    return words.filter(F.col("count") >= F.lit(total * share)).select("word", "count")


def word_heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent tokens of the whole stream (every word with at least 1/1000 of tokens)."""
    return heavy_hitters(word_running_count(spark, folder))


def line_stream_echo(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Every streamed line printed batch by batch, each whole on the executors' consoles, and kept as received."""
    run = run or Run(spark, "echo")
    lines = stream_table(spark, folder, "word_lines").select("line_id", "value")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        print_batch(batch)
        keep_batch(batch, batch_id, run.output)

    run_to_end(lines.writeStream.foreachBatch(deliver), run.checkpoint)
    return read_batches(spark, run.output).drop("_batch")


# ================================================================ reference SQL (DuckDB) for tests

MARKS_SQL = r"""
WITH m AS (SELECT string_split(decode(value), ',') AS f FROM broker_messages WHERE topic = 'marks'),
p AS (
  SELECT f[1] AS Studid, f[2] AS StudName, f[3] AS Mark1, f[4] AS Mark2, f[5] AS Mark3,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(f[3] AS DOUBLE) + CAST(f[4] AS DOUBLE) + CAST(f[5] AS DOUBLE) END AS TotalMarks
  FROM m)
"""
MARKS_TOTALS_SQL = MARKS_SQL + "SELECT * FROM p"
MARKS_MESSAGE_SQL = MARKS_SQL + """
SELECT concat_ws(',', COALESCE(Studid, 'null'), COALESCE(StudName, 'null'), COALESCE(Mark1, 'null'),
                 COALESCE(Mark2, 'null'), COALESCE(Mark3, 'null'), COALESCE(CAST(TotalMarks AS VARCHAR), 'null')) AS value
FROM p
"""
RUNNING_SUM_SQL = MARKS_SQL + """
SELECT Studid, StudName,
       CAST(SUM(CASE WHEN regexp_full_match(Mark1, '-?[0-9]+') THEN TRY_CAST(Mark1 AS BIGINT) END) AS BIGINT) AS total_mark1,
       COUNT(*) AS messages
FROM p GROUP BY Studid, StudName
"""
BROKER_DECODE_SQL = "SELECT topic, partition, \"offset\", decode(value) AS value FROM broker_messages"

# Nine-field transaction messages, empty trailing fields dropped first.
TXN_FIELDS_SQL = r"""
WITH raw AS (SELECT partition, "offset", timestamp, decode(value) AS v FROM broker_messages WHERE topic = 'txns'),
split AS (
  SELECT *, CASE WHEN v = '' THEN [''] WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS f FROM raw),
txn AS (SELECT * FROM split WHERE len(f) = 9),
typed AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS txnid,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS event_time,
         f[3] AS custid,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[4] AS DECIMAL(12,2)) END AS amount,
         f[5] AS category, f[6] AS product, f[7] AS city, f[8] AS state, f[9] AS paytype
  FROM txn),
dedup AS (
  SELECT r.* FROM (
    SELECT arg_min(struct_pack(txnid := txnid, event_time := event_time, custid := custid, amount := amount,
                               category := category, product := product, city := city, state := state,
                               paytype := paytype), struct_pack(p := partition, o := "offset")) AS r
    FROM typed WHERE txnid IS NOT NULL GROUP BY txnid))
"""
TXN_DEDUP_SQL = TXN_FIELDS_SQL + "SELECT txnid, event_time, custid, amount, category, product, city, state, paytype FROM dedup"
TXN_HOURLY_SQL = TXN_FIELDS_SQL + """
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       category, COUNT(*) AS txns, CAST(SUM(amount) AS DECIMAL(22,2)) AS amount
FROM dedup WHERE event_time IS NOT NULL GROUP BY ALL
"""
TXN_CUSTOMER_HOURLY_SQL = TXN_FIELDS_SQL + """
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       custid, COUNT(*) AS txns, CAST(SUM(amount) AS DECIMAL(22,2)) AS amount
FROM dedup WHERE event_time IS NOT NULL GROUP BY ALL
"""
TXN_STATE_TOTALS_SQL = TXN_FIELDS_SQL + """
SELECT state, COUNT(*) AS txns, CAST(SUM(amount) AS DECIMAL(22,2)) AS amount FROM dedup GROUP BY state
"""
TXN_LATENESS_SQL = TXN_FIELDS_SQL + """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS broker_date, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE lag > 3600) AS late, COUNT(*) FILTER (WHERE event_time IS NULL) AS unparsed,
       MAX(lag) AS max_lag
FROM (SELECT timestamp, event_time,
             CAST(floor((epoch_us(timestamp) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag FROM typed)
GROUP BY 1
"""
TXN_JSON_SQL = TXN_FIELDS_SQL + """
SELECT CAST(json_object('txnid', f[1], 'txndate', f[2], 'custid', f[3], 'amount', f[4], 'category', f[5],
                        'product', f[6], 'city', f[7], 'state', f[8], 'paytype', f[9]) AS VARCHAR) AS value FROM txn
"""
LOOKUP_KEYS_SQL = """
WITH k AS (SELECT timestamp, decode(value) AS txnid FROM broker_messages WHERE topic = 'txnkeys'),
found AS (SELECT k.timestamp, k.txnid AS key, s.* FROM k LEFT JOIN txn_store s ON s.txnid = k.txnid)
"""
LOOKUP_LINES_SQL = LOOKUP_KEYS_SQL + """
SELECT concat_ws(',', key, COALESCE(txndate, 'null'), COALESCE(txncustid, 'null'), COALESCE(amount, 'null'),
                 COALESCE(category, 'null'), COALESCE(product, 'null'), COALESCE(city, 'null'),
                 COALESCE(state, 'null'), COALESCE(paymenttype, 'null')) AS value FROM found
"""
LOOKUP_UPSERT_SQL = LOOKUP_KEYS_SQL + """
SELECT DISTINCT key AS txnid, txndate, txncustid AS custid, amount AS amt, category, product, city, state,
       paymenttype AS paytype FROM found
"""
LOOKUP_HIT_RATE_SQL = LOOKUP_KEYS_SQL + """
SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour_start, COUNT(*) AS keys, COUNT(txnid) AS hits,
       COUNT(*) - COUNT(txnid) AS misses, COUNT(txnid) / COUNT(*) AS hit_rate
FROM found GROUP BY 1
"""
MOVIES_SQL = r"""
WITH s AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM movie_lines),
movies AS (
  SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movieid, f[2] AS title,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f[4] AS FLOAT) END AS rating,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS duration
  FROM s WHERE len(f) = 5)
"""
MOVIE_ENRICH_SQL = MOVIES_SQL + "SELECT m.*, c.country FROM movies m JOIN movie_country c ON m.movieid = c.movieid"
MOVIE_SORT_SQL = MOVIES_SQL + "SELECT * FROM movies"
BOOK_QUARANTINE_SQL = """
SELECT line_id, file_name, value FROM book_lines
WHERE NOT COALESCE(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END, false)
"""
TOKENS_SQL = r"""
WITH t AS (
  SELECT line_id, arrived, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM word_lines),
tok AS (SELECT line_id, arrived, CAST(i AS INTEGER) AS position, toks[i + 1] AS token
        FROM t, unnest(range(len(toks))) AS r(i)),
win AS (
  SELECT line_id, start, make_timestamp(start) AS window_start, make_timestamp(start + 15000000) AS window_end
  FROM (SELECT line_id, epoch_us(arrived) AS us,
               CAST(floor((epoch_us(arrived) - 5000000) / 10000000) AS BIGINT) * 10000000 + 5000000 - k * 10000000 AS start
        FROM word_lines, (VALUES (0), (1)) v(k))
  WHERE us < start + 15000000)
"""
WORD_TOKENS_SQL = TOKENS_SQL + "SELECT line_id, position, token FROM tok"
WORD_COUNT_SQL = TOKENS_SQL + "SELECT token AS word, COUNT(*) AS count FROM tok GROUP BY token"
WORD_WINDOW_ROWS_SQL = TOKENS_SQL + """
SELECT w.line_id, w.window_start, w.window_end, l.value FROM win w JOIN word_lines l USING (line_id)
"""
WORD_WINDOW_COUNTS_SQL = TOKENS_SQL + """
SELECT w.window_start, w.window_end, t.token AS word, COUNT(*) AS count FROM win w JOIN tok t USING (line_id) GROUP BY ALL
"""
HEAVY_HITTERS_SQL = TOKENS_SQL + """
SELECT token AS word, COUNT(*) AS count FROM tok WHERE token <> '' GROUP BY token
HAVING COUNT(*) >= (SELECT COUNT(*) FROM tok WHERE token <> '') / 1000.0
"""
LINE_ECHO_SQL = "SELECT line_id, value FROM word_lines"


# ================================================================ landing-folder jobs

BOOK_LINE_SCHEMA = "line_id bigint, file_name string, value string"
MARKS_FILE_SCHEMA = "studid bigint, studname string, m1 int, m2 int, m3 int"


def recent_books_job(spark: SparkSession, landing: str, run: Run, max_files: int = 2) -> DataFrame:
    """Books written after 1900 from book-line files landing in ``landing``, two files per batch."""
    P.accept_repeated_keys(spark)
    lines = (spark.readStream.schema(BOOK_LINE_SCHEMA).option("maxFilesPerTrigger", max_files)
             .parquet(landing))
    return to_files(recent_books(lines, view=f"books_{run.suffix}"), run)


def marks_file_job(spark: SparkSession, landing: str, run: Run, max_files: int = 2) -> DataFrame:
    """Headerless mark CSV files landing in ``landing``, typed by the declared schema."""
    from feedyard.streaming.sources import stream_csv

    return to_files(stream_csv(spark, landing, MARKS_FILE_SCHEMA, max_files=max_files), run)
