"""Streams over landing folders: running counts across batches and restarts, windows, upserts and
exactly-once database appends."""

import datetime as dt
import os
from feedyard.streaming import jobs
from feedyard.streaming.delivery import (
    CHANGES, keep_batch, keep_changes, latest_per_key, read_batches, run_to_end,
)
from feedyard.streaming.sources import stream_lines


def land(path, name, lines, mtime=None):
    os.makedirs(path, exist_ok=True)
    target = os.path.join(path, name)
    with open(target, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    if mtime is not None:
        # Files are picked up in modification-time order.
        os.utime(target, (mtime, mtime))


def counts(df):
    return {r["word"]: r["count"] for r in df.collect()}


def test_running_count_complete_mode_survives_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    run = jobs.Run(spark, "running")
    land(landing, "0.txt", ["a b", "a"])

    def once():
        return counts(jobs.to_snapshots(jobs.word_counts(stream_lines(spark, landing, max_files=1)), run))

    assert once() == {"a": 2, "b": 1}
    land(landing, "1.txt", ["c a"])
    assert once() == {"a": 3, "b": 1, "c": 1}
    land(landing, "2.txt", ["b"])
    assert once() == {"a": 3, "b": 2, "c": 1}


def test_update_mode_emits_only_changed_words(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, "0.txt", ["a b", "a"], mtime=1_600_000_000)
    land(landing, "1.txt", ["c a"], mtime=1_600_000_100)
    run = jobs.Run(spark, "updates")
    sdf = jobs.word_counts(stream_lines(spark, landing, max_files=1))
    writer = sdf.writeStream.outputMode("update").foreachBatch(lambda df, i: keep_batch(df, i, run.output))
    run_to_end(writer, run.checkpoint)
    per_batch = {}
    for r in read_batches(spark, run.output).collect():
        per_batch.setdefault(r["_batch"], {})[r["word"]] = r["count"]
    assert [per_batch[b] for b in sorted(per_batch)] == [{"a": 2, "b": 1}, {"a": 3, "c": 1}]


def test_sliding_windows_fifteen_by_ten_offset_five(spark):
    base = dt.datetime(2020, 3, 2, 0, 0, 0)
    rows = [(s, base + dt.timedelta(seconds=s)) for s in (0, 5, 10, 15, 20, 25)]
    df = spark.createDataFrame(rows, "s int, arrived timestamp").select("s", jobs.sliding_windows().alias("w"))
    got = {}
    for r in df.collect():
        start = int((r.w.start - base).total_seconds())
        got.setdefault(start, []).append(r.s)
    assert {k: sorted(v) for k, v in got.items()} == {-5: [0, 5], 5: [5, 10, 15], 15: [15, 20, 25], 25: [25]}


def test_keys_of_a_single_batch_are_read_without_a_shuffle(spark, scratch):
    path = f"{scratch}/single"
    def moved(**how):
        return "Exchange" in latest_per_key(spark, path, ["key"], **how)._jdf.queryExecution().executedPlan().toString()

    keep_changes(spark.createDataFrame([("a", 1), (None, 2), ("", 3)], "key string, v int"), 0, path, ["key"])
    assert {tuple(r) for r in latest_per_key(spark, path, ["key"], keys_once=True).collect()} == {("a", 1), (None, 2), ("", 3)}
    assert moved() and not moved(keys_once=True)
    keep_changes(spark.createDataFrame([("a", 4), (None, 5)], "key string, v int"), 1, path, ["key"])
    assert {tuple(r) for r in latest_per_key(spark, path, ["key"], keys_once=True).collect()} == {("a", 4), (None, 5), ("", 3)}


def test_upsert_replaces_only_repeated_keys(spark, scratch):
    path = os.path.join(scratch, "target")
    keep_changes(spark.createDataFrame([("1", "a"), ("2", "b")], "txnid string, v string"), 0, path, ["txnid"])
    for _ in range(2):
        keep_changes(spark.createDataFrame([("2", "B"), ("9", "z")], "txnid string, v string"), 1, path, ["txnid"])
    got = {r.txnid: r.v for r in latest_per_key(spark, path, ["txnid"]).collect()}
    assert got == {"1": "a", "2": "B", "9": "z"}


def test_fifty_batches_take_a_fixed_number_of_folders(spark, scratch):
    path, want = os.path.join(scratch, "target"), {}
    for i in range(50):
        rows = [(f"only {i}", i), ("always", i), (f"now and then {i % 7}", i)]
        want.update(rows)
        for _ in range(2 if i % 8 == 7 or i == 20 else 1):  # some batches are repeated, those that merge too
            keep_changes(spark.createDataFrame(rows, "key string, v int").coalesce(1), i, path, ["key"])
        if i in (6, 7, 8, 30):
            assert {r.key: r.v for r in latest_per_key(spark, path, ["key"]).collect()} == want
    assert {r.key: r.v for r in latest_per_key(spark, path, ["key"]).collect()} == want
    assert len(os.listdir(path)) == CHANGES + 2


def test_lookup_keeps_one_row_per_key_with_nulls_on_miss(spark):
    keys = spark.createDataFrame([("1",), ("1",), ("9",)], "txnid string")
    store = spark.createDataFrame([("1", "2020-01-01")], "txnid string, txndate string")
    got = sorted((r.txnid, r.txndate) for r in jobs.lookup(keys, store).collect())
    assert got == [("1", "2020-01-01"), ("1", "2020-01-01"), ("9", None)]


BROKER_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def messages(spark, rows):
    base = dt.datetime(2020, 3, 2, 12, 0, 0)
    data = [(t, p, o, base + dt.timedelta(seconds=o), None, bytearray(v.encode())) for t, p, o, v in rows]
    return spark.createDataFrame(data, BROKER_SCHEMA)


def test_dedup_remembers_ids_across_restarts(spark, scratch):
    # Made-up transaction messages: a later redelivery with a changed amount must not win.
    folder = os.path.join(scratch, "tables")
    table = os.path.join(folder, "broker_messages.parquet")
    first = "7,2020-03-02 11:00:00,1,10.00,Games,Ball,Town,Ohio,cash"
    messages(spark, [("txns", 0, 1, first), ("txns", 0, 2, first)]).write.parquet(table)
    run = jobs.Run(spark, "dedup_restart")
    assert jobs.deduplicated_txns(spark, folder, run).count() == 1
    later = "7,2020-03-02 11:00:00,1,99.00,Games,Ball,Town,Ohio,cash"
    other = "8,2020-03-02 11:30:00,2,5.00,Games,Bat,Town,Utah,card,"
    messages(spark, [("txns", 0, 3, later), ("txns", 1, 0, other), ("marks", 0, 0, "1,a,1,2,3")]) \
        .write.mode("append").parquet(table)
    got = {r.txnid: r for r in jobs.deduplicated_txns(spark, folder, run).collect()}
    assert sorted(got) == [7, 8]
    assert str(got[7].amount) == "10.00" and got[8].state == "Utah"
    hourly = {(r.window_start.hour, r.category): (r.txns, str(r.amount)) for r in
              jobs.hourly_category_sales(jobs.deduplicated_txns(spark, folder, run)).collect()}
    assert hourly == {(11, "Games"): (2, "15.00")}


def test_empty_input_gives_empty_results(spark, scratch):
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame([], "line_id bigint, arrived timestamp, value string").write.parquet(
        os.path.join(folder, "word_lines.parquet"))
    assert jobs.word_running_count(spark, folder).count() == 0
    messages(spark, [("marks", 0, 0, "1,a,1,2,3")]).write.parquet(os.path.join(folder, "broker_messages.parquet"))
    assert jobs.txn_stream_dedup(spark, folder).count() == 0


def test_running_totals_move_to_the_smallest_copy_across_restarts(spark, scratch):
    # Made-up transaction messages: the copy in the smaller partition arrives in a later batch.
    folder = os.path.join(scratch, "tables")
    table = os.path.join(folder, "broker_messages.parquet")
    messages(spark, [("txns", 1, 5, "7,2020-03-02 11:00:00,1,10.00,Games,Ball,Town,Ohio,cash"),
                     ("txns", 1, 6, "8,2020-03-02 11:00:00,1,N/A,Games,Ball,Town,Iowa,cash")]).write.parquet(table)
    run = jobs.Run(spark, "totals_restart")

    def totals():
        found = jobs.txn_state_running_totals(spark, folder, run=jobs.Run(spark, "again", run.base))
        return {r.state: (r.txns, None if r.amount is None else str(r.amount)) for r in found.collect()}

    assert totals() == {"Ohio": (1, "10.00"), "Iowa": (1, None)}
    messages(spark, [("txns", 0, 9, "7,2020-03-02 11:00:00,1,3.00,Games,Ball,Town,Utah,cash"),
                     ("txns", 1, 7, "7,2020-03-02 11:00:00,1,99.00,Games,Ball,Town,Ohio,cash")]) \
        .write.mode("append").parquet(table)
    assert totals() == {"Utah": (1, "3.00"), "Iowa": (1, None)}


def test_jobs_go_on_from_an_earlier_run(spark, scratch):
    # Made-up messages: the second call sees one more file and the run of the first.
    folder = os.path.join(scratch, "tables")
    table = os.path.join(folder, "broker_messages.parquet")
    cases = {
        "database": lambda run: [r.StudName for r in jobs.student_marks_to_database(spark, folder, run=run).collect()],
        "sum": lambda run: [r.StudName for r in jobs.student_running_sum(spark, folder, run=run).collect()],
        "files": lambda run: [r.StudName for r in jobs.student_marks_totals(spark, folder, run=run).collect()],
    }
    runs = {name: jobs.Run(spark, name) for name in cases}
    for n, want in ((1, ["Ann"]), (2, ["Ann", "Bo"])):
        name = want[-1]
        messages(spark, [("marks", 0, n, f"{n},{name},1,2,3")]).write.mode("append").parquet(table)
        for case, call in cases.items():
            assert sorted(call(jobs.Run(spark, case, runs[case].base))) == want, case


def test_folder_tables_named_by_uri_are_streamed(spark):
    from conftest import data_dir

    lines = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "word_lines.parquet"))
    path = f"file://{jobs.work_dir(spark, 'uri').replace('file://', '').replace('file:', '')}"
    lines.repartition(3).write.parquet(f"{path}/word_lines.parquet")
    want = jobs.word_running_count(spark, os.path.join(data_dir(), "sf0.001"))
    got = jobs.word_running_count(spark, path)
    assert got.count() > 0 and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
