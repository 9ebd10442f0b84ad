"""Streams cut into several micro-batches give the same final answer as the whole tables."""

import os

import pytest

import oracle
from conftest import data_dir
from feedyard.streaming import jobs

CASES = {
    "txn_stream_dedup": (jobs.txn_stream_dedup, jobs.TXN_DEDUP_SQL),
    "txn_state_running_totals": (jobs.txn_state_running_totals, jobs.TXN_STATE_TOTALS_SQL),
    "txn_message_lateness": (jobs.txn_message_lateness, jobs.TXN_LATENESS_SQL),
    "txn_lookup_upsert": (jobs.txn_lookup_upsert, jobs.LOOKUP_UPSERT_SQL),
    "txn_lookup_database_upsert": (jobs.txn_lookup_database_upsert, jobs.LOOKUP_UPSERT_SQL),
    "txn_lookup_lines": (jobs.txn_lookup_lines, jobs.LOOKUP_LINES_SQL),
    "txn_lookup_hit_rate": (jobs.txn_lookup_hit_rate, jobs.LOOKUP_HIT_RATE_SQL),
    "student_running_sum": (jobs.student_running_sum, jobs.RUNNING_SUM_SQL),
    "word_running_count": (jobs.word_running_count, jobs.WORD_COUNT_SQL),
}
SOURCE = "odd" if os.path.isdir(os.path.join(data_dir(), "odd")) else "sf0.01"


@pytest.fixture(scope="module")
def split_tables(spark):
    """The tables of SOURCE, with the streamed ones written as five files each."""
    from feedyard.session import work_dir

    out = work_dir(spark, "split")
    src = os.path.join(data_dir(), SOURCE)
    for name in ("broker_messages", "word_lines"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).repartition(5).write.parquet(
            os.path.join(out, f"{name}.parquet"))
    for name in ("txn_store",):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_five_batches_equal_whole_table(spark, split_tables, name):
    query, sql = CASES[name]
    df = query(spark, split_tables, max_files=1)
    assert oracle.compare(df, oracle.duck(os.path.join(data_dir(), SOURCE)), sql) is None
