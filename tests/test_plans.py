"""Plans: filters and projections reach the scan, no Python runs in built-in jobs, and no job
moves a whole input into one partition."""

import contextlib
import io
import os
import re

import pytest

from feedyard.plans import history, insurance, recommendations, retail
from feedyard.sources.tables import read_table
from feedyard.streaming import parsing as P


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("build", [
    lambda s: insurance.insurance_cleanse_audit(s, folder()),
    lambda s: insurance.insurance_typed_csv_load(s, folder()),
    lambda s: insurance.insurance_enrich(s, folder()),
    lambda s: retail.sales_report(read_table(s, folder(), "retail_txns"), read_table(s, folder(), "retail_customers")),
    lambda s: retail.retail_top_products_by_state(s, folder()),
    lambda s: retail.retail_rolling_state_sales(s, folder()),
    lambda s: P.books(read_table(s, folder(), "book_lines")),
])
def test_no_python_and_no_single_partition(spark, build):
    text = plan_text(build(spark))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "SinglePartition"):
        assert bad not in text


def test_scan_reads_only_needed_columns_with_pushed_filters(spark):
    text = plan_text(insurance.insurance_typed_csv_load(spark, folder()))
    assert "ReadSchema: struct<feed_name:string,line_no:bigint,value:string>" in text
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("Not(EqualTo(line_no,1))" in line for line in pushed)
    text = plan_text(retail.sales_report(read_table(spark, folder(), "retail_txns"),
                                         read_table(spark, folder(), "retail_customers")))
    assert "ReadSchema: struct<txnid:string,txndate:string,custid:string,txnamt:string,state:string>" in text


def test_feed_lines_are_never_shuffled(spark):
    text = plan_text(insurance.insurance_cleanse_audit(spark, folder()))
    assert text.count("hashpartitioning(feed_name") <= 1
    assert "SortMergeJoin" not in text


def test_offers_are_not_shuffled(spark, monkeypatch):
    plans, stage = {}, recommendations.stage

    def noted(df, name):
        plans[name] = plan_text(df)
        return stage(df, name)

    monkeypatch.setattr(recommendations, "stage", noted)
    recommendations.recommend_products(read_table(spark, folder(), "retail_txns"))
    assert plans["recommendations"].count("hashpartitioning") == 1


def test_offers_are_not_shuffled_when_similar_products_are_too_many_to_broadcast(spark, monkeypatch):
    odd = [(None, "tent"), ("c0", None), ("", "rope"), ("", ""), ("c1", "tent"), ("c1", "tent")]
    bought = [(f"c{c}", f"p{c * k % 11}") for c in range(40) for k in range(1, 2 + c % 5)]
    txns = spark.createDataFrame(odd + bought, "custid string, product string")
    expected = sorted(recommendations.recommend_products(txns).collect())
    plans, stage, limit = {}, recommendations.stage, "spark.sql.autoBroadcastJoinThreshold"

    def noted(df, name):
        plans[name] = plan_text(df)
        return stage(df, name)

    monkeypatch.setattr(recommendations, "stage", noted)
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        assert sorted(recommendations.recommend_products(txns).collect()) == expected
    finally:
        spark.conf.set(limit, before)
    assert len(expected) > 40
    assert "BroadcastHashJoin" not in plans["recommendations"]
    assert "hashpartitioning(like" not in plans["recommendations"]


def shuffled_columns(df) -> list[str]:
    """The input line of every shuffle in the plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text(df))


def test_duplicate_search_moves_no_whole_rows(spark):
    same = ["01-01-2011", "c1", "5.00", "ab", "c", "x", None, "cash"]
    other = [["01-01-2011", "c1", "5.00", "a", "bc", "x", None, "cash"], ["01-01-2011", "c1", "5.00", "ab", "c", None, "x", "cash"],
             ["01-01-2011", "c1", "5.00", "ab", "c", "x", "", "cash"], [None] * 8]
    rows = [("1", same), ("1", same), ("2", same), *[("3", row) for row in [same, same, *other]], (None, same), (None, other[0]), ("", same)]
    txns = spark.createDataFrame([[i, *row] for i, row in rows], ", ".join(f"{c} string" for c in retail.TXN_COLUMNS))
    found = retail.duplicate_txns(txns)
    moved = shuffled_columns(found)
    assert len(moved) == 2 and not any("product" in columns for columns in moved)
    assert {tuple(r) for r in found.collect()} == {("1", 2, 1), ("3", 6, 5), (None, 2, 2)}


def test_ledger_does_not_search_streamed_rows_for_repeats(spark):
    txns, store = read_table(spark, folder(), "retail_txns"), read_table(spark, folder(), "txn_store")
    typed = P.typed_txns(read_table(spark, folder(), "broker_messages"))
    moved = shuffled_columns(history.combined_ledger(txns, store, typed))
    assert len(moved) == 2 and not any("event_time" in columns or "source" in columns for columns in moved)


def test_default_stream_plans_run_no_python(spark):
    from feedyard.streaming import jobs
    from feedyard.streaming import parsing as P
    from feedyard.streaming.sources import broker_stream, stream_table

    typed = P.typed_txns(broker_stream(spark, folder(), "txns"))
    plans = [
        jobs.dedup_txns(typed),
        typed.dropDuplicates(["txnid"]).groupBy("state").count(),
        jobs.word_counts(stream_table(spark, folder(), "word_lines")),
        P.books(stream_table(spark, folder(), "book_lines")),
    ]
    for sdf in plans:
        text = plan_text(sdf)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
            assert bad not in text
