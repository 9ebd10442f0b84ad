"""Queries without reference SQL, checked against brute force or exact answers."""

import datetime as dt
import os

import oracle
from conftest import data_dir
from feedyard.plans import insurance
from feedyard.streaming import jobs


def folder():
    return os.path.join(data_dir(), "sf0.01")


def test_issuer_groups_match_union_find(spark):
    pairs = {(r.IssuerId, r.IssuerId2) for r in insurance.records(spark, folder()).select("IssuerId", "IssuerId2").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.issuer_id: (r.group_id, r.group_size) for r in insurance.issuer_id_groups(spark, folder()).collect()}
    assert got == want


def test_watermarked_hourly_sales_emit_closed_windows_exactly(spark):
    got = oracle.rows_of_spark(jobs.txn_hourly_sales_watermarked(spark, folder()))
    con = oracle.duck(folder())
    last = con.execute(jobs.TXN_FIELDS_SQL + "SELECT MAX(event_time) FROM typed").fetchone()[0]
    closed = (f"SELECT * FROM ({jobs.TXN_HOURLY_SQL}) "
              f"WHERE window_end <= TIMESTAMP '{last}' - INTERVAL 1 HOUR")
    want = oracle.rows_of_sql(con, closed)
    assert got and got == want


def test_marks_database_rows(spark):
    df = jobs.student_marks_to_database(spark, folder())
    rows = df.collect()
    assert all(r.current_dt == dt.datetime.now(dt.timezone.utc).date() or r.current_dt == dt.date.today() for r in rows)
    assert all(r.Batch is not None for r in rows)
    got = oracle.rows_of_spark(df.select("value"))
    assert got == oracle.rows_of_sql(oracle.duck(folder()), jobs.MARKS_MESSAGE_SQL)


def test_movie_database_rows(spark):
    df = jobs.movie_stream_to_database(spark, folder())
    assert df.filter("created_dt IS NULL").count() == 0
    got = oracle.rows_of_spark(df.drop("created_dt"))
    assert got == oracle.rows_of_sql(oracle.duck(folder()), jobs.MOVIE_SORT_SQL)


def test_txn_database_rows(spark):
    df = jobs.txn_stream_to_database(spark, folder())
    assert df.filter("load_ts IS NULL").count() == 0
    sql = jobs.TXN_FIELDS_SQL + r"""
SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS txnid, f[2] AS txndate,
       CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS txncustid,
       CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[4] AS FLOAT) END AS txnamt,
       f[5] AS txncategory, f[6] AS txnproduct, f[7] AS txncity, f[8] AS txnstate, f[9] AS txnpaytype
FROM txn
"""
    assert oracle.rows_of_spark(df.drop("load_ts")) == oracle.rows_of_sql(oracle.duck(folder()), sql)
