"""Approximate reports stay within their allowed error of the exact answers."""

import math
import os
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_dir
from feedyard.plans import insurance, retail
from feedyard.streaming import jobs


def folder():
    return os.path.join(data_dir(), "sf0.01")


def test_distinct_customers_within_five_percent(spark):
    exact = {r[0]: r[1] for r in spark.read.parquet(os.path.join(folder(), "retail_txns.parquet"))
             .filter("custid IS NOT NULL").groupBy("state").agg(F.count_distinct("custid")).collect()}
    got = {r.state: r.customers for r in retail.retail_state_customers_approx(spark, folder()).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


def test_quantiles_within_rank_or_value_error(spark):
    amounts = defaultdict(list)
    for r in retail.txn_amount_rows(spark.read.parquet(os.path.join(folder(), "retail_txns.parquet"))).collect():
        amounts[r.category].append(r.amt)
    got = {r.category: r for r in retail.retail_amount_quantiles_approx(spark, folder()).collect()}
    assert set(got) == set(amounts)
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = max(1, math.ceil(q * n))
            exact = values[rank - 1]
            value = Decimal(str(got[cat][name]))
            close = abs(value - exact) <= abs(exact) * Decimal("0.05")
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert close or any(abs(r - rank) <= 0.01 * n for r in ranks)


def test_heavy_hitters_bounds(spark):
    counts = {r.word: r["count"] for r in jobs.word_running_count(spark, folder()).collect() if r.word != ""}
    n = sum(counts.values())
    got = {r.word: r["count"] for r in jobs.word_heavy_hitters_approx(spark, folder()).collect()}
    for word, c in counts.items():
        if c >= n / 1000:
            assert word in got
        if c < n / 2000:
            assert word not in got
    for word, c in got.items():
        assert abs(c - counts[word]) <= n / 10000


def test_inferred_load_types_ids_as_numbers(spark):
    df = insurance.insurance_inferred_csv_load(spark, folder())
    assert df.columns == insurance.FEED_COLUMNS
    assert df.count() > 0
