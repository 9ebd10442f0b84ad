"""Reports over time against their reference SQL, and laws that hold between them."""

import os

import pytest

import oracle
from conftest import data_dir
from feedyard.plans import history as h

CASES = [
    (h.retail_customer_current, h.CUSTOMER_CURRENT_SQL), (h.retail_customer_history, h.CUSTOMER_HISTORY_SQL),
    (h.retail_cohort_retention, h.COHORT_RETENTION_SQL), (h.retail_profession_sales_history, h.PROFESSION_SALES_SQL),
    (h.insurance_issuer_date_changes, h.ISSUER_DATE_CHANGES_SQL), (h.txn_combined_ledger, h.COMBINED_LEDGER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_reports_match_reference_sql(spark, query, sql, scale):
    folder = os.path.join(data_dir(), scale)
    assert oracle.compare(query(spark, folder), oracle.duck(folder), sql) is None


def test_swapped_and_equal_dates(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    count = lambda a, b: {r.change: r["count"] for r in h.insurance_issuer_date_changes(spark, folder, a, b).groupBy("change").count().collect()}
    there, back = count("2019-10-01", "2019-10-02"), count("2019-10-02", "2019-10-01")
    assert there["appeared"] == back["disappeared"] and there["disappeared"] == back["appeared"]
    assert count("2019-10-01", "2019-10-01") == {}
