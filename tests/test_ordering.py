"""Reports whose row order is part of the result."""

import os
from decimal import Decimal

from conftest import data_dir
from feedyard.plans import insurance, retail


def folder():
    return os.path.join(data_dir(), "sf0.01")


def test_sales_report_latest_date_first_then_smallest_total(spark):
    rows = [(r.txndate, r.totalsales) for r in retail.retail_sales_report(spark, folder()).collect()]

    def key(row):
        day, total = row
        # Dates descending with no date last; totals ascending with no total first.
        return (day is None, -day.toordinal() if day else 0, total is not None, total or Decimal(0))

    assert rows == sorted(rows, key=key)


def test_profession_profile_by_profession_descending(spark):
    profs = [r.prof for r in insurance.insurance_profession_profile(spark, folder()).collect()]
    assert profs == sorted(profs, reverse=True)


def test_protocol_profile_by_count_descending(spark):
    rows = [(r["count"], r.protocol) for r in insurance.insurance_protocol_profile(spark, folder()).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[0], r[1]))
