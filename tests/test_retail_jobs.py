"""Retail jobs with side effects: database loads, the pushed-down extract, catalog copies and the
validation quarantine."""

import os

from feedyard.plans import retail


def small(name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    return folder if os.path.isdir(folder) else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_validation_quarantines_with_first_failing_column(spark, scratch):
    # Made-up transactions for the test: one valid row and one failing each rule.
    data = [
        ("1", "01-31-2020", "7", "10.50", "p", "c", "x", "s", "cash"),
        ("x", "01-31-2020", "7", "10.50", "p", "c", "x", "s", "cash"),
        ("2", "2020-02-30", "7", "10.50", "p", "c", "x", "s", "cash"),
        ("3", "2020-02-03", None, "10.50", "p", "c", "x", "s", "cash"),
        ("4", "2020-02-03", "7", "10.505", "p", "c", "x", "s", "cash"),
    ]
    txns = spark.createDataFrame(data, ", ".join(f"{c} string" for c in retail.TXN_COLUMNS))
    out = os.path.join(scratch, "quarantine")
    valid, counts = retail.run_txn_validation(txns, out)
    assert counts == {"valid": 1, "invalid": 4}
    assert [r.txnid for r in valid.collect()] == [1]
    reasons = {r.txnid: r.reason for r in spark.read.option("header", True).csv(out).collect()}
    assert reasons == {"x": "txnid", "2": "txndate", "3": "custid", "4": "txnamt"}


def test_sales_report_order_and_hot_customer(spark):
    # Made-up rows: one customer holds most transactions; two versions of customer 2.
    txns = [(str(i), "01-01-2020", "1", "1.00", "p", "c", "x", "S", "cash") for i in range(50)]
    txns += [("99", "2020-01-02", "2", "5.00", "p", "c", "x", "S", "cash"), ("98", "", "2", "N/A", "p", "c", "x", "S", "cash")]
    custs = [("1", "a", "b", "30", "Pilot"), ("2", "c", "d", "40", "Cook"), ("2", "c", "d", "41", "Cook"),
             ("2", "c", "d", "40", "Cook")]
    t = spark.createDataFrame(txns, ", ".join(f"{c} string" for c in retail.TXN_COLUMNS))
    c = spark.createDataFrame(custs, ", ".join(f"{n} string" for n in retail.CUSTOMER_COLUMNS))
    got = [(r.profession, str(r.txndate), str(r.totalsales), r.noofsales) for r in retail.sales_report(t, c).collect()]
    assert got == [("Cook", "2020-01-02", "10.00", 2), ("Pilot", "2020-01-01", "50.00", 50), ("Cook", "None", "None", 2)]
