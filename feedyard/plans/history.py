"""Reports over time: customer versions, retention, sales by former profession, issuer changes, and a ledger of
all transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.parse import utc_date
from feedyard.operators import feed_lines as fl
from feedyard.plans.insurance import CLASSIFIED_LINES_SQL, DEFAULT_SPLIT_DATES, FEED_COLUMNS, distinct_records
from feedyard.plans.retail import CUSTOMER_COLUMNS, MONEY, txn_amount, txn_date
from feedyard.sources.tables import read_table
from feedyard.streaming.jobs import TXN_FIELDS_SQL, txn_stream_dedup

ATTRIBUTES = CUSTOMER_COLUMNS[1:]


def newest_rows(loads: DataFrame, *keys: str) -> DataFrame:
    """The row with the latest ``loaded_at``, then the largest ``row_id``, per ``keys``."""
    newest = F.max_by(F.struct(*CUSTOMER_COLUMNS, "loaded_at"), F.struct("loaded_at", "row_id"))
    return loads.groupBy(*keys).agg(newest.alias("_r")).select("_r.*")


def retail_customer_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer id: its newest load, taken whole."""
    return newest_rows(read_table(spark, folder, "retail_customer_loads"), "custid")


def customer_periods(loads: DataFrame) -> DataFrame:
    """Every period in which a customer's attributes stayed the same, open-ended for the current one.

    A customer has one row per load at most when the windows see it.
    """
    order = Window.partitionBy("custid").orderBy("loaded_at")
    same = F.lit(True)
    for name in ATTRIBUTES:
        same = same & F.col(name).eqNullSafe(F.lag(name).over(order))
    marked = newest_rows(loads, "custid", "loaded_at").withColumn("_same", same & (F.row_number().over(order) > 1))
    return marked.filter(~F.col("_same")).select(
        *CUSTOMER_COLUMNS, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(order).alias("valid_to"))


def retail_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's attributes with the period in which it was valid."""
    return customer_periods(read_table(spark, folder, "retail_customer_loads"))


def cohort_retention(txns: DataFrame) -> DataFrame:
    """Customers who buy again, by month of first purchase and months since. Purchases are reduced to the
    distinct months of each customer before anything else, so a busy customer is a few rows."""
    months = txns.select("custid", F.trunc(txn_date(), "month").alias("month")).dropna().groupBy("custid").agg(
        F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = months.select("cohort_month", F.explode("months").alias("month")).groupBy(
        "cohort_month", since.alias("months_since")).agg(F.count("*").alias("customers"))
    everyone = F.max("customers").over(Window.partitionBy("cohort_month"))  # all have bought in month 0
    return counts.select("*", (F.col("customers") / everyone).alias("retention"))


def retail_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers who buy again in later months, by the month of their first purchase."""
    return cohort_retention(read_table(spark, folder, "retail_txns"))


def profession_sales_history(txns: DataFrame, loads: DataFrame) -> DataFrame:
    """Monthly sales by the profession each customer had on the day of the transaction.

    Transactions are summed per customer and day first; each sum then meets the one version that was
    valid on its day.
    """
    daily = txns.groupBy("custid", txn_date().alias("day")).agg(
        F.sum(txn_amount()).alias("amount"), F.count("*").alias("n"))
    by_day = loads.groupBy("custid", utc_date("loaded_at").alias("since")).agg(
        F.max_by(F.struct("profession"), F.struct("loaded_at", "row_id")).alias("_r"))
    until = F.lead("since").over(Window.partitionBy("custid").orderBy("since"))
    versions = by_day.select(F.col("custid").alias("_id"), "_r.profession", "since", until.alias("until"))
    valid = (F.col("since") <= F.col("day")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    return daily.join(versions, (F.col("custid") == F.col("_id")) & valid, "left").groupBy(
        F.trunc("day", "month").alias("month"), "profession").agg(
        F.sum("amount").cast(MONEY).alias("sales"), F.sum("n").alias("txns"))


def retail_profession_sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales by former profession, every transaction counted once."""
    return profession_sales_history(read_table(spark, folder, "retail_txns"), read_table(spark, folder, "retail_customer_loads"))


def issuer_date_changes(records: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """Records of either date without an equal one on the other, as appeared, disappeared or changed.

    Records belong together if both issuer ids and the customer number are equal, nulls included.
    """
    first, last = F.lit(from_date).cast("date"), F.lit(to_date).cast("date")
    both = records.filter(F.col("BusinessDate").isin(first, last))
    contents = [c for c in FEED_COLUMNS if c != "BusinessDate"]
    dates = 1 if from_date == to_date else 2
    single = both.groupBy(*contents).agg(F.min("BusinessDate").alias("BusinessDate"), F.count("*").alias("n")).filter(
        F.col("n") < dates)
    keys = ["IssuerId", "IssuerId2", "custnum"]
    known = both.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.bool_or(F.col("BusinessDate") == first).alias("before"), F.bool_or(F.col("BusinessDate") == last).alias("after"))
    together = F.lit(True)
    for k in keys:
        together = together & F.col(k).eqNullSafe(F.col(f"_{k}"))
    change = F.when(~F.col("after"), "disappeared").when(~F.col("before"), "appeared").otherwise("changed")
    return single.join(known, together).select(*FEED_COLUMNS, change.alias("change"))


def insurance_issuer_date_changes(spark: SparkSession, folder: str, from_date: str = DEFAULT_SPLIT_DATES[0],
                                  to_date: str = DEFAULT_SPLIT_DATES[1]) -> DataFrame:
    """Daily feed records that appear, disappear or change between two business dates."""
    lines = read_table(spark, folder, "insurance_daily_lines")
    return issuer_date_changes(distinct_records(fl.feed_records(fl.classify_lines(lines))), from_date, to_date)


LEDGER = ["txnid", "txndate", "custid", "amount", "product", "category", "city", "state", "ptype"]


def combined_ledger(batch: DataFrame, store: DataFrame, stream: DataFrame) -> DataFrame:
    """Transactions of three sources with their columns matched by meaning, repeats left out.

    ``stream`` has one row per transaction id, so it holds no repeats and isn't searched for them.
    """
    parts = {
        "batch": batch.select("txnid", txn_date().alias("txndate"), "custid", txn_amount().alias("amount"), "product",
                              "category", "city", "state", "ptype"),
        "store": store.select("txnid", txn_date().alias("txndate"), F.col("txncustid").alias("custid"),
                              txn_amount("amount").alias("amount"), "product", "category", "city", "state",
                              F.col("paymenttype").alias("ptype")),
        "stream": stream.select(F.col("txnid").cast("string"), utc_date("event_time").alias("txndate"), "custid", "amount",
                                "product", "category", "city", "state", F.col("paytype").alias("ptype")),
    }
    once = {"batch": parts["batch"].distinct(), "store": parts["store"].distinct(), "stream": parts["stream"]}
    rows = [part.select(F.lit(name).alias("source"), *LEDGER) for name, part in once.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def txn_combined_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Batch, stored and streamed transactions as one typed ledger without repeats."""
    return combined_ledger(read_table(spark, folder, "retail_txns"), read_table(spark, folder, "txn_store"),
                           txn_stream_dedup(spark, folder))


# ================================================================ reference SQL (DuckDB) for tests

_DATE_SQL = r"""COALESCE(CASE WHEN regexp_full_match(txndate, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
  THEN TRY_CAST(try_strptime(txndate, '%m-%d-%Y') AS DATE) END,
  CASE WHEN regexp_full_match(txndate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(txndate, '%Y-%m-%d') AS DATE) END)"""
_AMOUNT_SQL = r"CASE WHEN regexp_full_match({a}, '-?[0-9]+(\.[0-9]{{1,2}})?') THEN TRY_CAST({a} AS DECIMAL(12,2)) END"
CUSTOMER_CURRENT_SQL = """
SELECT custid, fname, lname, age, profession, loaded_at FROM retail_customer_loads
QUALIFY row_number() OVER (PARTITION BY custid ORDER BY loaded_at DESC, row_id DESC) = 1
"""
CUSTOMER_HISTORY_SQL = """
WITH v AS (SELECT * FROM retail_customer_loads
           QUALIFY row_number() OVER (PARTITION BY custid, loaded_at ORDER BY row_id DESC) = 1),
m AS (SELECT *, row(fname, lname, age, profession)::VARCHAR AS a FROM v),
c AS (SELECT * FROM m QUALIFY a IS DISTINCT FROM lag(a) OVER (PARTITION BY custid ORDER BY loaded_at))
SELECT custid, fname, lname, age, profession, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY custid ORDER BY loaded_at) AS valid_to FROM c
"""
COHORT_RETENTION_SQL = f"""
WITH t AS (SELECT DISTINCT custid, date_trunc('month', {_DATE_SQL})::DATE AS m FROM retail_txns WHERE custid IS NOT NULL),
c AS (SELECT custid, m, min(m) OVER (PARTITION BY custid) AS cohort_month FROM t WHERE m IS NOT NULL),
n AS (SELECT cohort_month, date_diff('month', cohort_month, m)::INTEGER AS months_since, count(*) AS customers FROM c GROUP BY ALL)
SELECT *, customers / first(customers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS retention FROM n
"""
PROFESSION_SALES_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS i, custid, {_DATE_SQL} AS d, {_AMOUNT_SQL.format(a="txnamt")} AS amount FROM retail_txns),
j AS (SELECT t.i, any_value(t.d) AS d, any_value(t.amount) AS amount,
             arg_max(row(l.profession), row(l.loaded_at, l.row_id)) FILTER (l.row_id IS NOT NULL) AS p
      FROM t LEFT JOIN retail_customer_loads l ON l.custid = t.custid AND l.loaded_at::DATE <= t.d GROUP BY t.i)
SELECT date_trunc('month', d)::DATE AS month, p[1] AS profession, CAST(sum(amount) AS DECIMAL(22,2)) AS sales, count(*) AS txns
FROM j GROUP BY ALL
"""
ISSUER_DATE_CHANGES_SQL = CLASSIFIED_LINES_SQL.replace("insurance_lines", "insurance_daily_lines") + f""",
r AS (SELECT DISTINCT {", ".join(FEED_COLUMNS)} FROM records WHERE BusinessDate IN ('2019-10-01', '2019-10-02'))
SELECT a.*, CASE WHEN NOT EXISTS (FROM r b WHERE b.BusinessDate <> a.BusinessDate AND b.IssuerId IS NOT DISTINCT FROM a.IssuerId
                    AND b.IssuerId2 IS NOT DISTINCT FROM a.IssuerId2 AND b.custnum IS NOT DISTINCT FROM a.custnum)
  THEN CASE WHEN a.BusinessDate = '2019-10-01' THEN 'disappeared' ELSE 'appeared' END ELSE 'changed' END AS change
FROM r a WHERE NOT EXISTS (FROM r b WHERE b.BusinessDate <> a.BusinessDate
  AND {" AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in FEED_COLUMNS if c != "BusinessDate")})
"""
COMBINED_LEDGER_SQL = TXN_FIELDS_SQL + f"""
SELECT DISTINCT 'batch' AS source, txnid, {_DATE_SQL} AS txndate, custid, {_AMOUNT_SQL.format(a="txnamt")} AS amount,
       product, category, city, state, ptype FROM retail_txns
UNION ALL SELECT DISTINCT 'store', txnid, {_DATE_SQL}, txncustid, {_AMOUNT_SQL.format(a="amount")}, product, category, city, state,
       paymenttype FROM txn_store
UNION ALL SELECT DISTINCT 'stream', txnid::VARCHAR, event_time::DATE, custid, amount, product, category, city, state, paytype FROM dedup
"""
