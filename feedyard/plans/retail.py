"""Retail ETL and reports over the headerless customer and transaction CSV loads.

The transaction feed is the largest input and one walk-in customer holds about a tenth of it,
so every report aggregates transactions *before* any join or window: the hot customer then
contributes a handful of pre-summed rows instead of a tenth of the feed, and Spark's partial
(map-side) aggregation absorbs the repeats. Joins are plain equi-joins; adaptive execution
broadcasts the customer side only when its measured size is small and otherwise splits skewed
partitions of a sort-merge join.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.parse import RETAIL_DATE_FORMATS, date_any, decimal_text, integer_text
from feedyard.operators.joins import join_facts
from feedyard.session import work_dir
from feedyard.sinks.files import write_csv
from feedyard.sources.jdbc import JdbcTarget, quoted, read_jdbc_query, read_jdbc_table, stage_jdbc
from feedyard.sources.tables import read_table

log = logging.getLogger(__name__)

CUSTOMER_COLUMNS = ["custid", "fname", "lname", "age", "profession"]
TXN_COLUMNS = ["txnid", "txndate", "custid", "txnamt", "product", "category", "city", "state", "ptype"]
MONEY = "decimal(22,2)"


def txn_date(col="txndate"):
    """Transaction date text, month-first or ISO, as a date."""
    return date_any(col, RETAIL_DATE_FORMATS)


def txn_amount(col="txnamt"):
    """Amount text with optional minus and at most two places, as ``decimal(12,2)``."""
    return decimal_text(col, 12, 2)


# ---------------------------------------------------------------- sales report (flagship)

def sales_report(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales by state, customer profession and date: sum of amounts and count of transactions.

    Customers are first made distinct (repeated loads); a transaction joins every customer row
    with the same ``custid`` text. Transactions are pre-aggregated per (custid, state, date), so
    the join sees one row per customer and day instead of one per transaction.
    """
    per_customer_day = (
        txns.select("custid", "state", txn_date().alias("txndate"), txn_amount().alias("txnamt"), "txnid")
        .filter(F.col("custid").isNotNull())
        .groupBy("custid", "state", "txndate")
        .agg(F.sum("txnamt").alias("amt"), F.count("txnid").alias("n"))
    )
    # Distinct whole customer rows, projected to (custid, profession): several versions with
    # the same profession each join, so keep how many there are.
    versions = (
        customers.filter(F.col("custid").isNotNull()).distinct()
        .groupBy("custid", "profession").agg(F.count("*").alias("copies"))
    )
    joined = join_facts(per_customer_day, versions, "custid", "inner")
    return (
        joined.groupBy("state", "profession", "txndate")
        .agg(
            F.sum(F.col("amt") * F.col("copies")).cast(MONEY).alias("totalsales"),
            F.sum(F.col("n") * F.col("copies")).alias("noofsales"),
        )
        .orderBy(F.desc("txndate"), F.asc("totalsales"))
    )


SALES_REPORT_SQL = """
WITH custs AS (SELECT DISTINCT * FROM retail_customers),
t AS (
  SELECT state, custid, txnid,
         COALESCE(CASE WHEN regexp_full_match(txndate, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                       THEN TRY_CAST(try_strptime(txndate, '%m-%d-%Y') AS DATE) END,
                  CASE WHEN regexp_full_match(txndate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(try_strptime(txndate, '%Y-%m-%d') AS DATE) END) AS txndate,
         CASE WHEN regexp_full_match(txnamt, '-?[0-9]+(\\.[0-9]{1,2})?')
              THEN TRY_CAST(txnamt AS DECIMAL(12,2)) END AS txnamt
  FROM retail_txns)
SELECT t.state, c.profession, t.txndate,
       CAST(SUM(t.txnamt) AS DECIMAL(22,2)) AS totalsales, COUNT(t.txnid) AS noofsales
FROM t JOIN custs c ON t.custid = c.custid
GROUP BY t.state, c.profession, t.txndate
"""


def load_retail_tables(spark: SparkSession, customers: DataFrame, txns: DataFrame, target: JdbcTarget,
                       customer_table: str = "RETAIL_CUSTOMERS", txn_table: str = "RETAIL_TXNS") -> None:
    """Stage both loads in the database, replacing earlier contents so a rerun never doubles rows."""
    stage_jdbc(customers.select(*CUSTOMER_COLUMNS), target, customer_table)
    stage_jdbc(txns.select(*TXN_COLUMNS), target, txn_table)


def run_sales_report(spark: SparkSession, customers: DataFrame, txns: DataFrame, target: JdbcTarget,
                     output_path: str, customer_table: str = "RETAIL_CUSTOMERS",
                     txn_table: str = "RETAIL_TXNS") -> DataFrame:
    """The retail ETL job: stage both CSV loads in the database, read them back, build the report,
    append it as pipe-separated lines without header to ``output_path`` and return it."""
    load_retail_tables(spark, customers, txns, target, customer_table, txn_table)
    report = sales_report(read_jdbc_table(spark, target, txn_table), read_jdbc_table(spark, target, customer_table))
    # The report is small (one row per state, profession and day): keep it for the file
    # append and the caller instead of reading the database twice.
    report = report.persist()
    write_csv(report, output_path, sep="|", header=False, mode="append")
    return report


def retail_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales report over the customer and transaction loads, through the session's database."""
    out = work_dir(spark, "sales_report")
    return run_sales_report(
        spark, read_table(spark, folder, "retail_customers"), read_table(spark, folder, "retail_txns"),
        JdbcTarget.from_session(spark), f"{out}/report",
    )


def retail_sales_report_direct(spark: SparkSession, folder: str) -> DataFrame:
    """The sales report straight from the customer and transaction loads, without database staging."""
    return sales_report(read_table(spark, folder, "retail_txns"), read_table(spark, folder, "retail_customers"))


# ---------------------------------------------------------------- database loads and copies

def retail_customers_to_database(spark: SparkSession, folder: str, table: str = "RETAIL_CUSTOMERS",
                                 target: JdbcTarget | None = None) -> DataFrame:
    """Load the customer CSV rows into a database table (replaced on rerun) and read it back."""
    target = target or JdbcTarget.from_session(spark)
    stage_jdbc(read_table(spark, folder, "retail_customers").select(*CUSTOMER_COLUMNS), target, table)
    return read_jdbc_table(spark, target, table)


def retail_txns_to_database(spark: SparkSession, folder: str, table: str = "RETAIL_TXNS",
                            target: JdbcTarget | None = None) -> DataFrame:
    """Load the transaction CSV rows into a database table (overwrite mode) and read it back."""
    target = target or JdbcTarget.from_session(spark)
    stage_jdbc(read_table(spark, folder, "retail_txns").select(*TXN_COLUMNS), target, table)
    return read_jdbc_table(spark, target, table)


def customer_extract(spark: SparkSession, target: JdbcTarget, table: str = "RETAIL_CUSTOMERS") -> DataFrame:
    """Run the extract inside the database: the first three customer columns of every row."""
    names = ", ".join(quoted(spark, target, c) for c in CUSTOMER_COLUMNS[:3])
    return read_jdbc_query(spark, target, f"SELECT {names} FROM {table}")


def customer_extract_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customers into the database, then extract three columns with a query run there."""
    target = JdbcTarget.from_session(spark)
    retail_customers_to_database(spark, folder, "RETAIL_CUSTOMERS_X", target)
    return customer_extract(spark, target, "RETAIL_CUSTOMERS_X")


def copy_table_to_catalog(spark: SparkSession, target: JdbcTarget, source_table: str, catalog_table: str,
                          path: str, partition_column: str | None = None, bounds=None,
                          num_partitions: int | None = None) -> DataFrame:
    """Append a whole database table to a catalog table stored at ``path``.

    With a numeric ``partition_column`` and ``bounds`` the table is read in parallel ranges.
    """
    lower, upper = bounds if bounds else (None, None)
    rows = read_jdbc_table(spark, target, source_table, partition_column, lower, upper, num_partitions)
    rows.write.mode("append").format("parquet").option("path", path).saveAsTable(catalog_table)
    return spark.table(catalog_table)


def retail_table_copy_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load the transactions into the database, then copy the whole table to a catalog table."""
    target = JdbcTarget.from_session(spark)
    out = work_dir(spark, "txn_copy")
    retail_txns_to_database(spark, folder, "RETAIL_TXNS_COPYSRC", target)
    name = "retail_txns_copy_" + out.rsplit("-", 1)[-1]
    return copy_table_to_catalog(spark, target, "RETAIL_TXNS_COPYSRC", name, f"{out}/table")


# ---------------------------------------------------------------- data quality

def customer_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids loaded with more than one distinct version of their attributes."""
    return (
        customers.groupBy(*CUSTOMER_COLUMNS).agg(F.count("*").alias("copies"))
        .groupBy("custid").agg(F.count("*").alias("versions"), F.sum("copies").alias("rows"))
        .filter(F.col("versions") >= 2)
    )


def retail_customer_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids loaded with more than one distinct version."""
    return customer_conflicts(read_table(spark, folder, "retail_customers"))


CUSTOMER_CONFLICTS_SQL = """
SELECT custid, COUNT(*) AS versions, SUM(copies)::BIGINT AS rows
FROM (SELECT custid, fname, lname, age, profession, COUNT(*) AS copies
      FROM retail_customers GROUP BY ALL)
GROUP BY custid HAVING COUNT(*) >= 2
"""


def duplicate_txns(txns: DataFrame) -> DataFrame:
    """Transaction ids with more than one row, and how many distinct versions they have.

    The rows of an id are told apart by two 64-bit hashes of their other columns, so hashes are moved, not rows.
    """
    # A hash passes over nulls, so every column comes with a mark that tells whether it is null.
    contents = [part for name in TXN_COLUMNS[1:] for part in (F.col(name), F.col(name).isNull())]
    version = [F.xxhash64(F.lit(seed), *contents).alias(f"hash{seed}") for seed in (1, 2)]
    return (
        txns.groupBy("txnid", *version).agg(F.count("*").alias("copies"))
        .groupBy("txnid").agg(F.sum("copies").alias("rows"), F.count("*").alias("versions"))
        .filter(F.col("rows") >= 2)
    )


def retail_duplicate_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids with several rows, and whether the rows agree."""
    return duplicate_txns(read_table(spark, folder, "retail_txns"))


DUPLICATE_TXNS_SQL = """
SELECT txnid, SUM(copies)::BIGINT AS rows, COUNT(*) AS versions
FROM (SELECT txnid, txndate, custid, txnamt, product, category, city, state, ptype, COUNT(*) AS copies
      FROM retail_txns GROUP BY ALL)
GROUP BY txnid HAVING SUM(copies) >= 2
"""

TXN_VALIDATION_REASONS = ("txnid", "txndate", "custid", "txnamt")


def validate_txns(txns: DataFrame) -> DataFrame:
    """Type every transaction row and name the first column that fails, or NULL when valid."""
    typed = txns.select(
        "*",
        integer_text("txnid", "bigint").alias("_txnid"),
        txn_date().alias("_txndate"),
        integer_text("custid", "bigint").alias("_custid"),
        txn_amount().alias("_txnamt"),
    )
    reason = F.lit(None).cast("string")
    for name in reversed(TXN_VALIDATION_REASONS):
        reason = F.when(F.col(f"_{name}").isNull(), F.lit(name)).otherwise(reason)
    return typed.withColumn("reason", reason)


def run_txn_validation(txns: DataFrame, quarantine_path: str) -> tuple[DataFrame, dict]:
    """Write invalid rows with their reason to ``quarantine_path``; return valid rows and counts.

    Every row is checked once and written, partitioned by validity, to the shared folder; the
    quarantine, the counts and the valid rows each read their own partition.
    """
    spark = txns.sparkSession
    staged = f"{work_dir(spark, 'txn-checked')}/checked"
    status = F.when(F.col("reason").isNull(), "valid").otherwise("invalid")
    to_stage = validate_txns(txns).withColumn("_status", status)
    to_stage.write.partitionBy("_status").parquet(staged)
    checked = spark.read.schema(to_stage.schema).parquet(staged)
    invalid = checked.filter(F.col("_status") == "invalid").select(*TXN_COLUMNS, "reason")
    write_csv(invalid, quarantine_path, header=True)
    counts = {"valid": 0, "invalid": 0}
    for row in checked.groupBy("_status").count().collect():
        counts[row["_status"]] = row["count"]
    valid = checked.filter(F.col("_status") == "valid").select(
        F.col("_txnid").alias("txnid"), F.col("_txndate").alias("txndate"), F.col("_custid").alias("custid"),
        F.col("_txnamt").alias("txnamt"), "product", "category", "city", "state", "ptype",
    )
    return valid, counts


def retail_txn_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Valid typed transactions; invalid rows go to a quarantine folder with their reason."""
    out = work_dir(spark, "txn_validation")
    valid, counts = run_txn_validation(read_table(spark, folder, "retail_txns"), f"{out}/quarantine")
    log.info("transaction validation: %(valid)d valid rows, %(invalid)d quarantined", counts)
    return valid


# Inline DuckDB forms of the transaction date and amount rules, for the reference SQL below.
RETAIL_DATE_SQL = (
    "COALESCE(CASE WHEN regexp_full_match({s}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
    "THEN TRY_CAST(try_strptime({s}, '%m-%d-%Y') AS DATE) END, "
    "CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN TRY_CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)"
)
RETAIL_AMOUNT_SQL = (
    "CASE WHEN regexp_full_match({s}, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({s} AS DECIMAL(12,2)) END"
)


def _inline_rules(sql: str) -> str:
    """Expand ``retail_date(x)`` and ``retail_amount(x)`` (x a column name) into inline SQL."""
    sql = re.sub(r"retail_date\((\w+)\)", lambda m: RETAIL_DATE_SQL.format(s=m.group(1)), sql)
    return re.sub(r"retail_amount\((\w+)\)", lambda m: RETAIL_AMOUNT_SQL.format(s=m.group(1)), sql)


TXN_VALIDATION_SQL = _inline_rules("""
SELECT TRY_CAST(txnid AS BIGINT) AS txnid, retail_date(txndate) AS txndate, TRY_CAST(custid AS BIGINT) AS custid,
       retail_amount(txnamt) AS txnamt, product, category, city, state, ptype
FROM retail_txns
WHERE regexp_full_match(txnid, '-?[0-9]+') AND TRY_CAST(txnid AS BIGINT) IS NOT NULL
  AND regexp_full_match(custid, '-?[0-9]+') AND TRY_CAST(custid AS BIGINT) IS NOT NULL
  AND retail_date(txndate) IS NOT NULL AND retail_amount(txnamt) IS NOT NULL
""")


def unmatched_txns(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions whose customer id is NULL or matches no customer, counted per id.

    Aggregated per custid first, so the anti-join sees one row per id.
    """
    per_id = txns.groupBy("custid").agg(F.count("*").alias("txns"))
    known = customers.select("custid").filter(F.col("custid").isNotNull()).distinct()
    return per_id.join(known, "custid", "left_anti")


def retail_unmatched_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per customer id that matches no customer (NULL ids included)."""
    return unmatched_txns(read_table(spark, folder, "retail_txns"), read_table(spark, folder, "retail_customers"))


UNMATCHED_TXNS_SQL = """
SELECT custid, COUNT(*) AS txns FROM retail_txns t
WHERE custid IS NULL OR NOT EXISTS (SELECT 1 FROM retail_customers c WHERE c.custid = t.custid)
GROUP BY custid
"""


# ---------------------------------------------------------------- analytics

def top_products_by_state(txns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the largest sales in each state (ties by product, ascending).

    Sales are summed per (state, product) first, so the ranking window sees one row per product.
    """
    sales = (
        txns.select("state", "product", txn_amount().alias("amt"))
        .filter(F.col("amt").isNotNull())
        .groupBy("state", "product").agg(F.sum("amt").cast(MONEY).alias("sales"))
    )
    order = Window.partitionBy("state").orderBy(F.desc("sales"), F.asc("product"))
    return (
        sales.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("state", F.col("rank").cast("int").alias("rank"), "product", "sales")
    )


def retail_top_products_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-selling products of each state."""
    return top_products_by_state(read_table(spark, folder, "retail_txns"))


TOP_PRODUCTS_SQL = _inline_rules("""
SELECT state, rank::INT AS rank, product, sales FROM (
  SELECT state, product, sales,
         row_number() OVER (PARTITION BY state ORDER BY sales DESC, product ASC) AS rank
  FROM (SELECT state, product, CAST(SUM(retail_amount(txnamt)) AS DECIMAL(22,2)) AS sales
        FROM retail_txns WHERE retail_amount(txnamt) IS NOT NULL GROUP BY state, product))
WHERE rank <= 5
""")


def customer_totals(txns: DataFrame) -> DataFrame:
    """Per customer: transactions, total amount, first and last transaction date."""
    return (
        txns.filter(F.col("custid").isNotNull())
        .select("custid", txn_date().alias("d"), txn_amount().alias("amt"))
        .groupBy("custid")
        .agg(F.count("*").alias("txns"), F.sum("amt").cast(MONEY).alias("total"),
             F.min("d").alias("first_date"), F.max("d").alias("last_date"))
    )


def retail_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, total amount and first and last date per customer."""
    return customer_totals(read_table(spark, folder, "retail_txns"))


CUSTOMER_TOTALS_SQL = _inline_rules("""
SELECT custid, COUNT(*) AS txns, CAST(SUM(retail_amount(txnamt)) AS DECIMAL(22,2)) AS total,
       MIN(retail_date(txndate)) AS first_date, MAX(retail_date(txndate)) AS last_date
FROM retail_txns WHERE custid IS NOT NULL GROUP BY custid
""")


def monthly_category_rollup(txns: DataFrame) -> DataFrame:
    """Sales by month and category with month subtotals (level 1) and a grand total (level 2)."""
    base = txns.select(F.trunc(txn_date(), "month").alias("month"), "category", txn_amount().alias("amt"))
    rolled = base.rollup("month", "category").agg(
        F.sum("amt").cast(MONEY).alias("sales"), F.count("*").alias("txns"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "month", "category", "sales", "txns")


def retail_monthly_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month and category with month subtotals and a grand total."""
    return monthly_category_rollup(read_table(spark, folder, "retail_txns"))


MONTHLY_ROLLUP_SQL = _inline_rules("""
SELECT CAST(GROUPING(month) + GROUPING(category) AS INT) AS level, month, category,
       CAST(SUM(amt) AS DECIMAL(22,2)) AS sales, COUNT(*) AS txns
FROM (SELECT date_trunc('month', retail_date(txndate))::DATE AS month, category,
             retail_amount(txnamt) AS amt FROM retail_txns)
GROUP BY ROLLUP (month, category)
""")


def state_customers_approx(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per state (HyperLogLog++, relative error ``rsd``)."""
    return (
        txns.filter(F.col("custid").isNotNull())
        .groupBy("state").agg(F.approx_count_distinct("custid", rsd).cast("double").alias("customers"))
    )


def retail_state_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per state."""
    return state_customers_approx(read_table(spark, folder, "retail_txns"))


def txn_amount_rows(txns: DataFrame) -> DataFrame:
    """``(category, amt)`` of transactions with a valid amount."""
    return txns.select("category", txn_amount().alias("amt")).filter(F.col("amt").isNotNull())


def amount_quantiles_approx(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per category (rank error 1/accuracy)."""
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    return (
        txn_amount_rows(txns)
        .groupBy("category").agg(q.alias("q"))
        .select("category", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def retail_amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per category."""
    return amount_quantiles_approx(read_table(spark, folder, "retail_txns"))


def payment_mix(txns: DataFrame) -> DataFrame:
    """Share of transactions per normalised payment type within each state."""
    counts = (
        txns.select("state", F.lower(F.regexp_replace("ptype", r"^\s+|\s+$", "")).alias("ptype"))
        .groupBy("state", "ptype").agg(F.count("*").alias("txns"))
    )
    per_state = Window.partitionBy("state")
    return counts.withColumn("share", F.col("txns") / F.sum("txns").over(per_state))


def retail_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of transactions per normalised payment type in each state."""
    return payment_mix(read_table(spark, folder, "retail_txns"))


PAYMENT_MIX_SQL = """
SELECT state, ptype, txns, txns / SUM(txns) OVER (PARTITION BY state) AS share
FROM (SELECT state, lower(trim(ptype, ' \t\n\r\x0b\x0c')) AS ptype, COUNT(*) AS txns FROM retail_txns GROUP BY ALL)
"""


def rolling_state_sales(txns: DataFrame, days: int = 7) -> DataFrame:
    """Daily sales per state with a trailing ``days``-day total (calendar days, gaps count as 0).

    Summed per (state, day) first; the range window then runs over at most one row per day.
    """
    daily = (
        txns.select("state", txn_date().alias("txndate"), txn_amount().alias("amt"))
        .filter(F.col("txndate").isNotNull())
        .groupBy("state", "txndate").agg(F.sum("amt").cast(MONEY).alias("day_sales"))
    )
    trailing = (
        Window.partitionBy("state").orderBy(F.unix_date("txndate")).rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn("rolling_7d", F.sum("day_sales").over(trailing).cast(MONEY))


def retail_rolling_state_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per state with their trailing seven-day total."""
    return rolling_state_sales(read_table(spark, folder, "retail_txns"))


ROLLING_STATE_SALES_SQL = _inline_rules("""
SELECT state, txndate, day_sales,
       CAST(SUM(day_sales) OVER (PARTITION BY state ORDER BY txndate
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS rolling_7d
FROM (SELECT state, retail_date(txndate) AS txndate, CAST(SUM(retail_amount(txnamt)) AS DECIMAL(22,2)) AS day_sales
      FROM retail_txns WHERE retail_date(txndate) IS NOT NULL GROUP BY ALL)
""")
