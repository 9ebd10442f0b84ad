"""Insurance feed jobs: line-by-line cleansing, audits, typed CSV loads, exports and profiles.

Two read paths exist over the same feed files:

* the *line path* applies the line rules of :mod:`feedyard.operators.feed_lines` (quotes are not
  honoured) and yields typed records, rejects and audits;
* the *CSV path* parses each line as CSV (quotes honoured) with the declared schema and drops
  malformed lines; the enrichment, exports and column reports build on it.

Each registered report takes ``(spark, folder)`` where ``folder`` holds the raw tables.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.labels import composite_key, prefix_label, url_protocol
from feedyard.functions.parse import FEED_DATE_FORMATS, INTEGER_TEXT, date_any, empty_to_null, integer_text
from feedyard.functions.text import is_blank, scrub_text, split_fields, strip_chars
from feedyard.operators import feed_lines as fl
from feedyard.operators.columns import evaluate_once
from feedyard.operators.components import connected_components
from feedyard.operators.joins import join_facts
from feedyard.session import make_folder, stage, work_dir
from feedyard.sinks.files import (
    read_back_csv, read_back_json, write_catalog_table, write_csv, write_json, write_lines, write_parquet,
)
from feedyard.sources.csv import MALFORMED, infer_column_types, parse_csv_text
from feedyard.sources.jdbc import JdbcTarget, read_jdbc_table, write_jdbc
from feedyard.sources.lines import read_lines
from feedyard.sources.tables import read_table
from feedyard.plans import mixed

FEED_COLUMNS = fl.FEED_COLUMNS
RECORD_SCHEMA = "IssuerId int, IssuerId2 int, BusinessDate date, " + ", ".join(f"{c} string" for c in FEED_COLUMNS[3:])
DEFAULT_SPLIT_DATES = ("2019-10-01", "2019-10-02")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed lines table: file name, 1-based line number, line text."""
    return read_table(spark, folder, "insurance_lines")


# ================================================================ line path

def feed_header_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every feed file except the copies of that file's header line."""
    return fl.strip_headers(feed_lines(spark, folder)).select("feed_name", "line_no", "value")


def feed_footer_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Lines left after removing headers, then each file's last line, then blank lines."""
    classified = fl.classify_lines(feed_lines(spark, folder))
    return fl.strip_header_footer_blank(classified).select("feed_name", "line_no", "value")


def feed_marker_strip(spark: SparkSession, folder: str, marker: str = "count") -> DataFrame:
    """Lines left after removing headers, lines containing ``marker`` and blank lines."""
    return fl.strip_marker(feed_lines(spark, folder), marker).select("feed_name", "line_no", "value")


def feed_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines per file by field count under both splitting rules."""
    classified = fl.classify_lines(feed_lines(spark, folder))
    return fl.field_count_profile(fl.strip_header_footer_blank(classified))


def feed_date_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw business-date text of full-width data lines, its ISO date and line count."""
    classified = fl.classify_lines(feed_lines(spark, folder))
    kept = fl.strip_header_footer_blank(classified).filter(F.size("fields") == 10)
    raw = F.get(F.col("fields"), 2)
    return (
        kept.select(raw.alias("raw_date"))
        .groupBy("raw_date").agg(F.count("*").alias("lines"))
        .select("raw_date", date_any("raw_date", FEED_DATE_FORMATS).alias("business_date"), "lines")
    )


def feed_footer_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: the footer's stated count against the lines actually between header and footer."""
    return fl.footer_reconcile(feed_lines(spark, folder))


def insurance_cleanse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: input lines and how many were headers, footer, blank, rejects, nokey and clean."""
    return fl.cleanse_audit(fl.classify_lines(feed_lines(spark, folder)))


def insurance_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected line with its field count and first field, also written as text lines."""
    out = work_dir(spark, "insurance_rejects")
    rej = fl.rejects(fl.classify_lines(feed_lines(spark, folder)))
    write_lines(rej, f"{out}/rejects", columns=["value"])
    return rej


def insurance_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed lines per file and reason (wrong width or unusable ids)."""
    return fl.reject_reasons(fl.classify_lines(feed_lines(spark, folder)))


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of all feed files (line path), repeats kept, with file and line."""
    return fl.feed_records(fl.classify_lines(feed_lines(spark, folder)))


def distinct_records(recs: DataFrame) -> DataFrame:
    """One row per distinct record over the ten feed columns (NULLs equal)."""
    return recs.select(*FEED_COLUMNS).distinct()


def run_feed_cleanse(spark: SparkSession, lines: DataFrame, output_dir: str,
                     split_dates=DEFAULT_SPLIT_DATES) -> DataFrame:
    """The cleansing job: classify every line once and deliver all outputs under ``output_dir``.

    * ``rejects/``         reject lines as text
    * ``reject_summary/``  each reject's field count and first field, comma separated
    * ``audit/``           per-file input, clean and removed counts (CSV with header)
    * ``merged/``          all records of all files before deduplication
    * ``distinct/``        one row per distinct record (Parquet)
    * ``BusinessDate=<d>/`` under ``by_date/``: distinct records of each listed date

    Returns the distinct records.
    """
    # Every line is classified once and written, partitioned by class, to the shared folder:
    # each output then reads only its class and columns (the audit reads two small columns),
    # and a lost executor never forces the classification to run again.
    staged = f"{work_dir(spark, 'cleanse-lines')}/classified"
    to_stage = fl.classify_lines(lines).drop("fields")
    to_stage.write.partitionBy("kind").parquet(staged)
    classified = spark.read.schema(to_stage.schema).parquet(staged).withColumn("fields", split_fields("value"))
    rej = fl.rejects(classified)
    write_lines(rej, f"{output_dir}/rejects", columns=["value"])
    write_lines(rej, f"{output_dir}/reject_summary", columns=["field_count", "first_field"])
    audit = fl.cleanse_audit(classified).select("feed_name", "input_lines", "clean_lines", "removed_lines")
    write_csv(audit, f"{output_dir}/audit", header=True)
    recs = fl.feed_records(classified)
    write_lines(recs, f"{output_dir}/merged", columns=FEED_COLUMNS)
    distinct_records(recs).write.mode("overwrite").parquet(f"{output_dir}/distinct")
    distinct = spark.read.parquet(f"{output_dir}/distinct")
    write_by_business_date(distinct, f"{output_dir}/by_date", split_dates)
    return distinct


def run_feed_cleanse_files(spark: SparkSession, input_path: str, output_dir: str,
                           split_dates=DEFAULT_SPLIT_DATES) -> DataFrame:
    """The cleansing job over raw feed files (text, one record per line) at ``input_path``."""
    return run_feed_cleanse(spark, read_lines(spark, input_path), output_dir, split_dates)


def insurance_feed_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed records of all feed files, with every cleansing output written on the way."""
    out = work_dir(spark, "insurance_cleanse")
    return run_feed_cleanse(spark, feed_lines(spark, folder), out)


def merge_audit(lines: DataFrame, recs: DataFrame) -> DataFrame:
    """One row: files, merged records, distinct records and duplicates."""
    groups = recs.groupBy(*FEED_COLUMNS).agg(F.count("*").alias("copies"))
    rec_stats = groups.agg(F.sum("copies").alias("merged_records"), F.count("*").alias("distinct_records"))
    files = lines.agg(F.count_distinct("feed_name").alias("feed_files"))
    # Two one-row frames combined without a join: stack them and take each column's value.
    both = files.select("feed_files", F.lit(None).cast("bigint").alias("merged_records"),
                        F.lit(None).cast("bigint").alias("distinct_records")).unionByName(
        rec_stats.select(F.lit(None).cast("bigint").alias("feed_files"), "merged_records", "distinct_records"))
    return both.agg(
        F.max("feed_files").cast("bigint").alias("feed_files"),
        F.coalesce(F.max("merged_records"), F.lit(0)).cast("bigint").alias("merged_records"),
        F.coalesce(F.max("distinct_records"), F.lit(0)).cast("bigint").alias("distinct_records"),
    ).withColumn("duplicate_records", F.col("merged_records") - F.col("distinct_records"))


def insurance_merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row reconciling files, merged records, distinct records and duplicates."""
    lines = feed_lines(spark, folder)
    return merge_audit(lines, fl.feed_records(fl.classify_lines(lines)))


def insurance_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Records that occur at least twice over all files, with how often."""
    return (
        records(spark, folder).groupBy(*FEED_COLUMNS).agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def write_by_business_date(distinct: DataFrame, path: str, dates=DEFAULT_SPLIT_DATES) -> None:
    """Write the records of each listed date to its own ``BusinessDate=<date>`` folder."""
    wanted = [F.lit(d).cast("date") for d in dates]
    (distinct.filter(F.col("BusinessDate").isin(*wanted))
     .write.mode("overwrite").partitionBy("BusinessDate").parquet(path))
    for date in dates:  # a date without records has an empty folder
        make_folder(distinct.sparkSession, f"{path}/BusinessDate={date}")


def read_by_business_date(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-date folders back as records, the date taken from the folder name."""
    return spark.read.schema(RECORD_SCHEMA).option("basePath", path).parquet(path).select(*FEED_COLUMNS)


def insurance_by_business_date(spark: SparkSession, folder: str, dates=DEFAULT_SPLIT_DATES) -> DataFrame:
    """Distinct records of the listed business dates, written one folder per date and read back."""
    out = work_dir(spark, "insurance_by_date")
    write_by_business_date(distinct_records(records(spark, folder)), f"{out}/by_date", dates)
    return read_by_business_date(spark, f"{out}/by_date")


def insurance_issuer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per issuer id."""
    return distinct_records(records(spark, folder)).groupBy("IssuerId").agg(F.count("*").alias("records"))


def issuer_share(recs: DataFrame) -> DataFrame:
    """Records per issuer id (repeats kept) and their share of all records, to spot issuers that
    hold a large part of the feed before partitioning work by issuer. The counts are stored once,
    so the total doesn't parse the feed again."""
    per_issuer = stage(recs.groupBy("IssuerId").agg(F.count("*").alias("records")), "issuer-counts")
    total = per_issuer.agg(F.sum("records")).first()[0] or 0
    return per_issuer.withColumn("share", F.col("records") / F.lit(total).cast("double"))


def insurance_issuer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each issuer id's number of clean records over all files and its share of them."""
    return issuer_share(records(spark, folder))


def issuer_id_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Issuer ids linked through records pairing IssuerId with IssuerId2, grouped transitively."""
    pairs = records(spark, folder).select(F.col("IssuerId").alias("src"), F.col("IssuerId2").alias("dst")).distinct()
    groups = connected_components(pairs)
    return groups.select(F.col("node").cast("int").alias("issuer_id"), F.col("group_id").cast("int"), "group_size")


# ================================================================ CSV path

def typed_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse feed lines as CSV with the declared schema, dropping malformed lines.

    Line 1 of each file and blank lines are skipped. A line is kept when it has exactly ten
    fields, both ids are empty or 32-bit integers, and the business date is empty or a valid
    ISO or day-first date. Empty fields become NULL. The rule reads the whole line, so the
    result does not depend on which columns are later selected.
    """
    parsed = evaluate_once(
        lines.filter((F.col("line_no") != 1) & ~is_blank("value")).select("feed_name", "line_no", "value"),
        _r=parse_csv_text("value", FEED_COLUMNS),
    )
    raw = {c: empty_to_null(F.col(f"_r.{c}")) for c in FEED_COLUMNS}
    ids_ok = [(raw[c].isNull() | (raw[c].rlike(INTEGER_TEXT) & raw[c].try_cast("int").isNotNull()))
              for c in ("IssuerId", "IssuerId2")]
    date = date_any(raw["BusinessDate"], FEED_DATE_FORMATS)
    keep = F.col(f"_r.{MALFORMED}").isNull() & ids_ok[0] & ids_ok[1] & (raw["BusinessDate"].isNull() | date.isNotNull())
    return parsed.filter(keep).select(
        "feed_name", "line_no",
        integer_text(raw["IssuerId"]).alias("IssuerId"), integer_text(raw["IssuerId2"]).alias("IssuerId2"),
        date.alias("BusinessDate"),
        *[raw[c].alias(c) for c in FEED_COLUMNS[3:]],
    )


def insurance_typed_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines read as CSV with the declared schema; malformed lines dropped."""
    return typed_csv_lines(feed_lines(spark, folder))


def typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the typed CSV load, the input of the column reports and the enrichment."""
    return typed_csv_lines(feed_lines(spark, folder))


def issuer_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (IssuerId, IssuerId2) pair with its space-joined key and row count."""
    return (
        typed_rows(spark, folder).groupBy("IssuerId", "IssuerId2").agg(F.count("*").alias("rows"))
        .select("IssuerId", "IssuerId2", composite_key("IssuerId", "IssuerId2").alias("issueridcomposite"), "rows")
    )


SCRUB_FUNCTION = "scrub_text"


def register_text_cleaner(spark: SparkSession, name: str = SCRUB_FUNCTION) -> None:
    """Make the network-name cleaner callable by name from SQL, as a native SQL function."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        "RETURN regexp_replace(s, '[^A-Za-z_]+', ' ')"
    )


def _per_distinct(df: DataFrame, col: str, derived: dict) -> DataFrame:
    counted = df.groupBy(col).agg(F.count("*").alias("rows"))
    return counted.select(col, *[expr.alias(name) for name, expr in derived.items()], "rows")


def network_name_scrub(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct network name, cleaned through the SQL-registered cleaner, with its row count."""
    register_text_cleaner(spark)
    return _per_distinct(typed_rows(spark, folder), "NetworkName",
                         {"cleannetworkname": F.expr(f"{SCRUB_FUNCTION}(NetworkName)")})


def network_name_strip_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct network name with digits, brackets and punctuation removed, and its row count."""
    return _per_distinct(typed_rows(spark, folder), "NetworkName", {"stripped": strip_chars("NetworkName")})


def network_url_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct network URL with its protocol class and row count."""
    return _per_distinct(typed_rows(spark, folder), "NetworkURL", {"protocol": url_protocol("NetworkURL")})


def network_url_prefix_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct network URL labelled by its first five characters, with its row count."""
    return _per_distinct(typed_rows(spark, folder), "NetworkURL", {"label": prefix_label("NetworkURL")})


def insurance_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct business date with its year, month, ISO text and row count."""
    d = F.col("BusinessDate")
    return _per_distinct(typed_rows(spark, folder), "BusinessDate", {
        "yr": F.year(d), "mth": F.month(d), "iso_text": F.date_format(d, "yyyy-MM-dd"),
    })


def insurance_null_issuer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows holding any NULL: whether the issuer id is missing and how many columns are."""
    nulls = sum(F.col(c).isNull().cast("int") for c in FEED_COLUMNS)
    return (
        typed_rows(spark, folder)
        .select("feed_name", "line_no", F.col("IssuerId").isNull().alias("issuer_null"), nulls.cast("int").alias("nulls"))
        .filter(F.col("nulls") > 0)
    )


def integer_columns(df: DataFrame) -> DataFrame:
    """Print every column with its type, then keep only the 32-bit integer columns, in order."""
    df.printSchema()
    return df.select(*[name for name, dtype in df.dtypes if dtype == "int"])


def integer_columns_select(spark: SparkSession, folder: str) -> DataFrame:
    """The typed rows reduced to their 32-bit integer columns, the column types reported."""
    return integer_columns(typed_rows(spark, folder).drop("feed_name", "line_no"))


def inferred_csv(lines: DataFrame) -> DataFrame:
    """Feed files read as CSV with names from their header lines and types inferred from the data.

    Every file's values go under the names of its own header, so files may order their columns differently or lack
    some. Header copies, each file's footer line and blank lines are skipped; types come from one
    aggregation pass (:func:`feedyard.sources.csv.infer_column_types`), and values are converted
    with ``try_cast``.
    """
    data = fl.strip_header_footer_blank(fl.classify_lines(lines)).select("feed_name", "value")
    headers = lines.filter(F.col("line_no") == 1).select("feed_name", F.split("value", ",").alias("names"))
    # One row per column name of all headers, by place.
    found = headers.select(F.posexplode("names").alias("at", "name")).groupBy("name").agg(F.min("at").alias("at")).collect()
    names = [r.name for r in sorted(found, key=lambda r: (r.at, r.name))] or FEED_COLUMNS
    width = headers.agg(F.max(F.size("names"))).first()[0] or len(names)
    fields = evaluate_once(join_facts(data, headers, "feed_name"), _r=parse_csv_text("value", [f"f{i}" for i in range(width)]))
    values = evaluate_once(fields, _values=F.array(*[F.col(f"_r.f{i}") for i in range(width)]))
    parsed = values.select(*[F.get("_values", F.array_position("names", n).cast("int") - 1).alias(n) for n in names])
    types = infer_column_types(parsed)
    return parsed.select(*[F.col(n).try_cast(t).alias(n) if t != "string" else F.col(n) for n, t in types.items()])


def insurance_inferred_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines read as CSV with header names and inferred column types."""
    return inferred_csv(feed_lines(spark, folder))


# ================================================================ cleaned frame, exports and enrichment

def cleaned_frame(typed: DataFrame) -> DataFrame:
    """Typed rows with an issuer id, renamed, keyed, deduplicated and stamped with the load time."""
    base = (
        typed.filter(F.col("IssuerId").isNotNull())
        .select("IssuerId", "IssuerId2", "BusinessDate", F.col("StateCode").alias("stcd"),
                F.col("SourceName").alias("srcnm"), "NetworkName", "NetworkURL", "custnum", "MarketCoverage",
                composite_key("IssuerId", "IssuerId2").alias("issueridcomposite"))
        .distinct()
    )
    return base.select("*", F.current_date().alias("sysdt"), F.current_timestamp().alias("systs"),
                       scrub_text("NetworkName").alias("Ntwrkname"))


CLEANED_SCHEMA = (
    "IssuerId int, IssuerId2 int, BusinessDate date, stcd string, srcnm string, NetworkName string, "
    "NetworkURL string, custnum string, MarketCoverage string, issueridcomposite string, sysdt date, "
    "systs timestamp, Ntwrkname string"
)


def insurance_export_json(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned frame saved as JSON lines (overwrite) and read back."""
    out = f"{work_dir(spark, 'insurance_json')}/json"
    write_json(cleaned_frame(typed_rows(spark, folder)), out, mode="overwrite")
    return read_back_json(spark, out, CLEANED_SCHEMA)


def insurance_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned frame saved as tilde-separated text with a header (overwrite) and read back."""
    out = f"{work_dir(spark, 'insurance_csv')}/csv"
    write_csv(cleaned_frame(typed_rows(spark, folder)), out, sep="~", header=True, mode="overwrite")
    return read_back_csv(spark, out, CLEANED_SCHEMA, sep="~", header=True)


def insurance_catalog_append(spark: SparkSession, folder: str, table: str | None = None,
                             path: str | None = None) -> DataFrame:
    """Append the cleaned frame to a catalog table kept at an explicit folder."""
    scratch = work_dir(spark, "insurance_catalog")
    table = table or "insurance_cleaned_" + scratch.rsplit("-", 1)[-1]
    write_catalog_table(cleaned_frame(typed_rows(spark, folder)), table, path or f"{scratch}/table", mode="append")
    return spark.table(table)


def distinct_feed_rows(typed: DataFrame) -> DataFrame:
    """The distinct typed rows that have an issuer id, as the enrichment joins them."""
    return (
        typed.filter(F.col("IssuerId").isNotNull())
        .select("IssuerId", "IssuerId2", "BusinessDate", F.col("StateCode").alias("stcd"),
                F.col("SourceName").alias("srcnm"), "NetworkName", "NetworkURL", "custnum", "MarketCoverage")
        .distinct()
    )


def enrich(typed: DataFrame, states: DataFrame, customers: DataFrame, spark: SparkSession) -> DataFrame:
    """Keys, cleaned names, dates and protocol on the feed rows, joined to states and customers.

    Inner joins: ``stcd = stated`` and ``custnum`` read as an integer = ``custid``. The name
    cleaner is called by its SQL name, registered for the session.
    """
    register_text_cleaner(spark)
    derived = distinct_feed_rows(typed).select(
        "IssuerId", "IssuerId2", "stcd", "srcnm", "NetworkName",
        F.expr(f"{SCRUB_FUNCTION}(NetworkName)").alias("cleannetworkname"),
        "NetworkURL", "custnum", "MarketCoverage",
        composite_key("IssuerId", "IssuerId2").alias("issueridcomposite"),
        F.current_date().alias("curdt"), F.current_timestamp().alias("curts"),
        F.col("BusinessDate").alias("Business_Date"), F.year("BusinessDate").alias("yr"),
        F.month("BusinessDate").alias("mth"), url_protocol("NetworkURL").alias("protocol"),
        integer_text("custnum", "bigint").alias("_custkey"),
    )
    st = states.select("stated", "statedesc")
    cu = customers.select("custid", "fname", "lname", "age", "prof")
    with_states = join_facts(derived.withColumn("stated", F.col("stcd")), st, "stated", "inner")
    return join_facts(with_states.withColumnRenamed("_custkey", "custid"), cu, "custid", "inner").select(
        *derived.columns[:-1], "stated", "statedesc", "custid", "fname", "lname", "age", "prof")


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Typed feed rows enriched and joined to the complete states and customers of the mixed file."""
    lines = mixed.mixed_lines(spark, folder)
    return enrich(typed_rows(spark, folder), mixed.complete_states(lines), mixed.complete_customers(lines), spark)


def insurance_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched insurance rows (keys, cleaned names, dates, protocol, state, customer)."""
    return enriched(spark, folder)


def reconcile_enrichment(typed: DataFrame, states: DataFrame, customers: DataFrame) -> DataFrame:
    """How many feed rows find a state and a customer, and how many rows the enrichment makes of them.

    A row joins every state line and customer line with its key, so the joined rows are counted by multiplying the
    numbers of these lines. Feed rows are counted per state and customer first: no pair is ever built, and a
    customer with a large share of the feed is a few counts when the joins begin.
    """
    records = distinct_feed_rows(typed).groupBy("stcd", integer_text("custnum", "bigint").alias("custid")).agg(F.count("*").alias("records"))
    of_state = states.groupBy(F.col("stated").alias("stcd")).agg(F.count("*").alias("states"))
    of_customer = customers.groupBy("custid").agg(F.count("*").alias("customers"))
    matched = join_facts(join_facts(records, of_state, "stcd"), of_customer, "custid")
    joined = F.col("records") * F.coalesce("states", F.lit(0)) * F.coalesce("customers", F.lit(0))
    return matched.groupBy(F.col("states").isNotNull().alias("state_found"), F.col("customers").isNotNull().alias("customer_found")).agg(
        F.sum("records").alias("records"), F.sum(joined).alias("joined_rows"))


def insurance_enrich_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that the joins of the enrichment keep, drop or repeat."""
    lines = mixed.mixed_lines(spark, folder)
    return reconcile_enrichment(typed_rows(spark, folder), mixed.complete_states(lines), mixed.complete_customers(lines))


def run_enrichment(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """The enrichment job: raw tables in ``input_folder``, one Parquet file in ``output_folder``."""
    result = enriched(spark, input_folder)
    write_parquet(result, output_folder, files=1, mode="overwrite")
    return spark.read.parquet(output_folder)


def insurance_export_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched rows saved as exactly one Parquet file and read back."""
    return run_enrichment(spark, folder, f"{work_dir(spark, 'insurance_parquet')}/enriched")


def profession_profile(enriched_rows: DataFrame) -> DataFrame:
    """Mean age and number of rows with a state description, per profession, profession descending."""
    return (
        enriched_rows.groupBy("prof").agg(F.avg("age").alias("avgage"), F.count("statedesc").alias("count"))
        .select("avgage", "count", "prof").orderBy(F.desc("prof"))
    )


def insurance_profession_profile(spark: SparkSession, folder: str, target: JdbcTarget | None = None,
                                 table: str = "PROFESSION_PROFILE") -> DataFrame:
    """The profession profile, replacing a database table, delivered ordered by profession."""
    target = target or JdbcTarget.from_session(spark)
    write_jdbc(profession_profile(enriched(spark, folder)), target, table, mode="overwrite")
    return read_jdbc_table(spark, target, table).orderBy(F.desc("prof"))


def protocol_profile(enriched_rows: DataFrame) -> DataFrame:
    """Mean age and row count per protocol class, largest count first."""
    return (
        enriched_rows.groupBy("protocol").agg(F.avg("age").alias("avgage"), F.count("*").alias("count"))
        .orderBy(F.desc("count"), F.asc("protocol"))
    )


def insurance_protocol_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age and row count per URL protocol class, largest count first."""
    return protocol_profile(enriched(spark, folder))


# ================================================================ reference SQL (DuckDB) for tests

# Date text of the feeds, ISO or day-first, as a date; ``{s}`` is the text.
FEED_DATE_SQL = (
    "COALESCE(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN TRY_CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END, "
    "CASE WHEN regexp_full_match({s}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
    "THEN TRY_CAST(try_strptime({s}, '%d-%m-%Y') AS DATE) END)"
)
INT32_TEXT_SQL = "(regexp_full_match({s}, '-?[0-9]+') AND TRY_CAST({s} AS INTEGER) IS NOT NULL)"

CLASSIFIED_LINES_SQL = r"""
WITH heads AS (SELECT feed_name, value AS header FROM insurance_lines WHERE line_no = 1),
marked AS (
  SELECT l.feed_name, l.line_no, l.value, COALESCE(l.value = h.header, false) AS is_header
  FROM insurance_lines l LEFT JOIN heads h USING (feed_name)),
lastpos AS (SELECT feed_name, MAX(line_no) AS footer_pos FROM marked WHERE NOT is_header GROUP BY feed_name),
split AS (
  SELECT m.*, p.footer_pos, string_split(m.value, ',') AS fields
  FROM marked m LEFT JOIN lastpos p USING (feed_name)),
classified AS (
  SELECT *, CASE
    WHEN is_header THEN 'header'
    WHEN line_no = footer_pos THEN 'footer'
    WHEN regexp_full_match(value, '[\x00-\x20]*') THEN 'blank'
    WHEN len(fields) = 10 AND fields[1] = '' AND fields[2] = '' THEN 'nokey'
    WHEN len(fields) = 10 AND """ + INT32_TEXT_SQL.format(s="fields[1]") + " AND " + INT32_TEXT_SQL.format(s="fields[2]") + r""" THEN 'record'
    ELSE 'reject' END AS kind
  FROM split),
records AS (
  SELECT feed_name, line_no, CAST(fields[1] AS INTEGER) AS IssuerId, CAST(fields[2] AS INTEGER) AS IssuerId2,
         """ + FEED_DATE_SQL.format(s="fields[3]") + r""" AS BusinessDate,
         fields[4] AS StateCode, fields[5] AS SourceName, fields[6] AS NetworkName, fields[7] AS NetworkURL,
         fields[8] AS custnum, fields[9] AS MarketCoverage, fields[10] AS DentalOnlyPlan
  FROM classified WHERE kind = 'record')
"""

HEADER_STRIP_SQL = CLASSIFIED_LINES_SQL + "SELECT feed_name, line_no, value FROM marked WHERE NOT is_header"
FOOTER_STRIP_SQL = CLASSIFIED_LINES_SQL + (
    "SELECT feed_name, line_no, value FROM classified WHERE kind IN ('reject', 'nokey', 'record')")
MARKER_STRIP_SQL = CLASSIFIED_LINES_SQL + (
    "SELECT feed_name, line_no, value FROM marked WHERE NOT is_header AND NOT contains(value, 'count') "
    "AND NOT regexp_full_match(value, '[\\x00-\\x20]*')")
FIELD_COUNTS_SQL = CLASSIFIED_LINES_SQL + r"""
SELECT feed_name, CAST(len(fields) AS INTEGER) AS field_count,
       CAST(CASE WHEN value = '' THEN 1 WHEN regexp_replace(value, ',+$', '') = '' THEN 0
                 ELSE len(string_split(regexp_replace(value, ',+$', ''), ',')) END AS INTEGER) AS legacy_field_count,
       COUNT(*) AS lines
FROM classified WHERE kind IN ('reject', 'nokey', 'record') GROUP BY ALL
"""
DATE_NORMALIZE_SQL = CLASSIFIED_LINES_SQL + (
    "SELECT fields[3] AS raw_date, " + FEED_DATE_SQL.format(s="fields[3]") + " AS business_date, COUNT(*) AS lines "
    "FROM classified WHERE kind IN ('reject', 'nokey', 'record') AND len(fields) = 10 GROUP BY ALL")
FOOTER_RECONCILE_SQL = r"""
WITH f AS (
  SELECT feed_name, arg_max(value, line_no) AS last, MIN(line_no) AS first_pos, MAX(line_no) AS last_pos,
         COUNT(*) AS n FROM insurance_lines GROUP BY feed_name)
SELECT feed_name,
       CASE WHEN regexp_full_match(last, 'footer count is [0-9]+')
            THEN TRY_CAST(regexp_extract(last, '([0-9]+)$', 1) AS BIGINT) END AS stated_count,
       CAST(CASE WHEN NOT regexp_full_match(last, 'footer count is [0-9]+') THEN n - 1
                 WHEN last_pos > first_pos THEN n - 2 ELSE 0 END AS BIGINT) AS data_lines,
       stated_count = data_lines AS matches
FROM f
"""
CLEANSE_AUDIT_SQL = CLASSIFIED_LINES_SQL + """
SELECT feed_name, COUNT(*) AS input_lines,
  COUNT(*) FILTER (WHERE kind = 'header') AS header_lines, COUNT(*) FILTER (WHERE kind = 'footer') AS footer_lines,
  COUNT(*) FILTER (WHERE kind = 'blank') AS blank_lines, COUNT(*) FILTER (WHERE kind = 'reject') AS reject_lines,
  COUNT(*) FILTER (WHERE kind = 'nokey') AS nokey_lines, COUNT(*) FILTER (WHERE kind = 'record') AS clean_lines,
  COUNT(*) - COUNT(*) FILTER (WHERE kind = 'record') AS removed_lines
FROM classified GROUP BY feed_name
"""
REJECT_REASONS_SQL = CLASSIFIED_LINES_SQL + """
SELECT feed_name, CASE WHEN len(fields) <> 10 THEN 'wrong_width' ELSE 'bad_id' END AS reason, COUNT(*) AS lines
FROM classified WHERE kind = 'reject' GROUP BY ALL
"""
REJECTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT feed_name, line_no, value, CAST(len(fields) AS INTEGER) AS field_count, fields[1] AS first_field
FROM classified WHERE kind = 'reject'
"""
FEED_COLUMN_LIST_SQL = ", ".join(FEED_COLUMNS)
DISTINCT_RECORDS_SQL = CLASSIFIED_LINES_SQL + f"SELECT DISTINCT {FEED_COLUMN_LIST_SQL} FROM records"
MERGE_AUDIT_SQL = CLASSIFIED_LINES_SQL + f""", counts AS (
SELECT (SELECT COUNT(DISTINCT feed_name) FROM insurance_lines) AS feed_files,
       (SELECT COUNT(*) FROM records) AS merged_records,
       (SELECT COUNT(*) FROM (SELECT DISTINCT {FEED_COLUMN_LIST_SQL} FROM records)) AS distinct_records)
SELECT feed_files, merged_records, distinct_records, merged_records - distinct_records AS duplicate_records FROM counts
"""
DUPLICATE_GROUPS_SQL = CLASSIFIED_LINES_SQL + f"""
SELECT {FEED_COLUMN_LIST_SQL}, COUNT(*) AS occurrences FROM records GROUP BY ALL HAVING COUNT(*) >= 2
"""
BY_BUSINESS_DATE_SQL = CLASSIFIED_LINES_SQL + f"""
SELECT DISTINCT {FEED_COLUMN_LIST_SQL} FROM records WHERE BusinessDate IN (DATE '2019-10-01', DATE '2019-10-02')
"""
ISSUER_SHARE_SQL = CLASSIFIED_LINES_SQL + """
SELECT IssuerId, COUNT(*) AS records, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM records GROUP BY IssuerId
"""
ISSUER_COUNTS_SQL = CLASSIFIED_LINES_SQL + f"""
SELECT IssuerId, COUNT(*) AS records FROM (SELECT DISTINCT {FEED_COLUMN_LIST_SQL} FROM records) GROUP BY IssuerId
"""

# CSV path: fields split at commas outside double quotes; quotes removed, doubled quotes kept once.
TYPED_CSV_SQL = r"""
WITH p AS (
  SELECT feed_name, line_no,
         len(string_split(regexp_replace(value, '"[^"]*"', '', 'g'), ',')) AS n,
         list_transform(regexp_extract_all(value || ',', '("[^"]*"|[^,"]*),', 1),
           lambda x: NULLIF(CASE WHEN len(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                            THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
  FROM insurance_lines WHERE line_no <> 1 AND NOT regexp_full_match(value, '[\x00-\x20]*')),
typed AS (
  SELECT feed_name, line_no, TRY_CAST(f[1] AS INTEGER) AS IssuerId, TRY_CAST(f[2] AS INTEGER) AS IssuerId2,
         """ + FEED_DATE_SQL.format(s="f[3]") + r""" AS BusinessDate,
         f[4] AS StateCode, f[5] AS SourceName, f[6] AS NetworkName, f[7] AS NetworkURL, f[8] AS custnum,
         f[9] AS MarketCoverage, f[10] AS DentalOnlyPlan
  FROM p
  WHERE n = 10 AND (f[1] IS NULL OR """ + INT32_TEXT_SQL.format(s="f[1]") + r""")
    AND (f[2] IS NULL OR """ + INT32_TEXT_SQL.format(s="f[2]") + r""")
    AND (f[3] IS NULL OR """ + FEED_DATE_SQL.format(s="f[3]") + r""" IS NOT NULL))
"""
TYPED_CSV_LOAD_SQL = TYPED_CSV_SQL + "SELECT * FROM typed"
COMPOSITE_KEY_SQL = TYPED_CSV_SQL + """
SELECT IssuerId, IssuerId2, CAST(IssuerId AS VARCHAR) || ' ' || CAST(IssuerId2 AS VARCHAR) AS issueridcomposite,
       COUNT(*) AS rows FROM typed GROUP BY IssuerId, IssuerId2
"""
NAME_SCRUB_SQL = TYPED_CSV_SQL + """
SELECT NetworkName, regexp_replace(NetworkName, '[^A-Za-z_]+', ' ', 'g') AS cleannetworkname, COUNT(*) AS rows
FROM typed GROUP BY NetworkName
"""
NAME_STRIP_SQL = TYPED_CSV_SQL + """
SELECT NetworkName, regexp_replace(NetworkName, '[0-9\\[\\]()\\-?,_/]', '', 'g') AS stripped, COUNT(*) AS rows
FROM typed GROUP BY NetworkName
"""
URL_PROTOCOL_SQL = TYPED_CSV_SQL + """
SELECT NetworkURL, CASE WHEN starts_with(NetworkURL, 'http:') THEN 'http non secured'
                        WHEN starts_with(NetworkURL, 'https:') THEN 'http secured' ELSE 'noprotocol' END AS protocol,
       COUNT(*) AS rows FROM typed GROUP BY NetworkURL
"""
URL_PREFIX_SQL = TYPED_CSV_SQL + """
SELECT NetworkURL, CASE WHEN substr(NetworkURL, 1, 5) = 'http:' THEN 'http non secure'
                        WHEN substr(NetworkURL, 1, 5) = 'https' THEN 'http secure' ELSE 'noprotocol' END AS label,
       COUNT(*) AS rows FROM typed GROUP BY NetworkURL
"""
DATE_PARTS_SQL = TYPED_CSV_SQL + """
SELECT BusinessDate, CAST(year(BusinessDate) AS INTEGER) AS yr, CAST(month(BusinessDate) AS INTEGER) AS mth,
       strftime(BusinessDate, '%Y-%m-%d') AS iso_text, COUNT(*) AS rows FROM typed GROUP BY BusinessDate
"""
NULL_ISSUER_ROWS_SQL = TYPED_CSV_SQL + """
SELECT feed_name, line_no, IssuerId IS NULL AS issuer_null,
       CAST((IssuerId IS NULL)::INT + (IssuerId2 IS NULL)::INT + (BusinessDate IS NULL)::INT + (StateCode IS NULL)::INT
          + (SourceName IS NULL)::INT + (NetworkName IS NULL)::INT + (NetworkURL IS NULL)::INT + (custnum IS NULL)::INT
          + (MarketCoverage IS NULL)::INT + (DentalOnlyPlan IS NULL)::INT AS INTEGER) AS nulls
FROM typed WHERE nulls > 0
"""
INTEGER_COLUMNS_SQL = TYPED_CSV_SQL + "SELECT IssuerId, IssuerId2 FROM typed"

_CUSTOMERS_COMPLETE_CTE = r"""
cs AS (SELECT line_no, string_split(value, ',') AS f FROM cust_state_lines),
custs AS (
  SELECT line_no, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS custid,
         NULLIF(f[2], '') AS fname, NULLIF(f[3], '') AS lname,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS age, NULLIF(f[5], '') AS prof
  FROM cs WHERE len(f) = 5),
states AS (SELECT NULLIF(f[1], '') AS stated, NULLIF(f[2], '') AS statedesc FROM cs WHERE len(f) = 2),
enriched AS (
  SELECT b.*, s.stated, s.statedesc, c.custid, c.fname, c.lname, c.age, c.prof
  FROM (SELECT DISTINCT IssuerId, IssuerId2, BusinessDate, StateCode AS stcd, SourceName AS srcnm, NetworkName,
               NetworkURL, custnum, MarketCoverage FROM typed WHERE IssuerId IS NOT NULL) b
  JOIN (SELECT * FROM states WHERE stated IS NOT NULL AND statedesc IS NOT NULL) s ON b.stcd = s.stated
  JOIN (SELECT * FROM custs WHERE custid IS NOT NULL AND fname IS NOT NULL AND lname IS NOT NULL
          AND age IS NOT NULL AND prof IS NOT NULL) c
    ON (CASE WHEN regexp_full_match(b.custnum, '-?[0-9]+') THEN TRY_CAST(b.custnum AS BIGINT) END) = c.custid)
"""
PROFESSION_PROFILE_SQL = TYPED_CSV_SQL.rstrip() + "," + _CUSTOMERS_COMPLETE_CTE + """
SELECT AVG(age) AS avgage, COUNT(statedesc) AS count, prof FROM enriched GROUP BY prof
"""
PROTOCOL_PROFILE_SQL = TYPED_CSV_SQL.rstrip() + "," + _CUSTOMERS_COMPLETE_CTE + """
SELECT CASE WHEN starts_with(NetworkURL, 'http:') THEN 'http non secured'
            WHEN starts_with(NetworkURL, 'https:') THEN 'http secured' ELSE 'noprotocol' END AS protocol,
       AVG(age) AS avgage, COUNT(*) AS count FROM enriched GROUP BY 1
"""
ENRICH_RECONCILE_SQL = TYPED_CSV_SQL.rstrip() + "," + _CUSTOMERS_COMPLETE_CTE.rstrip() + """,
rows AS (
  SELECT DISTINCT IssuerId, IssuerId2, BusinessDate, StateCode AS stcd, SourceName AS srcnm, NetworkName, NetworkURL, custnum, MarketCoverage,
         CASE WHEN regexp_full_match(custnum, '-?[0-9]+') THEN TRY_CAST(custnum AS BIGINT) END AS key
  FROM typed WHERE IssuerId IS NOT NULL),
matched AS (
  SELECT (SELECT count(*) FROM states WHERE stated = stcd AND statedesc IS NOT NULL) AS s,
         (SELECT count(*) FROM custs WHERE custid = key AND fname IS NOT NULL AND lname IS NOT NULL AND age IS NOT NULL AND prof IS NOT NULL) AS c
  FROM rows)
SELECT s > 0 AS state_found, c > 0 AS customer_found, count(*) AS records, sum(s * c)::BIGINT AS joined_rows FROM matched GROUP BY ALL
"""
