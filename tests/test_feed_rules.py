"""Hand-written feeds: every line class, audits, merges and the line-numbering text source."""

import os

from pyspark.sql import functions as F

from feedyard.operators import feed_lines as fl
from feedyard.operators.components import connected_components
from feedyard.plans import insurance
from feedyard.sources.lines import read_lines

# Made-up feed files for the tests, with deliberately dirty lines (copies, blanks, short rows,
# repeated headers, a quoted comma, rows without ids).
HEADER = "IssuerId,IssuerId2,BusinessDate,StateCode,SourceName,NetworkName,NetworkURL,custnum,MarketCoverage,DentalOnlyPlan"
FEED_1 = [
    HEADER,
    "1,11,2019-10-01,AK,SRC,Net-1 (PPO),https://a.example,101,Individual,Yes",
    "1,11,2019-10-01,AK,SRC,Net-1 (PPO),https://a.example,101,Individual,Yes",
    "2,22,2019-10-02,AL,SRC,Blue_Care 24/7,http://b.example,102,Group,",
    "",
    "3,33,2019-10-01",
    HEADER,
    '4,44,2019-10-01,AK,SRC,"Acme, Inc",www.c.example,101,Group,No',
    "footer count is 7",
]
FEED_2 = [
    HEADER,
    "1,11,01-10-2019,AK,SRC,Net-1 (PPO),https://a.example,101,Individual,Yes",
    "5,55,02-10-2019,AK,SRC,Plain,www.d.example,103,Group,No",
    ",,02-10-2019,AK,SRC,NoKey,http://e.example,101,Group,No",
    "footer count is 3",
]


def feeds(spark):
    rows = [("feed1.csv", i + 1, v) for i, v in enumerate(FEED_1)] + [("feed2.csv", i + 1, v) for i, v in enumerate(FEED_2)]
    return spark.createDataFrame(rows, "feed_name string, line_no bigint, value string")


def test_cleanse_audit_counts(spark):
    audit = {r["feed_name"]: r for r in fl.cleanse_audit(fl.classify_lines(feeds(spark))).collect()}
    f1, f2 = audit["feed1.csv"], audit["feed2.csv"]
    assert (f1.input_lines, f1.clean_lines, f1.removed_lines) == (9, 3, 6)
    assert (f1.header_lines, f1.footer_lines, f1.blank_lines, f1.reject_lines) == (2, 1, 1, 2)
    assert (f2.input_lines, f2.clean_lines, f2.removed_lines, f2.nokey_lines) == (5, 2, 3, 1)
    for r in audit.values():
        assert r.input_lines == (r.header_lines + r.footer_lines + r.blank_lines + r.reject_lines
                                 + r.nokey_lines + r.clean_lines)


def test_rejects_report_width_and_first_field(spark):
    rej = fl.rejects(fl.classify_lines(feeds(spark)))
    assert sorted((r.field_count, r.first_field) for r in rej.collect()) == [(3, "3"), (11, "4")]


def test_merge_audit_and_date_split(spark):
    lines = feeds(spark)
    recs = fl.feed_records(fl.classify_lines(lines))
    audit = insurance.merge_audit(lines, recs).first()
    assert (audit.feed_files, audit.merged_records, audit.distinct_records, audit.duplicate_records) == (2, 5, 3, 2)
    distinct = insurance.distinct_records(recs)
    by_date = {str(r[0]): r[1] for r in distinct.groupBy("BusinessDate").count().collect()}
    assert by_date == {"2019-10-01": 1, "2019-10-02": 2}


def test_footer_is_last_non_header_line_even_when_blank(spark):
    rows = [("f", 1, "h"), ("f", 2, "1,2"), ("f", 3, "footer count is 1"), ("f", 4, "  "), ("f", 5, "h")]
    df = spark.createDataFrame(rows, "feed_name string, line_no bigint, value string")
    kinds = {r.line_no: r.kind for r in fl.classify_lines(df, width=2).collect()}
    assert kinds == {1: "header", 2: "record", 3: "reject", 4: "footer", 5: "header"}
    rec = fl.footer_reconcile(df).first()
    assert (rec.stated_count, rec.data_lines, rec.matches) == (None, 4, None)


def test_file_of_headers_only_yields_nothing(spark):
    df = spark.createDataFrame([("f", 1, "h"), ("f", 2, "h")], "feed_name string, line_no bigint, value string")
    assert fl.strip_header_footer_blank(fl.classify_lines(df)).count() == 0


def test_text_source_numbers_lines_across_splits(spark, scratch):
    # Several files, some larger than the split size, rendered as text and read back.
    path = os.path.join(scratch, "lines")
    os.makedirs(path)
    expected = []
    for n, size in (("a.txt", 3000), ("b.txt", 5), ("c.txt", 1)):
        lines = [f"line {i} of {n}" + ("," * (i % 3)) for i in range(size)]
        with open(os.path.join(path, n), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected += [(n, i + 1, v) for i, v in enumerate(lines)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = read_lines(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_connected_components_against_brute_force(spark):
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (7, 7), (5, 4), (20, 21), (21, 22), (22, 20), (99, 98)]
    got = {r.node: (r.group_id, r.group_size) for r in
           connected_components(spark.createDataFrame(edges, "src int, dst int")).collect()}
    groups = []
    for a, b in edges:
        hit = [g for g in groups if a in g or b in g]
        merged = {a, b}.union(*hit) if hit else {a, b}
        groups = [g for g in groups if g not in hit] + [merged]
    want = {n: (min(g), len(g)) for g in groups for n in g}
    assert got == want


def test_typed_csv_honours_quotes_and_drops_malformed(spark):
    # Made-up lines for the test, some deliberately malformed.
    rows = [
        ("f", 1, HEADER),
        ("f", 2, '4,44,2019-10-01,AK,SRC,"Acme, Inc",www.c.example,101,Group,No'),
        ("f", 3, "x,44,2019-10-01,AK,SRC,N,u,101,Group,No"),
        ("f", 4, ",,,AK,SRC,N,u,,Group,"),
        ("f", 5, "5,55,2019-02-30,AK,SRC,N,u,101,Group,No"),
        ("f", 6, "footer count is 3"),
    ]
    df = spark.createDataFrame(rows, "feed_name string, line_no bigint, value string")
    got = {r.line_no: r for r in insurance.typed_csv_lines(df).collect()}
    assert sorted(got) == [2, 4]
    assert got[2].NetworkName == "Acme, Inc"
    assert got[4].IssuerId is None and got[4].custnum is None and got[4].DentalOnlyPlan is None


def test_cleanse_job_from_text_files_matches_table_path(spark, scratch):
    lines = feeds(spark)
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    for name, rows in (("feed1.csv", FEED_1), ("feed2.csv", FEED_2)):
        with open(os.path.join(raw, name), "w") as fh:
            fh.write("\n".join(rows) + "\n")
    from_files = insurance.run_feed_cleanse_files(spark, raw, os.path.join(scratch, "out_files"))
    from_table = insurance.run_feed_cleanse(spark, lines, os.path.join(scratch, "out_table"))
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(map(tuple, from_table.collect()), key=repr)
    out = os.path.join(scratch, "out_files")
    rejects = spark.read.text(os.path.join(out, "rejects")).collect()
    assert sorted(r.value for r in rejects) == ["3,33,2019-10-01", '4,44,2019-10-01,AK,SRC,"Acme, Inc",www.c.example,101,Group,No']
    summary = sorted(r.value for r in spark.read.text(os.path.join(out, "reject_summary")).collect())
    assert summary == ["11,4", "3,3"]
    by_date = spark.read.parquet(os.path.join(out, "by_date"))
    assert by_date.filter(F.col("BusinessDate") == "2019-10-02").count() == 2
    assert spark.read.text(os.path.join(out, "merged")).count() == 5


def test_cleanse_job_on_empty_input(spark, scratch):
    empty = spark.createDataFrame([], "feed_name string, line_no bigint, value string")
    assert insurance.run_feed_cleanse(spark, empty, os.path.join(scratch, "out")).count() == 0


def test_typed_csv_drops_lines_with_another_number_of_fields(spark):
    # Made-up feed lines: a quoted separator is one field, other quotes are not.
    lines = ["header", '1,2,2019-10-01,WI,HIOS,"Name, Inc",http://x,5,Yes,No', '2,2,2019-10-01,WI,HIOS,Na"me, In"c,http://x,5,Yes,No',
             '3,2,2019-10-01,WI,HIOS,"Name,http://x,5,Yes,No', "4,2,2019-10-01,WI,HIOS,Name,http://x,5,Yes,No", "5,2,2019-10-01"]
    table = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines, 1)], "feed_name string, line_no long, value string")
    got = {r.IssuerId: r.NetworkName for r in insurance.typed_csv_lines(table).collect()}
    assert got == {1: "Name, Inc", 4: "Name"}


def test_listed_dates_without_records_have_a_folder(spark, scratch):
    records = spark.createDataFrame([], insurance.RECORD_SCHEMA)
    insurance.write_by_business_date(records, f"{scratch}/dates", ["2020-01-01", "2020-01-02"])
    assert {"BusinessDate=2020-01-01", "BusinessDate=2020-01-02"} <= set(os.listdir(f"{scratch}/dates"))
    assert insurance.read_by_business_date(spark, f"{scratch}/dates").count() == 0


def test_files_of_one_name_in_two_folders_stay_apart(spark, scratch):
    for part, lines in (("a", ["h,1", "x", "y"]), ("b", ["h,2", "z"])):
        os.makedirs(os.path.join(scratch, part))
        for name in ("feed.csv", f"{part}.csv"):
            with open(os.path.join(scratch, part, name), "w") as out:
                out.write("\n".join(lines) + "\n")
    got = {}
    for r in read_lines(spark, f"{scratch}/*/*.csv").orderBy("line_no").collect():
        got.setdefault(r.feed_name.removeprefix("file:").replace(scratch, ""), []).append(r.value)
    got = {name.lstrip("/"): lines for name, lines in got.items()}
    assert got == {"a/feed.csv": ["h,1", "x", "y"], "b/feed.csv": ["h,2", "z"], "a.csv": ["h,1", "x", "y"], "b.csv": ["h,2", "z"]}


def test_inferred_columns_are_matched_by_name(spark):
    from feedyard.plans.insurance import inferred_csv

    lines = {"one": ["n,text,x", "1,a,2.5", '2,"b,c",', "footer"], "two": ["text,more,n", "d,7,3000000000", "footer"]}
    rows = [(name, i, v) for name, values in lines.items() for i, v in enumerate(values, 1)]
    df = inferred_csv(spark.createDataFrame(rows, "feed_name string, line_no long, value string"))
    assert dict(df.dtypes) == {"n": "bigint", "text": "string", "x": "double", "more": "int"}
    assert {tuple(r) for r in df.select("n", "text", "x", "more").collect()} == {
        (1, "a", 2.5, None), (2, "b,c", None, None), (3000000000, "d", None, 7)}
