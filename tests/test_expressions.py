"""Column expressions on small hand-made inputs."""


from feedyard.functions import (
    date_any, is_blank, scrub_text, split_legacy, strip_chars, tokens,
)
from feedyard.streaming import parsing as P


def one(spark, expr, schema, *rows):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def test_scrub_and_strip(spark):
    assert one(spark, scrub_text("s"), "s string", ("Net-1 (PPO)",), ("Blue_Care 24/7",), (None,)) == [
        "Net PPO ", "Blue_Care ", None]
    assert one(spark, strip_chars("s"), "s string", ("Net-1 (PPO)",), ("a[b]?c,d_e/f",)) == ["Net PPO", "abcdef"]


def test_tokens_keep_inner_empties_and_drop_trailing(spark):
    assert one(spark, tokens("v"), "v string", ("a  b ",), ("",), ("  ",), ("a\tb",)) == [
        ["a", "", "b"], [""], [], ["a\tb"]]
    assert one(spark, split_legacy("v"), "v string", (",,",), ("a,,b,,",)) == [[], ["a", "", "b"]]


def test_blank_means_nothing_above_space(spark):
    assert one(spark, is_blank("v"), "v string", ("",), (" \t",), (" ",), ("x",)) == [True, True, False, False]


def test_dates_need_exact_shape_and_calendar(spark):
    got = one(spark, date_any("d"), "d string", ("2019-10-01",), ("01-10-2019",), ("2019-1-01",), ("30-02-2019",))
    assert [str(d) if d else None for d in got] == ["2019-10-01", "2019-10-01", None, None]


def test_mark_totals_lenient(spark):
    df = spark.createDataFrame([("1,Ana,70,80,90",), ("2,Bo,70",), ("3,Cy,x,1,1",)], "value string")
    assert [r.TotalMarks for r in P.marks(df).collect()] == [240.0, None, None]


def test_json_object_check(spark):
    # Made-up JSON lines for the test, some deliberately truncated or followed by extra text.
    rows = [('{"a":1}',), ('{"a":1} x',), ('{"a":1},{"b":2}',), ('{"a":1}}',), ('[1]',), ('{"a":',), (' {"a":1} ',)]
    assert one(spark, P.is_one_json_object("v"), "v string", *rows) == [True, False, False, False, False, False, True]


def test_books_types_are_strict(spark):
    # Made-up book lines for the test.
    rows = [(1, '{"title":"A","year_written":1974,"price":3.5}'), (2, '{"title":5,"year_written":"1974"}'),
            (3, '{"year_written":1e3,"price":7}')]
    got = {r.line_id: r for r in P.books(spark.createDataFrame(rows, "line_id bigint, value string")).collect()}
    assert (got[1].title, got[1].year_written, got[1].price) == ("A", 1974, 3.5)
    assert (got[2].title, got[2].year_written) == (None, None)
    assert (got[3].year_written, got[3].price) == (None, 7.0)


def test_caller_function_applied_and_registered(spark):
    from feedyard.functions.udf import apply_function, call, register_function

    df = spark.createDataFrame([("ab",), (None,)], "s string")
    got = [r.t for r in apply_function(df, lambda v: v[::-1], "s", "t").collect()]
    assert got == ["ba", None]
    upper = apply_function(df, lambda series: series.str.upper(), "s", "t", by_series=True)
    assert [r.t for r in upper.collect()] == [r.s and r.s.upper() for r in df.collect()]
    register_function(spark, "reverse_text_test", lambda v: v[::-1])
    assert spark.sql("SELECT reverse_text_test('xy') AS r").first().r == "yx"
    assert [r[0] for r in df.select(call("reverse_text_test", "s")).collect()] == ["ba", None]


def test_scale_settings_size_partitions_from_input():
    from feedyard.session import scale_settings

    big = scale_settings(100 * 1024 ** 4, executors=1000, cores_per_executor=8)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (128 * 1024 ** 2)
    small = scale_settings(1024, executors=2, cores_per_executor=4)
    assert small["spark.sql.shuffle.partitions"] == "16"
