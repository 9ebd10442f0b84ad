"""File and catalog sinks: what is written reads back unchanged."""

import os

from feedyard.plans import insurance


def frame(spark):
    # Made-up rows for the test, with a separator, quotes, empty text and NULLs inside values.
    rows = [(1, 2, "a~b", 'say "hi"', "", None), (3, None, None, "x", "y", "z")]
    return spark.createDataFrame(rows, "IssuerId int, IssuerId2 int, a string, b string, c string, d string")


def test_single_parquet_file_and_catalog_append(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = insurance.insurance_export_parquet(spark, folder)
    files = [f for f in os.listdir(out.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")) if f.endswith(".parquet")]
    assert len(files) == 1
    assert out.count() == insurance.enriched(spark, folder).count()
    once = insurance.insurance_catalog_append(spark, folder).count()
    assert once == insurance.cleaned_frame(insurance.typed_rows(spark, folder)).count()


def test_csv_files_read_declared_inferred_and_by_position(spark, scratch):
    from feedyard.sources.csv import read_csv

    path = os.path.join(scratch, "plain")
    rows = [(1, "a", 2.5), (2, "b", None)]
    spark.createDataFrame(rows, "n int, s string, x double").write.option("header", False).csv(path)
    declared = read_csv(spark, path, schema="n int, s string, x double")
    assert sorted(map(tuple, declared.collect()), key=repr) == sorted(rows, key=repr)
    inferred = read_csv(spark, path, infer=True)
    assert [t for _, t in inferred.dtypes] == ["int", "string", "double"]
    named = read_csv(spark, path, names=["n", "s", "x"])
    assert named.columns == ["n", "s", "x"] and all(t == "string" for _, t in named.dtypes)


def test_catalog_append_twice_holds_rows_twice(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    path = os.path.join(scratch, "insurance_table")
    once = insurance.insurance_catalog_append(spark, folder, "insurance_twice_test", path).count()
    twice = insurance.insurance_catalog_append(spark, folder, "insurance_twice_test", path).count()
    assert twice == 2 * once > 0
