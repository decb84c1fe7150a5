"""Delivered text files, with made-up lines that are no records."""

from fieldwork.sources.lines import CENSUS_FIELDS, delivered_fields, read_records, typed_fields

SCHEMA = "line_id long, file string, line_no long, line string"


def test_records_and_wrong_lines(spark):
    lines = spark.createDataFrame([
        (1, "a_test.csv", 1, "|1x3 cross"), (2, "a_test.csv", 2, ' 7 ,"x",\t?'), (3, "a_test.csv", 3, " \t "), (4, "a_train.csv", 1, "1,, b c ."),
        (5, "a_train.csv", 2, "1,2"), (6, "a_train.csv", 3, "1,2,"), (7, "a_train.csv", 4, "1,2,3,4")], SCHEMA)
    records, wrong = read_records(lines, 3, skip_first_of="test.csv")
    assert {r["line_id"]: r["fields"] for r in records.collect()} == {2: ["7", '"x"', None], 4: ["1", None, "b c ."], 6: ["1", "2", None]}
    assert [tuple(r) for r in wrong.orderBy("line_id").collect()] == [(5, "a_train.csv", 2, "1,2"), (7, "a_train.csv", 4, "1,2,3,4")]
    typed = {r["line_id"]: tuple(r)[1:] for r in typed_fields(records, {"n": "long", "m": "int", "s": "string"}).collect()}
    assert typed == {2: (7, None, None), 4: (1, None, "b c ."), 6: (1, 2, None)}


def test_delivered_files_are_written_as_tables(spark, sf001, tmp_path):
    found = delivered_fields(spark, sf001, str(tmp_path)).groupBy("source").count().collect()
    run, = tmp_path.iterdir()
    census, digits = (spark.read.parquet(str(run / name)) for name in ("census", "digits"))
    assert dict(found) == {"census": census.count(), "digits": digits.count()}
    assert census.columns == ["line_id", *CENSUS_FIELDS] and census.where("age is null").count() == 0
    assert digits.where("size(pixels) <> 784 or label is null or exists(pixels, x -> x is null or x > 255)").count() == 0
    every = spark.read.parquet(f"{sf001}/census_text.parquet").count() + spark.read.parquet(f"{sf001}/digits_text.parquet").count()
    left_out = spark.read.parquet(str(run / "wrong_lines")).count()
    assert 0 < left_out + sum(n for _, n in found) <= every
