"""CSV readers on files written by the test (made-up rows in the delivered census text layout)."""

import os
import tempfile

from pyspark.sql import types as T

from fieldwork.sources import text_files


def _write(text: str, encoding: str = "utf-8") -> str:
    d = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(d, "part.csv")
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)
    return path


def test_dialect_reader_trims_and_nulls(spark):
    # made-up census-style lines: spaces after commas, '?' for unknown, a Latin-1 accent
    path = _write("39, State-gov, ?, 77516, Bachelors\n50, Self-emp, Exec, 83311, Mas\xeeters\n", encoding="latin-1")
    schema = T.StructType([T.StructField("age", T.LongType()), T.StructField("workclass", T.StringType()),
                           T.StructField("occupation", T.StringType()), T.StructField("fnlwgt", T.LongType()),
                           T.StructField("education", T.StringType())])
    rows = text_files.read_csv_dialect(spark, path, schema, null_value="?", encoding="ISO-8859-1").collect()
    assert rows[0]["workclass"] == "State-gov" and rows[0]["occupation"] is None and rows[0]["fnlwgt"] == 77516
    assert rows[1]["education"] == "Mas\xeeters"


def test_typed_reader_and_prediction_round_trip(spark):
    path = _write("id,date,value,extra\n1,2017-01-02,1.5,x\n2,2017-02-03,,y\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("date", T.DateType()),
                           T.StructField("value", T.DoubleType()), T.StructField("extra", T.StringType())])
    df = text_files.read_csv_typed(spark, path, schema, ["id", "date", "value"])
    assert df.columns == ["id", "date", "value"]
    assert str(df.orderBy("id").collect()[0]["date"]) == "2017-01-02"
    out = os.path.join(tempfile.mkdtemp(prefix="pred-"), "pred")
    text_files.write_predictions(df.withColumnRenamed("value", "prediction"), out)
    back = text_files.read_csv(spark, out, key="id")
    assert back.count() == 2 and back.columns == ["id", "prediction"]
