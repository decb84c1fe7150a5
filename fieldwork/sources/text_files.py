"""CSV readers and writers for delivered text files.

* ``read_csv``: a header row, inferred types, optionally a key column checked for uniqueness.
* ``read_csv_typed``: a declared schema for every column of the file, then a column selection; dates parsed
  with a format.
* ``read_csv_dialect``: header-less files with our own column names, whitespace after separators, a
  null token such as '?', a skipped first line and a text encoding.
* ``write_predictions``: ``(id, prediction)`` as a CSV folder with a header, one file per partition.

All are plain ``DataFrameReader``/``DataFrameWriter`` options, so files are split across tasks and
columns are pruned at the scan.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    if key is not None and df.groupBy(key).count().where(F.col("count") > 1).limit(1).count():
        raise ValueError(f"key column {key!r} is not unique")
    return df


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None,
                   date_format: str = "yyyy-MM-dd") -> DataFrame:
    df = spark.read.option("header", True).option("dateFormat", date_format).option("mode", "PERMISSIVE") \
        .schema(schema).csv(path)
    return df.select(*(columns or [f.name for f in schema.fields]))


def read_csv_dialect(spark: SparkSession, path: str, schema: T.StructType, null_value: str | None = None,
                     skip_first_line: bool = False, encoding: str = "UTF-8", sep: str = ",") -> DataFrame:
    """Header-less (or header-skipped) CSV with our schema, trimmed fields and a null token."""
    reader = (spark.read.schema(schema).option("sep", sep).option("encoding", encoding)
              .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
              .option("header", skip_first_line))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def write_predictions(df: DataFrame, path: str, id_col: str = "id", value_col: str = "prediction") -> None:
    df.select(id_col, value_col).write.mode("errorifexists").option("header", True).csv(path)


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """Decoded images under ``path`` with class and split from folder names.

    The result has the layout of the vehicle table (image_id, origin, height, width, n_channels, data), so the
    image jobs run on folders of files as well as on tables.
    """
    def rgb(rows):
        # Spark's image source stores colours as blue, green, red
        for part in rows:
            part["data"] = [d if n < 3 else np.frombuffer(d, np.uint8).reshape(-1, n)[:, [2, 1, 0, 3][:n]].tobytes()
                            for d, n in zip(part["data"], part["n_channels"])]
            yield part

    img = spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", True).load(path)
    found = img.select(F.xxhash64("image.origin").alias("image_id"), F.col("image.origin").alias("origin"),
                      F.col("image.height").alias("height"), F.col("image.width").alias("width"),
                      F.col("image.nChannels").alias("n_channels"), F.col("image.data").alias("data"))
    return found.mapInPandas(rgb, found.schema)
