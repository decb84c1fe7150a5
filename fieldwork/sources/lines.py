"""Read delivered text files that have no header: fields around commas, a mark for unknown, and lines that are no records.

The files come as a table of lines (``file, line_id, line_no, line``), which keeps each line's place.
Lines with a wrong number of fields are set aside where they can be read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.sources import sink
from fieldwork.sources.tables import read_table

BLANK = " \t"
#: Fields of a census line in their order, with their types; ``?`` is unknown.
CENSUS_FIELDS = {
    "age": "long", "workclass": "string", "fnlwgt": "long", "education": "string", "education_num": "long", "marital_status": "string",
    "occupation": "string", "relationship": "string", "race": "string", "gender": "string", "capital_gain": "long", "capital_loss": "long",
    "hours_per_week": "long", "native_country": "string", "income_bracket": "string"}
DIGIT_FIELDS = 785

FIELDS_SQL = r"""
WITH lines AS (
  SELECT 'census' AS source, 15 AS n, * FROM census_text UNION ALL SELECT 'digits', 785, * FROM digits_text
), cut AS (
  SELECT source, n, line_id, [CASE WHEN trim(f, E' \t') NOT IN ('', '?') THEN trim(f, E' \t') END FOR f IN string_split(line, ',')] AS fields
  FROM lines WHERE NOT (line_no = 1 AND file LIKE '%test.csv') AND trim(line, E' \t') <> ''
)
SELECT source, line_id, fields FROM cut WHERE len(fields) = n
"""


def fields_of(line: str | Column, unknown: str = "?", sep: str = ",") -> Column:
    """The fields of a line without blanks at their ends; empty and unknown ones are null."""
    def clean(field: Column) -> Column:
        bare = F.btrim(field, F.lit(BLANK))
        return F.when(~bare.isin("", unknown), bare)

    return F.transform(F.split(line, f"\\Q{sep}\\E", -1), clean)


def read_records(lines: DataFrame, n_fields: int, skip_first_of: str | None = None, unknown: str = "?") -> tuple[DataFrame, DataFrame]:
    """``line_id, fields`` of all records, and the lines with another number of fields than ``n_fields``, as they were.

    Blank lines are neither.  In files whose name ends in ``skip_first_of``, line 1 is left out.
    """
    data = lines.where(F.btrim("line", F.lit(BLANK)) != "")
    if skip_first_of is not None:
        data = data.where(~((F.col("line_no") == 1) & F.col("file").endswith(skip_first_of)))
    cut = data.withColumn("fields", fields_of("line", unknown))
    return cut.where(F.size("fields") == n_fields).select("line_id", "fields"), cut.where(F.size("fields") != n_fields).drop("fields")


def typed_fields(records: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``line_id`` and the fields as columns; a field that isn't of its column's type is null."""
    return records.select("line_id", *[F.get("fields", F.lit(i)).try_cast(kind).alias(name) for i, (name, kind) in enumerate(columns.items())])


def delivered_fields(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """All records of the census and digit files as ``source, line_id, fields``.

    Also writes them as typed tables (``census``; ``digits`` with its pixels as an array), and the lines set aside (``wrong_lines``).
    """
    census, wrong_census = read_records(read_table(spark, root, "census_text"), len(CENSUS_FIELDS), skip_first_of="test.csv")
    digits, wrong_digits = read_records(read_table(spark, root, "digits_text"), DIGIT_FIELDS, skip_first_of="test.csv")
    path = sink.output_dir(spark, out_path, "delivered")
    typed_fields(census, CENSUS_FIELDS).write.parquet(f"{path}/census")
    digits.select("line_id", F.get("fields", F.lit(0)).try_cast("int").alias("label"), F.transform(
        F.slice("fields", 2, DIGIT_FIELDS - 1), lambda x: x.try_cast("int")).alias("pixels")).write.parquet(f"{path}/digits")
    wrong_census.unionByName(wrong_digits).write.parquet(f"{path}/wrong_lines")
    sink.mark_complete(spark, path)
    return census.select(F.lit("census").alias("source"), "*").unionByName(digits.select(F.lit("digits").alias("source"), "*"))
