"""Houses: profiling, validation, splits, category encodings, neighbours and linear fits.

Sold houses (non-null ``sale_price``) are the training rows; unsold ones are
the rows to price.  Encoders and imputers are fitted on training rows and
applied unchanged everywhere.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.functions.hashing import hash32
from fieldwork.operators import encode, linear, profile
from fieldwork.operators.neighbours import grid_knn
from fieldwork.operators.split import contiguous_folds, hash_split
from fieldwork.sources import sink
from fieldwork.sources.tables import read_table

TARGET = "sale_price"


def load_houses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "houses")


def sold(df: DataFrame) -> DataFrame:
    return df.where(F.col(TARGET).isNotNull())


def house_describe(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric column of houses."""
    return profile.describe(load_houses(spark, root))


def _describe_sql() -> str:
    cols = ["id", "lot_frontage", "lot_area", "overall_qual", "year_built", "mas_vnr_area", "first_flr_sf",
            "second_flr_sf", "full_bath", "bedroom_abv_gr", "tot_rms_abv_grd", "garage_yr_blt", "latitude",
            "longitude", "sale_price"]
    parts = [f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std, min({c})::DOUBLE AS min,
  quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
  quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM houses""" for c in cols]
    return "\nUNION ALL\n".join(parts)


DESCRIBE_SQL = _describe_sql()


def house_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share of every column, and whether a drop-missing strategy on sold houses drops it."""
    df = load_houses(spark, root)
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"a_{c}") for c in cols]
    aggs += [F.count_if(F.col(TARGET).isNotNull() & F.col(c).isNull()).alias(f"s_{c}") for c in cols]
    wide = df.agg(*aggs)
    long = wide.select("_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"a_{c}").alias("null_count"),
                 (F.col(f"s_{c}") > 0).alias("dropped")) for c in cols])).alias("r"))
    return long.select("r.column_name", "r.null_count", (F.col("r.null_count") / F.col("_n")).alias("null_share"),
                       (F.col("r.dropped") & (F.col("r.column_name") != TARGET)).alias("dropped"))


def house_low_cardinality_columns(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Distinct non-null values of every text column among sold houses; fewer than ``limit`` is low."""
    df = sold(load_houses(spark, root))
    cols = profile.string_columns(df)
    counts = profile.distinct_counts(df, cols)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))
    return out.withColumn("low_cardinality", F.col("n_distinct") < limit)


def house_unseen_categories(spark: SparkSession, root: str) -> DataFrame:
    """Text values present among houses to price but absent from the same column among sold houses."""
    df = load_houses(spark, root)
    cols = profile.string_columns(df)
    long = df.select(F.col(TARGET).isNotNull().alias("is_train"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("kv")) \
        .select("is_train", "kv.column_name", "kv.value").where(F.col("value").isNotNull())
    agg = long.groupBy("column_name", "value").agg(F.count_if("is_train").alias("n_train"),
                                                   F.count_if(~F.col("is_train")).alias("n_rows"))
    return agg.where((F.col("n_train") == 0) & (F.col("n_rows") > 0)).select("column_name", "value", "n_rows")


def house_mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Error of predicting the mean price, per neighbourhood and overall (neighbourhood null)."""
    df = sold(load_houses(spark, root)).select("neighborhood", F.col(TARGET).alias("y"))
    means = df.groupBy(F.col("neighborhood").alias("place")).agg(F.avg("y").alias("mean_price"))
    near = df.join(means, F.col("neighborhood").eqNullSafe(F.col("place")))
    everywhere = df.select(F.lit(None).cast("string").alias("neighborhood"), "y", F.lit(df.agg(F.avg("y")).first()[0]).cast("double").alias("mean_price"))
    off = F.col("y") - F.col("mean_price")
    parts = [rows.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n"), F.first("mean_price").alias("mean_price"), F.avg(off * off).alias("mse"),
                                              F.avg(F.abs(off)).alias("mae")) for rows in (near, everywhere)]
    return parts[0].unionByName(parts[1])


MEAN_BASELINE_SQL = """
WITH s AS (SELECT neighborhood, sale_price AS y FROM houses WHERE sale_price IS NOT NULL),
m AS (SELECT neighborhood, avg(y) AS mu FROM s GROUP BY neighborhood),
o AS (SELECT avg(y) AS mu FROM s)
SELECT s.neighborhood, count(*) AS n, any_value(mu) AS mean_price, avg((y - mu) ^ 2) AS mse, avg(abs(y - mu)) AS mae
FROM s JOIN m USING (neighborhood) GROUP BY s.neighborhood
UNION ALL
SELECT NULL, count(*), any_value(mu), avg((y - mu) ^ 2), avg(abs(y - mu)) FROM s, o
"""


def house_random_split(spark: SparkSession, root: str, seed: int = 0, holdout: float = 0.2) -> DataFrame:
    """Exactly ceil(holdout * n) sold houses are 'valid': those with the smallest md5-based hash of the id."""
    return hash_split(sold(load_houses(spark, root)).select("id"), "id", seed, holdout)


RANDOM_SPLIT_SQL = """
WITH s AS (SELECT id, ('0x' || substr(md5('0:' || id::VARCHAR), 1, 8))::BIGINT AS h FROM houses WHERE sale_price IS NOT NULL),
r AS (SELECT id, row_number() OVER (ORDER BY h, id) AS rn, count(*) OVER () AS n FROM s)
SELECT id, CASE WHEN rn <= ceil(0.2 * n) THEN 'valid' ELSE 'train' END AS part FROM r
"""


def house_kfold_assignment(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Sold houses in ascending id cut into ``k`` contiguous folds."""
    return contiguous_folds(sold(load_houses(spark, root)).select("id"), "id", k)


KFOLD_SQL = """
WITH r AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS rn, count(*) OVER () AS n FROM houses WHERE sale_price IS NOT NULL),
b AS (SELECT *, n // 3 + CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END AS s0, n // 3 + CASE WHEN n % 3 > 1 THEN 1 ELSE 0 END AS s1 FROM r)
SELECT id, (CASE WHEN rn < s0 THEN 0 WHEN rn < s0 + s1 THEN 1 ELSE 2 END)::INT AS fold FROM b
"""

IMPUTE_NUMERIC = ["lot_frontage", "mas_vnr_area"]
IMPUTE_TEXT = ["ms_zoning", "kitchen_qual"]


def house_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median fills for numbers, most-frequent fill for text, with missing flags, in long form."""
    df = load_houses(spark, root)
    train = sold(df)
    means = encode.column_means(train, IMPUTE_NUMERIC)
    medians = encode.column_medians(train, IMPUTE_NUMERIC)
    modes = encode.most_frequent(train, IMPUTE_TEXT)
    entries = []
    for c in IMPUTE_NUMERIC:
        v = F.col(c).cast("double")
        entries.append(F.struct(F.lit(c).alias("column_name"), F.coalesce(v, F.lit(means[c])).alias("filled"),
                                F.coalesce(v, F.lit(medians[c])).alias("median_fill"),
                                F.lit(None).cast("string").alias("filled_text"), F.col(c).isNull().alias("was_missing")))
    for c in IMPUTE_TEXT:
        entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("filled"),
                                F.lit(None).cast("double").alias("median_fill"),
                                F.coalesce(F.col(c), F.lit(modes[c])).alias("filled_text"),
                                F.col(c).isNull().alias("was_missing")))
    return df.select("id", F.explode(F.array(*entries)).alias("e")).select(
        "id", "e.column_name", "e.filled", "e.median_fill", "e.filled_text", "e.was_missing")


IMPUTATION_SQL = """
WITH t AS (SELECT * FROM houses WHERE sale_price IS NOT NULL),
st AS (SELECT avg(lot_frontage) AS m1, median(lot_frontage) AS d1, avg(mas_vnr_area) AS m2, median(mas_vnr_area) AS d2 FROM t),
z AS (SELECT ms_zoning AS v FROM t WHERE ms_zoning IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
k AS (SELECT kitchen_qual AS v FROM t WHERE kitchen_qual IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT id, 'lot_frontage' AS column_name, coalesce(lot_frontage, m1) AS filled, coalesce(lot_frontage, d1) AS median_fill,
       NULL::VARCHAR AS filled_text, lot_frontage IS NULL AS was_missing FROM houses, st
UNION ALL SELECT id, 'mas_vnr_area', coalesce(mas_vnr_area, m2), coalesce(mas_vnr_area, d2), NULL, mas_vnr_area IS NULL FROM houses, st
UNION ALL SELECT id, 'ms_zoning', NULL, NULL, coalesce(ms_zoning, (SELECT v FROM z)), ms_zoning IS NULL FROM houses
UNION ALL SELECT id, 'kitchen_qual', NULL, NULL, coalesce(kitchen_qual, (SELECT v FROM k)), kitchen_qual IS NULL FROM houses
"""

ONE_HOT_COLUMNS = ["ms_zoning", "street", "bldg_type", "house_style", "sale_condition"]


def house_one_hot_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Long-form one-hot indicators over each column's training categories; unseen or null gives zeros."""
    df = load_houses(spark, root)
    cats = encode.category_dictionary(sold(df), ONE_HOT_COLUMNS)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("category"),
                        F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias("indicator"))
               for c in ONE_HOT_COLUMNS for v in cats[c]]
    return df.select("id", F.explode(F.array(*entries)).alias("e")).select("id", "e.column_name", "e.category", "e.indicator")


def _one_hot_sql() -> str:
    parts = [f"""SELECT h.id, '{c}' AS column_name, c.v AS category, coalesce((h.{c} = c.v)::INT, 0) AS indicator
FROM houses h, (SELECT DISTINCT {c} AS v FROM houses WHERE sale_price IS NOT NULL AND {c} IS NOT NULL) c""" for c in ONE_HOT_COLUMNS]
    return "\nUNION ALL\n".join(parts)


ONE_HOT_SQL = _one_hot_sql()

TEXT_COLUMNS = ["ms_zoning", "street", "alley", "neighborhood", "bldg_type", "house_style", "exterior_1st",
                "kitchen_qual", "pool_qc", "sale_condition"]


def house_ordinal_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each text column coded 0, 1, 2... in code-point order of its training values; null if null or unseen."""
    df = load_houses(spark, root)
    cols = profile.string_columns(df)
    cats = encode.category_dictionary(sold(df), cols)
    entries = [F.struct(F.lit(c).alias("column_name"), encode.ordinal_code(c, cats[c]).alias("code")) for c in cols]
    return df.select("id", F.explode(F.array(*entries)).alias("e")).select("id", "e.column_name", "e.code")


def _ordinal_sql() -> str:
    parts = [f"""SELECT h.id, '{c}' AS column_name, (d.code)::INT AS code FROM houses h LEFT JOIN
 (SELECT v, row_number() OVER (ORDER BY v COLLATE "C") - 1 AS code FROM (SELECT DISTINCT {c} AS v FROM houses
  WHERE sale_price IS NOT NULL AND {c} IS NOT NULL)) d ON h.{c} = d.v""" for c in TEXT_COLUMNS]
    return "\nUNION ALL\n".join(parts)


ORDINAL_SQL = _ordinal_sql()


def house_location_cross(spark: SparkSession, root: str, width: float = 0.01, cells: int = 100) -> DataFrame:
    """0.01-degree latitude and longitude bins, crossed into one of ``cells`` stable hashed cells."""
    houses = load_houses(spark, root)
    df = houses.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    # a house that lacks one coordinate still counts for the other's minimum
    lo = houses.agg(F.min("latitude").alias("a"), F.min("longitude").alias("b")).collect()[0]
    l0, m0 = float(math.trunc(lo["a"] or 0)), float(math.trunc(lo["b"] or 0))
    lat_b = F.floor((F.col("latitude") - F.lit(l0)) / F.lit(width)).cast("int")
    lon_b = F.floor((F.col("longitude") - F.lit(m0)) / F.lit(width)).cast("int")
    out = df.select("id", lat_b.alias("lat_bucket"), lon_b.alias("lon_bucket"))
    key = F.concat_ws("|", F.col("lat_bucket").cast("string"), F.col("lon_bucket").cast("string"))
    return out.withColumn("cell", F.pmod(hash32("cross", key), F.lit(cells)).cast("int"))


LOCATION_CROSS_SQL = """
WITH h AS (SELECT * FROM houses WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
m AS (SELECT trunc(min(latitude)) AS l0, trunc(min(longitude)) AS m0 FROM houses),
b AS (SELECT id, floor((latitude - l0) / 0.01)::INT AS lat_bucket, floor((longitude - m0) / 0.01)::INT AS lon_bucket FROM h, m)
SELECT id, lat_bucket, lon_bucket,
  (('0x' || substr(md5('cross:' || lat_bucket::VARCHAR || '|' || lon_bucket::VARCHAR), 1, 8))::BIGINT % 100)::INT AS cell FROM b
"""


def house_knn_price(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each unsold house priced as the mean price of its ``k`` nearest sold houses by (latitude, longitude).

    Exact search over a grid, coarser only where a query's neighbours are not
    yet certified (``operators.neighbours.grid_knn``), so the work grows with the
    local density instead of with all pairs.
    """
    df = load_houses(spark, root).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    ref = df.where(F.col(TARGET).isNotNull())
    qry = df.where(F.col(TARGET).isNull())
    nn = grid_knn(qry.select(F.col("id").alias("qid"), F.col("latitude").alias("qx"), F.col("longitude").alias("qy")),
                  ref.select(F.col("id").alias("rid"), F.col("latitude").alias("rx"), F.col("longitude").alias("ry")), k)
    priced = nn.join(ref.select(F.col("id").alias("rid"), TARGET), "rid")
    return priced.groupBy(F.col("qid").alias("id")).agg(F.avg(TARGET).alias("predicted"),
                                                        F.max("distance").alias("max_distance"))


KNN_PRICE_SQL = """
WITH h AS (SELECT * FROM houses WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
r AS (SELECT * FROM h WHERE sale_price IS NOT NULL), q AS (SELECT * FROM h WHERE sale_price IS NULL),
p AS (SELECT q.id, r.sale_price, sqrt((q.latitude - r.latitude) ^ 2 + (q.longitude - r.longitude) ^ 2) AS d,
        row_number() OVER (PARTITION BY q.id ORDER BY (q.latitude - r.latitude) ^ 2 + (q.longitude - r.longitude) ^ 2, r.id) AS rn
      FROM q, r)
SELECT id, avg(sale_price) AS predicted, max(d) AS max_distance FROM p WHERE rn <= 5 GROUP BY id
"""

# Column rules of the houses table: expected types, inclusive ranges, not-null columns, column count.
TYPE_RULES = {"id": "bigint", "lot_area": "bigint", "year_built": "bigint", "overall_qual": "bigint", "sale_price": "double"}
RANGE_RULES = {"overall_qual": (1, 10), "year_built": (1800, 2010), "lot_area": (1, 250000), "sale_price": (10000, 2000000)}
NOT_NULL_RULES = ["id", "lot_area", "neighborhood", "sale_price"]
EXPECTED_COLUMNS = 25


class DataValidationError(Exception):
    """Raised after the report is written when any rule fails."""


def house_data_validation(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """One row per rule (type, range, not_null, shape) with its failure count, written as a new run under ``report_path``.

    Unsold houses have no price, so a table with any breaks a rule; ``validate_houses`` also fails then.
    """
    df = load_houses(spark, root)
    types = dict(df.dtypes)
    aggs = []
    for c, (lo, hi) in RANGE_RULES.items():
        aggs.append(F.count_if(F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))).alias(f"range_{c}"))
    for c in NOT_NULL_RULES:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nn_{c}"))
    counts = df.agg(*aggs)
    entries = []
    for c, t in TYPE_RULES.items():
        entries.append(F.struct(F.lit("type").alias("rule"), F.lit(c).alias("column_name"),
                                F.lit(0 if types.get(c) == t else 1).cast("long").alias("failures")))
    for c in RANGE_RULES:
        entries.append(F.struct(F.lit("range").alias("rule"), F.lit(c).alias("column_name"),
                                F.col(f"range_{c}").cast("long").alias("failures")))
    for c in NOT_NULL_RULES:
        entries.append(F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                                F.col(f"nn_{c}").cast("long").alias("failures")))
    entries.append(F.struct(F.lit("shape").alias("rule"), F.lit(None).cast("string").alias("column_name"),
                            F.lit(0 if len(df.columns) == EXPECTED_COLUMNS else 1).cast("long").alias("failures")))
    out = counts.select(F.explode(F.array(*entries)).alias("r")).select("r.rule", "r.column_name", "r.failures")
    run = sink.output_dir(spark, report_path, "house_validation")
    out.withColumn("passed", F.col("failures") == 0).write.mode("errorifexists").parquet(run)
    return spark.read.parquet(run)


def validate_houses(spark: SparkSession, root: str, report_path: str) -> DataFrame:
    """Write the rule report as a new run under ``report_path`` (Parquet), then fail when any rule failed."""
    written = house_data_validation(spark, root, report_path)
    failed = written.where(~F.col("passed")).collect()
    if failed:
        raise DataValidationError("; ".join(f"{r['rule']}:{r['column_name']}={r['failures']}" for r in failed))
    return written


LINEAR_FEATURES = ["first_flr_sf", "second_flr_sf", "lot_area", "year_built", "overall_qual", "full_bath"]


def house_linear_price_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares (least-norm) sale price on size and age columns with an intercept; fitted value per sold house.

    Features are centred and scaled by training statistics before the Gram
    matrix is aggregated, which keeps it well conditioned; fitted values do
    not depend on that choice.
    """
    train = sold(load_houses(spark, root)).where(
        F.greatest(*[F.col(c).isNull() for c in LINEAR_FEATURES]) == F.lit(False))
    stats = encode.standardize_stats(train, LINEAR_FEATURES)
    x = linear.design_array([F.lit(1.0)] + [encode.standardized(c, *stats[c]) for c in LINEAR_FEATURES])
    rows = train.withColumn("x", x)
    g = linear.gram(rows, [], "x", TARGET, len(LINEAR_FEATURES) + 1).collect()[0]
    a, b = linear.unpack_gram(g, len(LINEAR_FEATURES) + 1)
    coef = np.linalg.pinv(a, rcond=1e-12, hermitian=True) @ b
    return rows.select("id", linear.dot(F.array(*[F.lit(float(c)) for c in coef]), "x").alias("fitted"))


QUANTILE_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]


def house_approx_quantiles(spark: SparkSession, root: str, columns: tuple[str, ...] = ("sale_price", "lot_area"),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketches, rank error about n / accuracy) per neighbourhood.

    Each reported value is an actual column value; sketches merge across
    partitions, so no group is ever sorted in one task.
    """
    df = load_houses(spark, root)
    long = df.select("neighborhood", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("e")) \
        .select("neighborhood", "e.column_name", "e.v").where(F.col("v").isNotNull())
    q = long.groupBy("neighborhood", "column_name").agg(F.percentile_approx("v", QUANTILE_PROBS, accuracy).alias("qs"))
    return q.select("neighborhood", "column_name", F.posexplode("qs").alias("i", "value")).select(
        "neighborhood", "column_name", F.element_at(F.array(*[F.lit(p) for p in QUANTILE_PROBS]), F.col("i") + 1).alias("p"),
        "value")


HOUSE_COLUMNS = ['id', 'ms_zoning', 'lot_frontage', 'lot_area', 'street', 'alley', 'neighborhood', 'bldg_type', 'house_style', 'overall_qual', 'year_built', 'exterior_1st', 'mas_vnr_area', 'first_flr_sf', 'second_flr_sf', 'full_bath', 'bedroom_abv_gr', 'tot_rms_abv_grd', 'kitchen_qual', 'garage_yr_blt', 'pool_qc', 'sale_condition', 'latitude', 'longitude', 'sale_price']


def _null_columns_sql() -> str:
    parts = [f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
  (count(*) FILTER (WHERE {c} IS NULL)) / count(*)::DOUBLE AS null_share,
  {'false' if c == 'sale_price' else f'count(*) FILTER (WHERE sale_price IS NOT NULL AND {c} IS NULL) > 0'} AS dropped FROM houses"""
             for c in HOUSE_COLUMNS]
    return "\nUNION ALL\n".join(parts)


NULL_COLUMNS_SQL = _null_columns_sql()

LOW_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, count(DISTINCT {c}) < 10 AS low_cardinality "
    f"FROM houses WHERE sale_price IS NOT NULL" for c in TEXT_COLUMNS)

UNSEEN_CATEGORIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_rows FROM houses
WHERE sale_price IS NULL AND {c} IS NOT NULL
  AND {c} NOT IN (SELECT {c} FROM houses WHERE sale_price IS NOT NULL AND {c} IS NOT NULL) GROUP BY {c}""" for c in TEXT_COLUMNS)

DATA_VALIDATION_SQL = """
SELECT 'type' AS rule, c AS column_name, 0::BIGINT AS failures, true AS passed
FROM (VALUES ('id'), ('lot_area'), ('year_built'), ('overall_qual'), ('sale_price')) t(c)
UNION ALL SELECT 'range', 'overall_qual', count(*) FILTER (WHERE overall_qual < 1 OR overall_qual > 10), count(*) FILTER (WHERE overall_qual < 1 OR overall_qual > 10) = 0 FROM houses
UNION ALL SELECT 'range', 'year_built', count(*) FILTER (WHERE year_built < 1800 OR year_built > 2010), count(*) FILTER (WHERE year_built < 1800 OR year_built > 2010) = 0 FROM houses
UNION ALL SELECT 'range', 'lot_area', count(*) FILTER (WHERE lot_area < 1 OR lot_area > 250000), count(*) FILTER (WHERE lot_area < 1 OR lot_area > 250000) = 0 FROM houses
UNION ALL SELECT 'range', 'sale_price', count(*) FILTER (WHERE sale_price < 10000 OR sale_price > 2000000), count(*) FILTER (WHERE sale_price < 10000 OR sale_price > 2000000) = 0 FROM houses
UNION ALL SELECT 'not_null', 'id', count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE id IS NULL) = 0 FROM houses
UNION ALL SELECT 'not_null', 'lot_area', count(*) FILTER (WHERE lot_area IS NULL), count(*) FILTER (WHERE lot_area IS NULL) = 0 FROM houses
UNION ALL SELECT 'not_null', 'neighborhood', count(*) FILTER (WHERE neighborhood IS NULL), count(*) FILTER (WHERE neighborhood IS NULL) = 0 FROM houses
UNION ALL SELECT 'not_null', 'sale_price', count(*) FILTER (WHERE sale_price IS NULL), count(*) FILTER (WHERE sale_price IS NULL) = 0 FROM houses
UNION ALL SELECT 'shape', NULL, 0::BIGINT, true
"""
