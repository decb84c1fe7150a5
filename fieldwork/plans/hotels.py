"""Hotel bookings: arrival dates, stratified splits, feature matrices, score metrics and a logistic baseline."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.calendar import month_number
from fieldwork.functions.metrics import binned_auc, log_loss
from fieldwork.operators import encode
from fieldwork.operators.split import stratified_split
from fieldwork.sources.tables import read_table

log = logging.getLogger(__name__)


def load_bookings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hotel_bookings")


def distinct_bookings(spark: SparkSession, root: str) -> DataFrame:
    return load_bookings(spark, root).dropDuplicates(["booking_id"])


def arrival_date(year: str, month: str, day: str) -> F.Column:
    """Date from year, English month name and day; null when a part is null or the day does not exist."""
    m = month_number(month)
    text = F.format_string("%04d-%02d-%02d", F.col(year), m, F.col(day))
    return F.when(F.col(year).isNotNull() & m.isNotNull() & F.col(day).isNotNull(),
                  F.try_to_date(text, "yyyy-MM-dd"))


def hotel_arrival_dates(spark: SparkSession, root: str) -> DataFrame:
    """Month number, arrival date and total nights of every booking row (repeats kept)."""
    df = load_bookings(spark, root)
    return df.select("booking_id", month_number("arrival_date_month").alias("month_number"),
                     arrival_date("arrival_date_year", "arrival_date_month", "arrival_date_day_of_month").alias("arrival_date"),
                     (F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")).cast("int").alias("nights"))


ARRIVAL_DATES_SQL = """
WITH m AS (SELECT *, CASE arrival_date_month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3
  WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8
  WHEN 'September' THEN 9 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 END AS mn FROM hotel_bookings)
SELECT booking_id, mn::INT AS month_number,
  try_strptime(printf('%04d-%02d-%02d', arrival_date_year, mn, arrival_date_day_of_month), '%Y-%m-%d')::DATE AS arrival_date,
  (stays_in_weekend_nights + stays_in_week_nights)::INT AS nights FROM m
"""


def stand_in_score() -> F.Column:
    """Logistic stand-in cancellation score from lead time and a non-refundable deposit."""
    d = (F.col("deposit_type") == "Non Refund").cast("double")
    return 1.0 / (1.0 + F.exp(-(0.004 * F.col("lead_time") + 2.0 * d - 1.5)))


def hotel_threshold_metrics(spark: SparkSession, root: str, thresholds: tuple[float, ...] = (0.3, 0.5, 0.7)) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and log loss of the stand-in score at each threshold."""
    df = distinct_bookings(spark, root).select(F.col("is_canceled").alias("y"), stand_in_score().alias("p"))
    ex = df.select("y", "p", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"))
    ex = ex.withColumn("q", (F.col("p") > F.col("threshold")).cast("int"))
    tp = F.count_if((F.col("y") == 1) & (F.col("q") == 1))
    fp = F.count_if((F.col("y") == 0) & (F.col("q") == 1))
    tn = F.count_if((F.col("y") == 0) & (F.col("q") == 0))
    fn = F.count_if((F.col("y") == 1) & (F.col("q") == 0))
    return ex.groupBy("threshold").agg(
        tp.alias("tp"), fp.alias("fp"), tn.alias("tn"), fn.alias("fn"),
        F.avg((F.col("y") == F.col("q")).cast("double")).alias("accuracy"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"), F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        log_loss("y", "p").alias("log_loss"))


THRESHOLD_METRICS_SQL = """
WITH d AS (SELECT DISTINCT ON (booking_id) is_canceled AS y,
             1 / (1 + exp(-(0.004 * lead_time + 2 * (deposit_type = 'Non Refund')::INT - 1.5))) AS p FROM hotel_bookings),
t AS (SELECT unnest([0.3, 0.5, 0.7])::DOUBLE AS threshold),
x AS (SELECT threshold, y, p, (p > threshold)::INT AS q FROM d, t)
SELECT threshold, count(*) FILTER (WHERE y = 1 AND q = 1) AS tp, count(*) FILTER (WHERE y = 0 AND q = 1) AS fp,
  count(*) FILTER (WHERE y = 0 AND q = 0) AS tn, count(*) FILTER (WHERE y = 1 AND q = 0) AS fn,
  avg((y = q)::INT::DOUBLE) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE q = 1) > 0 THEN (count(*) FILTER (WHERE y = 1 AND q = 1)) / (count(*) FILTER (WHERE q = 1))::DOUBLE END AS precision,
  CASE WHEN count(*) FILTER (WHERE y = 1) > 0 THEN (count(*) FILTER (WHERE y = 1 AND q = 1)) / (count(*) FILTER (WHERE y = 1))::DOUBLE END AS recall,
  -avg(y * ln(least(greatest(p, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7))) AS log_loss
FROM x GROUP BY threshold
"""


def hotel_binned_auc(spark: SparkSession, root: str) -> DataFrame:
    """Binned ROC area of the stand-in score per hotel and overall (hotel null), in one rollup."""
    df = distinct_bookings(spark, root).select("hotel", F.col("is_canceled").alias("y"), stand_in_score().alias("p"))
    return df.rollup("hotel").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("positives"),
                                  binned_auc("y", "p").alias("auc"))


def _auc_sql() -> str:
    ts = [-1e-7] + [i / 99 for i in range(1, 99)] + [1 + 1e-7]
    tp = [f"count(*) FILTER (WHERE y = 1 AND p > {t!r})" for t in ts]
    fp = [f"count(*) FILTER (WHERE y = 0 AND p > {t!r})" for t in ts]
    area = " + ".join(f"({fp[i]} - {fp[i + 1]}) * ({tp[i]} + {tp[i + 1]}) / 2.0" for i in range(len(ts) - 1))
    return f"""
WITH d AS (SELECT DISTINCT ON (booking_id) hotel, is_canceled AS y,
             1 / (1 + exp(-(0.004 * lead_time + 2 * (deposit_type = 'Non Refund')::INT - 1.5))) AS p FROM hotel_bookings)
SELECT hotel, count(*) AS n, count(*) FILTER (WHERE y = 1) AS positives,
  CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y = 0) > 0 THEN
    ({area}) / ((count(*) FILTER (WHERE y = 1))::DOUBLE * (count(*) FILTER (WHERE y = 0))) END AS auc
FROM d GROUP BY ROLLUP (hotel)
"""


BINNED_AUC_SQL = _auc_sql()


def hotel_stratified_split(spark: SparkSession, root: str, seed: int = 0, holdout: float = 0.25) -> DataFrame:
    """Per cancellation class of n bookings, exactly ceil(0.25 n) are 'valid' (smallest seeded hash of the id)."""
    df = distinct_bookings(spark, root).select("booking_id", "is_canceled")
    return stratified_split(df, "booking_id", "is_canceled", seed, holdout)


STRATIFIED_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT booking_id, is_canceled FROM hotel_bookings),
r AS (SELECT *, row_number() OVER (PARTITION BY is_canceled ORDER BY ('0x' || substr(md5('0:' || booking_id::VARCHAR), 1, 8))::BIGINT, booking_id) AS rn,
        count(*) OVER (PARTITION BY is_canceled) AS n FROM d)
SELECT booking_id, is_canceled, CASE WHEN rn <= ceil(0.25 * n) THEN 'valid' ELSE 'train' END AS part FROM r
"""

MATRIX_NUMBERS = ["lead_time", "stays_in_weekend_nights", "stays_in_week_nights", "adults", "children", "babies",
                  "previous_cancellations", "adr"]
MATRIX_CATEGORIES = ["hotel", "deposit_type", "customer_type"]


def hotel_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Standardised numbers then one-hot blocks, fitted on odd booking ids and applied to every booking."""
    df = distinct_bookings(spark, root)
    filled = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in MATRIX_NUMBERS})
    train = filled.where(F.col("booking_id") % 2 == 1)
    stats = encode.standardize_stats(train, MATRIX_NUMBERS)
    cats = encode.category_dictionary(train, MATRIX_CATEGORIES)
    parts = [encode.standardized(c, *stats[c]) for c in MATRIX_NUMBERS]
    for c in MATRIX_CATEGORIES:
        parts += list(encode.one_hot_columns(c, cats[c]).values())
    return filled.select("booking_id", F.array(*parts).alias("features"))


def _feature_matrix_sql() -> str:
    nums = ", ".join(f"coalesce({c}::DOUBLE, 0) AS {c}" for c in MATRIX_NUMBERS)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in MATRIX_NUMBERS)
    cats = ", ".join(f"(SELECT list(DISTINCT {c} ORDER BY {c}) FROM t WHERE {c} IS NOT NULL) AS k_{c}" for c in MATRIX_CATEGORIES)
    z = ", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0 END" for c in MATRIX_NUMBERS)
    blocks = " || ".join(f"list_transform(k_{c}, lambda v: coalesce(({c} = v)::INT::DOUBLE, 0.0))" for c in MATRIX_CATEGORIES)
    return f"""
WITH d AS (SELECT DISTINCT ON (booking_id) booking_id, {nums}, {", ".join(MATRIX_CATEGORIES)} FROM hotel_bookings),
t AS (SELECT * FROM d WHERE booking_id % 2 = 1),
st AS (SELECT {stats} FROM t),
ks AS (SELECT {cats})
SELECT booking_id, [{z}] || {blocks} AS features FROM d, st, ks
"""


FEATURE_MATRIX_SQL = _feature_matrix_sql()

LOGISTIC_FEATURES = ["lead_time", "previous_cancellations", "required_car_parking_spaces", "total_of_special_requests", "adr"]


def hotel_logistic_baseline(spark: SparkSession, root: str, reg: float = 0.01) -> DataFrame:
    """L2-penalised logistic regression of cancellation on standardised numeric features (intercept unpenalised).

    MLlib's objective is mean log loss + reg / 2 * |b|^2 when
    ``standardization=False``; features are standardised beforehand by the
    population deviation over all rows.
    """
    df = distinct_bookings(spark, root)
    stats = encode.standardize_stats(df, LOGISTIC_FEATURES)
    data = df.select(F.col("is_canceled").cast("double").alias("label"),
                     *[encode.standardized(c, *stats[c]).alias(c) for c in LOGISTIC_FEATURES])
    data = VectorAssembler(inputCols=LOGISTIC_FEATURES, outputCol="features").transform(data)
    model = LogisticRegression(regParam=reg, elasticNetParam=0.0, standardization=False, fitIntercept=True,
                               maxIter=1000, tol=1e-12).fit(data)
    rows = [(c, float(v)) for c, v in zip(LOGISTIC_FEATURES, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")
