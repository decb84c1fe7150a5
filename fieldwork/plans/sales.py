"""Store sales: panel profiling, splits, calendar filling and per-series models.

The raw table is long: one row per (store_nbr, family, date) reading, with
exact repeated rows (same id).  Most jobs first reduce it to the daily series
grain with ``daily_series``, which repartitions once by the series keys; the
id de-duplication, the daily sum and every per-series window and fit after it
reuse that partitioning, so a whole job usually shuffles the raw rows once.
A series is bounded by the calendar (a few hundred days), so keeping one
series in one task is safe however many series there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.calendar import dow_monday0, seasonal_design
from fieldwork.operators import linear
from fieldwork.operators.split import cutoff_split, tail_split
from fieldwork.sources.tables import read_table

SERIES = ["store_nbr", "family"]


def load_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_sales")


def distinct_ids(df: DataFrame) -> DataFrame:
    """One row per id (rows equal in id are copies)."""
    return df.dropDuplicates(["id"])


def daily_series(df: DataFrame, keys: list[str] = SERIES, with_promo: bool = False) -> DataFrame:
    """Per (keys, date): sum of non-null sales over distinct ids (null when none), row counts.

    Repartitions by ``keys`` first; the id de-duplication and the daily sum are
    then both satisfied by that partitioning, so they add no further exchange.
    """
    parted = df.repartition(*keys)
    dedup = parted.groupBy(*keys, "date", "id").agg(
        F.first("sales").alias("sales"), F.first("onpromotion").alias("onpromotion"))
    aggs = [F.sum(F.col("sales").cast("double")).alias("sales"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count("sales").alias("n_sales")]
    if with_promo:
        aggs.append(F.sum("onpromotion").alias("onpromotion"))
    return dedup.groupBy(*keys, "date").agg(*aggs)


def fill_calendar(daily: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """One row per calendar day between each series' first and last date; absent days get 0.

    Gaps are filled from each day's ``lead`` date within the series window
    (the days strictly between two observed days become zero rows), so there
    is no self-join and no second scan; every window shares the series
    partitioning.  Adds ``filled`` (true when the day had no non-null sales)
    and the series span as ``first_date`` / ``last_date``.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    nxt = daily.withColumn("_next", F.lead("date").over(w))
    days = nxt.select(*keys, "date", "sales", "n_sales", F.explode(F.sequence(
        "date", F.coalesce(F.date_sub("_next", 1), F.col("date")), F.expr("INTERVAL 1 DAY"))).alias("_day"))
    observed = F.col("_day") == F.col("date")
    out = days.select(*keys, F.col("_day").alias("date"),
                      F.when(observed, F.coalesce("sales", F.lit(0.0))).otherwise(F.lit(0.0)).alias("sales"),
                      (~observed | (F.coalesce("n_sales", F.lit(0)) == 0)).alias("filled"))
    span = Window.partitionBy(*keys)
    return out.select(*keys, "date", F.min("date").over(span).alias("first_date"),
                      F.max("date").over(span).alias("last_date"), "sales", "filled")


def series_distinct_ids(df: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """One row per id, de-duplicated inside the series partitioning (copies share their series and date).

    Repartitioning by the series keys once lets the de-duplication and any
    later per-series window or aggregate run without another exchange.
    """
    return df.repartition(*keys).dropDuplicates([*keys, "date", "id"])


def average_sales(df: DataFrame, since: str | None = None) -> DataFrame:
    """Per date: mean of non-null sales over distinct ids (dates with none are absent)."""
    d = distinct_ids(df)
    if since:
        d = d.where(F.col("date") >= F.lit(since).cast("date"))
    return (d.where(F.col("sales").isNotNull()).groupBy("date")
            .agg(F.avg(F.col("sales").cast("double")).alias("average_sales")))


def family_average(df: DataFrame, since: str | None = None, until: str | None = None) -> DataFrame:
    """Per (family, date): mean of non-null sales over distinct ids, and mean onpromotion."""
    d = distinct_ids(df)
    if since:
        d = d.where(F.col("date") >= F.lit(since).cast("date"))
    if until:
        d = d.where(F.col("date") <= F.lit(until).cast("date"))
    return (d.groupBy("family", "date")
            .agg(F.avg(F.col("sales").cast("double")).alias("sales"),
                 F.avg(F.col("onpromotion").cast("double")).alias("onpromotion"))
            .where(F.col("sales").isNotNull()))


# ---------------------------------------------------------------- profiling

def store_series_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every (store, family) series: distinct days, first and last date, null and zero counts."""
    d = series_distinct_ids(load_sales(spark, root))
    return d.groupBy(*SERIES).agg(
        F.countDistinct("date").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
        F.when(F.count("sales") > 0, F.count_if(F.col("sales") == 0) / F.count("sales")).alias("zero_share"),
    )


SERIES_CATALOGUE_SQL = """
SELECT store_nbr, family, count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE sales IS NULL) AS null_sales,
       CASE WHEN count(sales) > 0 THEN (count(*) FILTER (WHERE sales = 0))::DOUBLE / count(sales) END AS zero_share
FROM (SELECT DISTINCT * FROM store_sales) GROUP BY store_nbr, family
"""


# ---------------------------------------------------------------- splits

def store_sales_cutoff_split(spark: SparkSession, root: str, cutoff: str = "2017-07-01") -> DataFrame:
    """Each distinct id labelled 'train' up to and including the cutoff date, else 'valid'."""
    d = distinct_ids(load_sales(spark, root)).select("id", "date")
    return cutoff_split(d, "date", cutoff)


CUTOFF_SPLIT_SQL = """
SELECT DISTINCT id, date, CASE WHEN date <= DATE '2017-07-01' THEN 'train' ELSE 'valid' END AS part FROM store_sales
"""


def store_series_tail_split(spark: SparkSession, root: str, n_last: int = 30) -> DataFrame:
    """The last ``n_last`` observed dates of every series are 'valid'; all rows of a date share its part."""
    d = series_distinct_ids(load_sales(spark, root)).select("id", *SERIES, "date")
    return tail_split(d, SERIES, "date", n_last)


TAIL_SPLIT_SQL = """
SELECT id, store_nbr, family, date,
       CASE WHEN dense_rank() OVER (PARTITION BY store_nbr, family ORDER BY date DESC) <= 30 THEN 'valid' ELSE 'train' END AS part
FROM (SELECT DISTINCT id, store_nbr, family, date FROM store_sales)
"""


# ---------------------------------------------------------------- calendar filling

def store_sales_fill_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every series gets one row per day of its own span; days without non-null sales get 0."""
    daily = daily_series(load_sales(spark, root))
    return fill_calendar(daily).select(*SERIES, "date", "sales", "filled")


_FILLED_CTE = """
d AS (SELECT DISTINCT * FROM store_sales),
daily AS (SELECT store_nbr, family, date, sum(sales::DOUBLE) AS s, count(sales) AS ns FROM d GROUP BY ALL),
span AS (SELECT store_nbr, family, min(date) AS f, max(date) AS l FROM d GROUP BY ALL),
cal AS (SELECT store_nbr, family, f, l, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS date FROM span),
filled AS (SELECT c.store_nbr, c.family, c.date, c.f, c.l, coalesce(daily.s, 0) AS y,
                  coalesce(daily.ns, 0) = 0 AS filled, date_diff('day', c.f, c.date) AS step
           FROM cal c LEFT JOIN daily USING (store_nbr, family, date))
"""

FILL_CALENDAR_SQL = "WITH " + _FILLED_CTE + "SELECT store_nbr, family, date, y AS sales, filled FROM filled"


def store_series_linear_trend_holdout(spark: SparkSession, root: str, holdout_days: int = 30) -> DataFrame:
    """Straight-line trend per series fitted before the last ``holdout_days`` days; forecast those days.

    The fit is two built-in aggregates (``regr_slope``, ``regr_intercept``)
    evaluated as window aggregates over each series, masked to the fitting
    days, so the whole job is one shuffle by series and no join.
    """
    filled = fill_calendar(daily_series(load_sales(spark, root)))
    filled = filled.withColumn("step", F.datediff("date", "first_date"))
    fit_day = F.col("date") <= F.date_sub("last_date", holdout_days)
    y, x = F.when(fit_day, F.col("sales")), F.when(fit_day, F.col("step"))
    span = Window.partitionBy(*SERIES)
    fitted = filled.select(*SERIES, "date", "sales", "step", fit_day.alias("fit_day"),
                           F.regr_slope(y, x).over(span).alias("b"), F.regr_intercept(y, x).over(span).alias("a"),
                           F.count(x).over(span).alias("n_fit"))
    held = fitted.where(~F.col("fit_day") & (F.col("n_fit") >= 2))
    return held.select(*SERIES, "date", F.col("sales").alias("actual"),
                       F.greatest(F.col("a") + F.col("b") * F.col("step"), F.lit(0.0)).alias("forecast"))


LINEAR_TREND_HOLDOUT_SQL = "WITH " + _FILLED_CTE + """,
fit AS (SELECT store_nbr, family, regr_slope(y, step) AS b, regr_intercept(y, step) AS a
        FROM filled WHERE date <= l - 30 GROUP BY ALL HAVING count(*) >= 2)
SELECT f.store_nbr, f.family, f.date, f.y AS actual, greatest(a + b * step, 0) AS forecast
FROM filled f JOIN fit USING (store_nbr, family) WHERE f.date > f.l - 30
"""


def store_future_frame(spark: SparkSession, root: str, horizon: int = 16) -> DataFrame:
    """Every series extended ``horizon`` days past its last day, with t counted from 1 at its first day."""
    d = load_sales(spark, root)
    span = d.groupBy(*SERIES).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    fut = span.select(*SERIES, "first_date", "last_date", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    fut = fut.withColumn("date", F.date_add("last_date", F.col("h")))
    return fut.select(*SERIES, F.col("h").cast("int"), "date", (F.datediff("date", "first_date") + 1).cast("int").alias("t"))


FUTURE_FRAME_SQL = """
WITH span AS (SELECT store_nbr, family, min(date) AS f, max(date) AS l FROM store_sales GROUP BY ALL)
SELECT store_nbr, family, h::INT AS h, (l + h::INT) AS date, (date_diff('day', f, l + h::INT) + 1)::INT AS t
FROM span, range(1, 17) r(h)
"""


# ---------------------------------------------------------------- family series

def family_first_seen_codes(spark: SparkSession, root: str) -> DataFrame:
    """Families numbered 0, 1, 2... in order of first appearance (earliest date, then smallest id that day).

    One aggregate gives each family's first (date, id) pair; only that small
    dictionary (one row per distinct family) is ranked.
    """
    d = load_sales(spark, root)
    first = d.groupBy("family").agg(F.min(F.struct("date", "id")).alias("first"))
    w = Window.orderBy(F.col("first.date"), F.col("first.id"))
    return first.select("family", (F.row_number().over(w) - 1).cast("int").alias("code"),
                        F.col("first.date").alias("first_date"))


FIRST_SEEN_CODES_SQL = """
WITH f AS (SELECT family, min(date) AS first_date FROM store_sales GROUP BY family),
g AS (SELECT f.family, f.first_date, min(s.id) AS first_id FROM f JOIN store_sales s
      ON s.family = f.family AND s.date = f.first_date GROUP BY ALL)
SELECT family, (row_number() OVER (ORDER BY first_date, first_id) - 1)::INT AS code, first_date FROM g
"""


def family_forecast_errors(spark: SparkSession, root: str, start: str = "2017-07-17", end: str = "2017-08-15") -> DataFrame:
    """MAE, RMSE and RMSLE of a previous-day forecast per family and overall (family null).

    The previous-day value comes from a ``lag`` over the series window checked
    to be exactly one calendar day back, so no self-join reshuffles the panel.
    """
    from fieldwork.functions.metrics import clip_lower
    daily = daily_series(load_sales(spark, root)).where(F.col("n_sales") > 0)
    w = Window.partitionBy(*SERIES).orderBy("date")
    paired = daily.withColumn(
        "p", F.when(F.lag("date").over(w) == F.date_sub("date", 1), F.lag("sales").over(w)))
    scored = paired.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
                          & F.col("p").isNotNull())
    err = F.col("sales") - F.col("p")
    log_err = F.log1p(clip_lower("sales")) - F.log1p(clip_lower("p"))
    return scored.rollup("family").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(log_err * log_err)).alias("rmsle"),
    )


FORECAST_ERRORS_SQL = """
WITH d AS (SELECT DISTINCT * FROM store_sales),
daily AS (SELECT store_nbr, family, date, sum(sales::DOUBLE) AS y FROM d WHERE sales IS NOT NULL GROUP BY ALL),
pairs AS (SELECT a.family, a.y, b.y AS p FROM daily a JOIN daily b
          ON a.store_nbr = b.store_nbr AND a.family = b.family AND b.date = a.date - 1
          WHERE a.date BETWEEN DATE '2017-07-17' AND DATE '2017-08-15')
SELECT family, count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) ^ 2)) AS rmse,
       sqrt(avg((ln(1 + greatest(y, 0)) - ln(1 + greatest(p, 0))) ^ 2)) AS rmsle
FROM pairs GROUP BY ROLLUP (family)
"""


def family_persistence_paths(spark: SparkSession, root: str, every: int = 7, steps: int = 16,
                             since: str = "2017-01-01") -> DataFrame:
    """Every ``every``-th day of each family series becomes a dated ``steps``-day persistence path."""
    fam = family_average(load_sales(spark, root), since=since)
    w = Window.partitionBy("family").orderBy("date")
    origins = fam.withColumn("step0", F.row_number().over(w) - 1).where(F.col("step0") % every == 0)
    paths = origins.select("family", F.col("date").alias("origin_date"), F.col("sales").alias("forecast"),
                           F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    return paths.select("family", "origin_date", F.col("step").cast("int"),
                        F.date_add("origin_date", F.col("step") - 1).alias("date"), "forecast")


PERSISTENCE_PATHS_SQL = """
WITH fam AS (SELECT family, date, avg(sales::DOUBLE) AS v FROM (SELECT DISTINCT * FROM store_sales)
             WHERE date >= DATE '2017-01-01' GROUP BY ALL HAVING count(sales) > 0),
o AS (SELECT *, row_number() OVER (PARTITION BY family ORDER BY date) - 1 AS step0 FROM fam)
SELECT family, date AS origin_date, s::INT AS step, date + (s::INT - 1) AS date, v AS forecast
FROM o CROSS JOIN range(1, 17) r(s) WHERE step0 % 7 = 0
"""


def family_sales_wide(spark: SparkSession, root: str) -> DataFrame:
    """Daily family sums pivoted to one column per family and unpivoted back, dropping empty cells.

    Columns are named by position, not by family text, so families that differ
    only by case stay distinct.  The pivot needs the family dictionary on the
    driver; its size is the number of families, a bounded category.
    """
    d = distinct_ids(load_sales(spark, root))
    long = (d.groupBy("family", "date").agg(F.sum(F.col("sales").cast("double")).alias("sales"))
            .where(F.col("sales").isNotNull()))
    families = [r["family"] for r in long.select("family").distinct().orderBy("family").collect()]
    wide = long.groupBy("date").agg(*[F.max(F.when(F.col("family") == f, F.col("sales"))).alias(f"c{i}")
                                      for i, f in enumerate(families)])
    names = F.create_map(*[x for i, f in enumerate(families) for x in (F.lit(f"c{i}"), F.lit(f))])
    back = wide.unpivot("date", [f"c{i}" for i in range(len(families))], "slot", "sales")
    return back.where(F.col("sales").isNotNull()).select(names[F.col("slot")].alias("family"), "date", "sales")


FAMILY_LONG_SQL = """
SELECT family, date, sum(sales::DOUBLE) AS sales FROM (SELECT DISTINCT * FROM store_sales)
GROUP BY ALL HAVING count(sales) > 0
"""


def family_weekly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily (store, family) sales per family by day of week and by day of year, in one aggregation."""
    daily = daily_series(load_sales(spark, root)).where(F.col("n_sales") > 0)
    tagged = daily.select("family", "sales", F.explode(F.array(
        F.struct(F.lit("week").alias("period"), dow_monday0("date").alias("position")),
        F.struct(F.lit("year").alias("period"), F.dayofyear("date").alias("position")))).alias("p"))
    return tagged.groupBy("family", F.col("p.period").alias("period"), F.col("p.position").cast("int").alias("position")) \
        .agg(F.avg("sales").alias("mean_sales"), F.count(F.lit(1)).alias("n_days"))


WEEKLY_PROFILE_SQL = """
WITH daily AS (SELECT store_nbr, family, date, sum(sales::DOUBLE) AS s FROM (SELECT DISTINCT * FROM store_sales)
               WHERE sales IS NOT NULL GROUP BY ALL)
SELECT family, 'week' AS period, (isodow(date) - 1)::INT AS position, avg(s) AS mean_sales, count(*) AS n_days FROM daily GROUP BY ALL
UNION ALL
SELECT family, 'year', dayofyear(date)::INT, avg(s), count(*) FROM daily GROUP BY ALL
"""


def holiday_calendar_join(spark: SparkSession, root: str) -> DataFrame:
    """Average sales per date with the national and regional holidays of that date (one calendar row per date)."""
    d = distinct_ids(load_sales(spark, root))
    avg = d.groupBy("date").agg(F.avg(F.col("sales").cast("double")).alias("average_sales"))
    hol = read_table(spark, root, "holidays")
    cal = (hol.where(F.col("locale").isin("National", "Regional") & ~F.col("transferred"))
           .groupBy("date").agg(F.array_sort(F.collect_set("description")).alias("names")))
    out = avg.join(cal, "date", "left")
    return out.select("date", "average_sales", F.col("names").isNotNull().alias("is_holiday"),
                      F.coalesce("names", F.array().cast("array<string>")).alias("holiday_names"))


HOLIDAY_JOIN_SQL = """
WITH a AS (SELECT date, avg(sales::DOUBLE) AS average_sales FROM (SELECT DISTINCT * FROM store_sales) GROUP BY date),
h AS (SELECT date, list_sort(list(DISTINCT description)) AS names FROM holidays
      WHERE locale IN ('National', 'Regional') AND NOT transferred GROUP BY date)
SELECT a.date, a.average_sales, h.date IS NOT NULL AS is_holiday, coalesce(h.names, []::VARCHAR[]) AS holiday_names
FROM a LEFT JOIN h USING (date)
"""


def multistep_step_errors(spark: SparkSession, root: str, start: str = "2017-07-01", end: str = "2017-07-31",
                          steps: int = 16) -> DataFrame:
    """RMSE by step of persistence paths from every origin in [start, end]; step 0 holds the mean step RMSE."""
    fam = family_average(load_sales(spark, root))
    origins = fam.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    paths = origins.select("family", F.col("sales").alias("forecast"),
                           F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"),
                           F.col("date").alias("origin"))
    paths = paths.withColumn("date", F.date_add("origin", F.col("step") - 1))
    pairs = paths.join(fam.select("family", "date", F.col("sales").alias("actual")), ["family", "date"])
    by_step = pairs.groupBy(F.col("step").cast("int").alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("actual") - F.col("forecast"), 2))).alias("rmse"))
    overall = by_step.agg(F.lit(0).alias("step"), F.sum("n").cast("long").alias("n"), F.avg("rmse").alias("rmse"))
    return by_step.unionByName(overall)


STEP_ERRORS_SQL = """
WITH fam AS (SELECT family, date, avg(sales::DOUBLE) AS v FROM (SELECT DISTINCT * FROM store_sales)
             GROUP BY ALL HAVING count(sales) > 0),
p AS (SELECT o.family, s::INT AS step, o.v AS f, a.v AS y FROM fam o CROSS JOIN range(1, 17) r(s)
      JOIN fam a ON a.family = o.family AND a.date = o.date + (s::INT - 1)
      WHERE o.date BETWEEN DATE '2017-07-01' AND DATE '2017-07-31'),
st AS (SELECT step, count(*) AS n, sqrt(avg((y - f) ^ 2)) AS rmse FROM p GROUP BY step)
SELECT step, n, rmse FROM st UNION ALL SELECT 0, sum(n)::BIGINT, avg(rmse) FROM st
"""


# ---------------------------------------------------------------- window features

def store_sales_lag_lead_features(spark: SparkSession, root: str, horizon: int = 16) -> DataFrame:
    """Time step, sales lags 1-3, promotion leads 0-1 and a ``horizon``-step target array per row.

    Shifts count rows of the series (date, then id), not calendar days.
    """
    d = series_distinct_ids(load_sales(spark, root).where(F.col("sales").isNotNull()))
    w = Window.partitionBy(*SERIES).orderBy("date", "id")
    targets = F.array(F.col("sales"), *[F.lead("sales", i).over(w) for i in range(1, horizon)])
    return d.select(
        "id", *SERIES, "date",
        (F.row_number().over(w) - 1).cast("int").alias("time_step"),
        *[F.lag("sales", k).over(w).alias(f"lag_{k}") for k in (1, 2, 3)],
        F.col("onpromotion").alias("promo_lead_0"),
        F.lead("onpromotion", 1).over(w).alias("promo_lead_1"),
        F.when(F.lead("sales", horizon - 1).over(w).isNotNull(), targets).alias("targets"),
    )


LAG_LEAD_SQL = """
SELECT id, store_nbr, family, date, (row_number() OVER w - 1)::INT AS time_step,
       lag(sales, 1) OVER w AS lag_1, lag(sales, 2) OVER w AS lag_2, lag(sales, 3) OVER w AS lag_3,
       onpromotion AS promo_lead_0, lead(onpromotion, 1) OVER w AS promo_lead_1,
       CASE WHEN lead(sales, 15) OVER w IS NOT NULL THEN [sales, """ + ", ".join(
    f"lead(sales, {i}) OVER w" for i in range(1, 16)) + """] END AS targets
FROM (SELECT DISTINCT * FROM store_sales WHERE sales IS NOT NULL)
WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date, id)
"""


def store_sales_rolling_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Centred and trailing rolling statistics per series; trailing windows never include the current row.

    Every statistic is null unless its whole frame exists with non-null values.
    """
    d = series_distinct_ids(load_sales(spark, root))
    w = Window.partitionBy(*SERIES).orderBy("date", "id")
    y = F.col("sales").cast("double")
    centred = w.rowsBetween(-3, 3)
    back7 = w.rowsBetween(-7, -1)
    back14 = w.rowsBetween(-14, -1)
    def full(frame, n, c=y):
        return F.count(c).over(frame) == n

    return d.select(
        "id",
        F.when(full(centred, 7), F.avg(y).over(centred)).alias("centered_mean_7"),
        F.when(full(back7, 7), F.avg(y).over(back7)).alias("mean_7"),
        F.when(full(back7, 7), F.stddev_samp(y).over(back7)).alias("std_7"),
        F.when(full(back14, 14), F.percentile(y, 0.5).over(back14)).alias("median_14"),
        F.when(full(centred, 7, F.col("onpromotion")), F.sum("onpromotion").over(centred)).alias("promo_7"),
    )


ROLLING_SQL = """
SELECT id,
  CASE WHEN count(s) OVER c = 7 THEN avg(s) OVER c END AS centered_mean_7,
  CASE WHEN count(s) OVER b7 = 7 THEN avg(s) OVER b7 END AS mean_7,
  CASE WHEN count(s) OVER b7 = 7 THEN stddev_samp(s) OVER b7 END AS std_7,
  CASE WHEN count(s) OVER b14 = 14 THEN quantile_cont(s, 0.5) OVER b14 END AS median_14,
  CASE WHEN count(onpromotion) OVER c = 7 THEN sum(onpromotion) OVER c END::BIGINT AS promo_7
FROM (SELECT DISTINCT *, sales::DOUBLE AS s FROM store_sales)
WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date, id),
       c AS (w ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING),
       b7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       b14 AS (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
"""


def store_request_calendar_features(spark: SparkSession, root: str, origin: str = "2016-12-31") -> DataFrame:
    """Deterministic calendar features of each distinct forecast request date."""
    from fieldwork.functions.calendar import fourier_pair, month_fraction, year_fraction
    dates = read_table(spark, root, "store_requests").select("date").distinct()
    t = F.datediff("date", F.lit(origin).cast("date"))
    dow = dow_monday0("date")
    cols = {"t": t.cast("int"), "t2": (t.cast("long") * t.cast("long")), "dow": dow.cast("int")}
    for k in range(1, 7):
        cols[f"dow_{k}"] = (dow == k).cast("int")
    for k in (1, 2):
        s, c = fourier_pair(month_fraction("date"), k)
        cols[f"m_sin_{k}"], cols[f"m_cos_{k}"] = s, c
    s, c = fourier_pair(year_fraction("date"), 1)
    cols["y_sin_1"], cols["y_cos_1"] = s, c
    cols["new_year"] = ((F.month("date") == 1) & (F.dayofmonth("date") == 1)).cast("int")
    cols["week"] = F.weekofyear("date").cast("int")
    return dates.select("date", *[v.alias(k) for k, v in cols.items()])


REQUEST_CALENDAR_SQL = """
WITH d AS (SELECT DISTINCT date FROM store_requests),
f AS (SELECT date, date_diff('day', DATE '2016-12-31', date) AS t, isodow(date) - 1 AS dow,
             (dayofmonth(date) - 1)::DOUBLE / dayofmonth(last_day(date)) AS r,
             (dayofyear(date) - 1)::DOUBLE / dayofyear(make_date(year(date), 12, 31)) AS q FROM d)
SELECT date, t::INT AS t, (t::BIGINT * t::BIGINT) AS t2, dow::INT AS dow,
  (dow = 1)::INT AS dow_1, (dow = 2)::INT AS dow_2, (dow = 3)::INT AS dow_3,
  (dow = 4)::INT AS dow_4, (dow = 5)::INT AS dow_5, (dow = 6)::INT AS dow_6,
  sin(2 * pi() * r) AS m_sin_1, cos(2 * pi() * r) AS m_cos_1, sin(4 * pi() * r) AS m_sin_2, cos(4 * pi() * r) AS m_cos_2,
  sin(2 * pi() * q) AS y_sin_1, cos(2 * pi() * q) AS y_cos_1,
  (month(date) = 1 AND dayofmonth(date) = 1)::INT AS new_year, weekofyear(date)::INT AS week
FROM f
"""

# Fixed 1-D kernels, applied without flipping: first difference, five-point mean,
# and the 15-point symmetric Spencer smoother (weights / 320).
KERNELS = {
    "diff": [-1.0, 1.0],
    "mean5": [0.2, 0.2, 0.2, 0.2, 0.2],
    "spencer": [w / 320.0 for w in [-3, -6, -5, 3, 21, 46, 67, 74, 67, 46, 21, 3, -5, -6, -3]],
}


def weekly_average(df: DataFrame) -> DataFrame:
    """Per Monday-start week with at least one row: mean of non-null sales over distinct ids."""
    d = distinct_ids(df)
    return d.groupBy(F.date_trunc("week", "date").cast("date").alias("week_start")) \
        .agg(F.avg(F.col("sales").cast("double")).alias("y"))


def average_sales_kernel_filter(spark: SparkSession, root: str, kernels: dict[str, list[float]] | None = None) -> DataFrame:
    """Slide each kernel over the weekly average series; only complete windows are returned.

    The weekly series is one row per calendar week, so its single ordered
    window is bounded by the calendar, not by the data volume.
    """
    kernels = kernels or KERNELS
    weekly = weekly_average(load_sales(spark, root))
    w = Window.orderBy("week_start")
    parts = []
    for name, ws in kernels.items():
        leads = [F.lead("y", j).over(w) if j else F.col("y") for j in range(len(ws))]
        complete = F.lit(True)
        value = F.lit(0.0)
        for wj, lj in zip(ws, leads):
            complete = complete & lj.isNotNull()
            value = value + F.lit(wj) * lj
        parts.append(weekly.select(F.lit(name).alias("kernel"), "week_start", F.when(complete, value).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull())


def _kernel_sql() -> str:
    blocks = []
    for name, ws in KERNELS.items():
        leads = [("y" if j == 0 else f"lead(y, {j}) OVER w") for j in range(len(ws))]
        cond = " AND ".join(f"{x} IS NOT NULL" for x in leads)
        val = " + ".join(f"{wj!r} * {x}" for wj, x in zip(ws, leads))
        blocks.append(f"SELECT '{name}' AS kernel, week_start, CASE WHEN {cond} THEN {val} END AS value FROM wk WINDOW w AS (ORDER BY week_start)")
    return ("WITH wk AS (SELECT date_trunc('week', date)::DATE AS week_start, avg(sales::DOUBLE) AS y "
            "FROM (SELECT DISTINCT * FROM store_sales) GROUP BY 1) SELECT * FROM (" + " UNION ALL ".join(blocks)
            + ") WHERE value IS NOT NULL")


KERNEL_FILTER_SQL = _kernel_sql()


def sales_promotion_lag_correlation(spark: SparkSession, root: str, since: str = "2017-01-01") -> DataFrame:
    """Per family: Pearson correlation of daily sales with its own lags 1-3 and with promotion shifts -3..3.

    All shifted columns are built over one window, then a single aggregation
    over (family, series, k) computes every correlation.
    """
    d = distinct_ids(load_sales(spark, root)).where(F.col("date") >= F.lit(since).cast("date"))
    fam = d.groupBy("family", "date").agg(F.sum(F.col("sales").cast("double")).alias("y"),
                                          F.sum("onpromotion").cast("double").alias("promo"))
    w = Window.partitionBy("family").orderBy("date")
    specs = [("sales", k, F.lag("y", k).over(w)) for k in (1, 2, 3)]
    specs += [("promo", k, F.lag("promo", k).over(w) if k > 0 else (F.lead("promo", -k).over(w) if k < 0 else F.col("promo")))
              for k in range(-3, 4)]
    wide = fam.select("family", "y", *[x.alias(f"x{i}") for i, (_, _, x) in enumerate(specs)])
    shifted = wide.select("family", "y", F.explode(F.array(*[
        F.struct(F.lit(s).alias("series"), F.lit(k).alias("k"), F.col(f"x{i}").alias("x"))
        for i, (s, k, _) in enumerate(specs)])).alias("s"))
    pairs = shifted.select("family", "y", "s.series", "s.k", "s.x").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = pairs.groupBy("family", "series", F.col("k").cast("int").alias("k")).agg(
        F.corr("x", "y").alias("r"), F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select("family", "series", "k", F.when(ok, F.col("r")).alias("correlation"), "n")


def _lag_corr_sql() -> str:
    shifts = [("sales", k, f"lag(y, {k}) OVER w") for k in (1, 2, 3)]
    shifts += [("promo", k, (f"lag(promo, {k}) OVER w" if k > 0 else (f"lead(promo, {-k}) OVER w" if k < 0 else "promo")))
               for k in range(-3, 4)]
    cols = ", ".join(f"{x} AS x_{s}_{k + 3}" for s, k, x in shifts)
    unions = " UNION ALL ".join(
        f"SELECT family, '{s}' AS series, {k} AS k, y, x_{s}_{k + 3} AS x FROM sh" for s, k, _ in shifts)
    return f"""
WITH fam AS (SELECT family, date, sum(sales::DOUBLE) AS y, sum(onpromotion)::DOUBLE AS promo
             FROM (SELECT DISTINCT * FROM store_sales) WHERE date >= DATE '2017-01-01' GROUP BY ALL),
sh AS (SELECT family, y, {cols} FROM fam WINDOW w AS (PARTITION BY family ORDER BY date)),
p AS ({unions})
SELECT family, series, k::INT AS k,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation, count(*) AS n
FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
"""


LAG_CORRELATION_SQL = _lag_corr_sql()
