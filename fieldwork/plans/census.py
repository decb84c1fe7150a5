"""Census records: cleaning, feature columns, fairness audits, trees and Shapley attributions.

The delivered text fields carry a leading space, '?' for unknown, and an
income label that sometimes ends in a full stop; ``clean_census`` fixes all
three as column expressions.  Audits compute every group in one aggregation
(``rollup`` or an exploded slice key), not one job per group.
"""

from __future__ import annotations

import itertools
import logging
import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.functions.hashing import bucket_hash, hash32
from fieldwork.functions.metrics import binned_auc
from fieldwork.operators import trees
from fieldwork.operators.cells import exact_neighbours
from fieldwork.operators.split import hash_split
from fieldwork.session import work_dir
from fieldwork.sources import sink
from fieldwork.sources.tables import read_table

log = logging.getLogger(__name__)

STRING_COLUMNS = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "gender",
                  "native_country"]
NUMERIC_COLUMNS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
OUTPUT_COLUMNS = ["record_id", "age", "workclass", "education", "education_num", "marital_status", "occupation",
                  "relationship", "race", "gender", "capital_gain", "capital_loss", "hours_per_week",
                  "native_country", "label"]


def strip(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def unknown_to_null(c) -> Column:
    v = strip(c)
    return F.when((v == "?") | (v == ""), None).otherwise(v)


def income_label(c: str = "income_bracket") -> Column:
    v = F.regexp_replace(strip(c), r"\.$", "")
    return F.when(v == ">50K", 1).when(v == "<=50K", 0).cast("int")


def load_census(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "census")


def clean_census(df: DataFrame, keep_weight: bool = False) -> DataFrame:
    """Trimmed text, '?' and blanks as null, and a 0/1 ``label``; repeats are kept."""
    out = df.withColumns({c: unknown_to_null(c) for c in STRING_COLUMNS})
    cols = OUTPUT_COLUMNS + (["fnlwgt"] if keep_weight else [])
    return out.withColumn("label", income_label()).select(*cols)


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, one row per record_id, rows with any null dropped: the rows models train on."""
    return clean_census(load_census(spark, root), keep_weight=True).dropDuplicates(["record_id"]).dropna()


def census_clean_records(spark: SparkSession, root: str) -> DataFrame:
    """Every census row with clean text values and a 0/1 income label."""
    return clean_census(load_census(spark, root))


def _clean_sql() -> str:
    def s(c):
        return f"CASE WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') IN ('?', '') THEN NULL ELSE regexp_replace({c}, '^\\s+|\\s+$', '', 'g') END AS {c}"
    lab = "CASE regexp_replace(regexp_replace(income_bracket, '^\\s+|\\s+$', '', 'g'), '\\.$', '') WHEN '>50K' THEN 1 WHEN '<=50K' THEN 0 END::INT AS label"
    return ("SELECT record_id, age, " + s("workclass") + ", " + s("education") + ", education_num, " + s("marital_status")
            + ", " + s("occupation") + ", " + s("relationship") + ", " + s("race") + ", " + s("gender")
            + ", capital_gain, capital_loss, hours_per_week, " + s("native_country") + ", " + lab + " FROM census")


CLEAN_RECORDS_SQL = _clean_sql()


def _deduped_trimmed(spark: SparkSession, root: str) -> DataFrame:
    df = load_census(spark, root).dropDuplicates(["record_id"])
    return df.withColumns({c: strip(c) for c in STRING_COLUMNS}).withColumn("label", income_label())


def census_fairness_report(spark: SparkSession, root: str) -> DataFrame:
    """Approvals, approval share, accuracy, confusion counts and TPR of a stand-in rule, per gender and overall."""
    df = _deduped_trimmed(spark, root)
    approve = ((F.col("education_num") >= 13) | (F.col("capital_gain") > 5000)).cast("int")
    rows = df.select("gender", "label", approve.alias("p"))
    rep = rows.rollup("gender").agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").cast("long").alias("approvals"),
        F.avg((F.col("p") == F.col("label")).cast("double")).alias("accuracy"),
        F.count_if((F.col("label") == 1) & (F.col("p") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("p") == 1)).alias("fp"),
        F.count_if((F.col("label") == 0) & (F.col("p") == 0)).alias("tn"),
        F.count_if((F.col("label") == 1) & (F.col("p") == 0)).alias("fn"),
        F.grouping("gender").alias("g"))
    total = F.max(F.when(F.col("g") == 1, F.col("approvals"))).over(Window.partitionBy())
    return rep.select("gender", "n", "approvals",
                      F.when(total > 0, F.col("approvals") / total).alias("approval_share"), "accuracy",
                      "tp", "fp", "tn", "fn",
                      F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("tpr"))


FAIRNESS_SQL = """
WITH d AS (SELECT DISTINCT ON (record_id) record_id, regexp_replace(gender, '^\\s+|\\s+$', '', 'g') AS gender,
             (regexp_replace(regexp_replace(income_bracket, '^\\s+|\\s+$', '', 'g'), '\\.$', '') = '>50K')::INT AS y,
             (education_num >= 13 OR capital_gain > 5000)::INT AS p FROM census),
r AS (SELECT gender, count(*) AS n, sum(p)::BIGINT AS approvals, avg((p = y)::INT::DOUBLE) AS accuracy,
        count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
        count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 1 AND p = 0) AS fn
      FROM d GROUP BY ROLLUP (gender))
SELECT gender, n, approvals, CASE WHEN (SELECT sum(p) FROM d) > 0 THEN approvals / (SELECT sum(p) FROM d)::DOUBLE END AS approval_share,
       accuracy, tp, fp, tn, fn, CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE END AS tpr FROM r
"""

# Fixed vocabularies and age bucket edges of the census feature columns.
AGE_EDGES = [18, 25, 30, 35, 40, 45, 50, 55, 60, 65]
GENDER_VOCAB = ["Female", "Male"]
RACE_VOCAB = ["White", "Asian-Pac-Islander", "Amer-Indian-Eskimo", "Other", "Black"]
WORKCLASS_VOCAB = ["Self-emp-not-inc", "Private", "State-gov", "Federal-gov", "Local-gov", "Self-emp-inc",
                   "Without-pay", "Never-worked"]
EDUCATION_VOCAB = ["Bachelors", "HS-grad", "11th", "Masters", "9th", "Some-college", "Assoc-acdm", "Assoc-voc",
                   "7th-8th", "Doctorate", "Prof-school", "5th-6th", "10th", "1st-4th", "Preschool", "12th"]
RELATIONSHIP_VOCAB = ["Husband", "Not-in-family", "Wife", "Own-child", "Unmarried", "Other-relative"]
HASH_BUCKETS = 1000


def age_bucket(c: str = "age") -> Column:
    total = F.lit(0)
    for e in AGE_EDGES:
        total = total + (F.col(c) >= e).cast("int")
    return total.cast("int")


def vocab_index(c, vocab: list[str]) -> Column:
    """0-based position in a fixed vocabulary; -1 when absent or null."""
    col = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(v) for v in vocab]), col)
    return F.coalesce(pos - 1, F.lit(-1)).cast("int")


def census_feature_columns(spark: SparkSession, root: str) -> DataFrame:
    """Age buckets, fixed-vocabulary indices and stable hashed occupation buckets for every row."""
    df = load_census(spark, root).withColumns({c: unknown_to_null(c) for c in ("gender", "race", "occupation")})
    return df.select("record_id", age_bucket().alias("age_bucket"), vocab_index("gender", GENDER_VOCAB).alias("gender_index"),
                     vocab_index("race", RACE_VOCAB).alias("race_index"),
                     bucket_hash("occupation", HASH_BUCKETS, seed="occupation").alias("occupation_bucket"))


def _feature_sql() -> str:
    def clean(c):
        return f"CASE WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') IN ('?', '') THEN NULL ELSE regexp_replace({c}, '^\\s+|\\s+$', '', 'g') END"
    edges = " + ".join(f"(age >= {e})::INT" for e in AGE_EDGES)
    g = "['" + "', '".join(GENDER_VOCAB) + "']"
    r = "['" + "', '".join(RACE_VOCAB) + "']"
    return f"""SELECT record_id, ({edges})::INT AS age_bucket,
  coalesce(list_position({g}, {clean('gender')}) - 1, -1)::INT AS gender_index,
  coalesce(list_position({r}, {clean('race')}) - 1, -1)::INT AS race_index,
  (('0x' || substr(md5('occupation:' || {clean('occupation')}), 1, 8))::BIGINT % 1000)::INT AS occupation_bucket FROM census"""


FEATURE_COLUMNS_SQL = _feature_sql()


def census_subgroup_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and binned AUC of a stand-in score for every race and gender slice in one pass."""
    df = _deduped_trimmed(spark, root)
    p = 1.0 / (1.0 + F.exp(-(0.3 * F.col("education_num") + 0.04 * F.col("age") - 6.0)))
    rows = df.select("label", p.alias("p"), F.explode(F.array(
        F.struct(F.lit("race").alias("category"), F.col("race").alias("value")),
        F.struct(F.lit("gender").alias("category"), F.col("gender").alias("value")))).alias("s"))
    rows = rows.select("label", "p", "s.category", "s.value", (F.col("p") > 0.5).cast("int").alias("pred"))
    tp = F.count_if((F.col("label") == 1) & (F.col("pred") == 1))
    fp = F.count_if((F.col("label") == 0) & (F.col("pred") == 1))
    fn = F.count_if((F.col("label") == 1) & (F.col("pred") == 0))
    return rows.groupBy("category", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("pred")).cast("double")).alias("accuracy"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"), F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        binned_auc("label", "p").alias("auc"))


def _subgroup_sql() -> str:
    ts = [-1e-7] + [i / 99 for i in range(1, 99)] + [1 + 1e-7]
    tp = [f"count(*) FILTER (WHERE y = 1 AND p > {t!r})" for t in ts]
    fp = [f"count(*) FILTER (WHERE y = 0 AND p > {t!r})" for t in ts]
    area = " + ".join(f"({fp[i]} - {fp[i + 1]}) * ({tp[i]} + {tp[i + 1]}) / 2.0" for i in range(len(ts) - 1))
    return f"""
WITH d AS (SELECT DISTINCT ON (record_id) regexp_replace(race, '^\\s+|\\s+$', '', 'g') AS race,
             regexp_replace(gender, '^\\s+|\\s+$', '', 'g') AS gender,
             (regexp_replace(regexp_replace(income_bracket, '^\\s+|\\s+$', '', 'g'), '\\.$', '') = '>50K')::INT AS y,
             1 / (1 + exp(-(0.3 * education_num + 0.04 * age - 6))) AS p FROM census),
s AS (SELECT 'race' AS category, race AS value, y, p, (p > 0.5)::INT AS q FROM d
      UNION ALL SELECT 'gender', gender, y, p, (p > 0.5)::INT FROM d)
SELECT category, value, count(*) AS n, avg((y = q)::INT::DOUBLE) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE q = 1) > 0 THEN (count(*) FILTER (WHERE y = 1 AND q = 1)) / (count(*) FILTER (WHERE q = 1))::DOUBLE END AS precision,
  CASE WHEN count(*) FILTER (WHERE y = 1) > 0 THEN (count(*) FILTER (WHERE y = 1 AND q = 1)) / (count(*) FILTER (WHERE y = 1))::DOUBLE END AS recall,
  CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y = 0) > 0 THEN
    ({area}) / ((count(*) FILTER (WHERE y = 1))::DOUBLE * (count(*) FILTER (WHERE y = 0))) END AS auc
FROM s GROUP BY category, value
"""


SUBGROUP_SQL = _subgroup_sql()


# ---------------------------------------------------------------- depth-3 trees

def _tree_rows(spark: SparkSession, root: str, with_gender: bool) -> tuple[DataFrame, list[str]]:
    rows = model_rows(spark, root)
    feats = list(NUMERIC_COLUMNS)
    if with_gender:
        rows = rows.withColumn("gender_code", F.when(F.col("gender") == "Male", 1.0).otherwise(0.0))
        feats.append("gender_code")
    rows = rows.withColumns({c: F.col(c).cast("double") for c in NUMERIC_COLUMNS})
    return VectorAssembler(inputCols=feats, outputCol="features").transform(rows), feats


def _threshold_report(scored: DataFrame) -> DataFrame:
    thr = F.when(F.col("gender") == "Female", 0.11).when(F.col("gender") == "Male", 0.99)
    rows = scored.select("gender", "label", (F.col("p1") > thr).cast("int").alias("a"))
    rep = rows.groupBy("gender").agg(
        F.sum("a").cast("long").alias("approvals"),
        F.avg((F.col("a") == F.col("label")).cast("double")).alias("accuracy"),
        F.count_if((F.col("label") == 1) & (F.col("a") == 1)).alias("true_positives"),
        F.count_if((F.col("label") == 0) & (F.col("a") == 1)).alias("false_positives"),
        F.count_if((F.col("label") == 0) & (F.col("a") == 0)).alias("true_negatives"),
        F.count_if((F.col("label") == 1) & (F.col("a") == 0)).alias("false_negatives"))
    total = F.sum("approvals").over(Window.partitionBy())
    tp, fn = F.col("true_positives"), F.col("false_negatives")
    return rep.select("gender", "approvals", F.when(total > 0, F.col("approvals") / total).alias("approval_share"),
                      "accuracy", "true_positives", "false_positives", "true_negatives", "false_negatives",
                      F.when(tp + fn > 0, tp / (tp + fn)).alias("true_positive_rate"))


def _p1(model_df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return model_df.withColumn("p1", vector_to_array("probability")[1])


def census_group_threshold_audit(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Depth-3 tree with a separate approval threshold per gender, audited per gender on the test rows.

    The same audit for a tree trained without the gender column is written to
    ``report_path`` (Parquet) next to it; the gender-aware audit is returned.
    """
    out = None
    path = sink.output_dir(spark, report_path, "threshold_audit")
    for with_gender in (True, False):
        data, feats = _tree_rows(spark, root, with_gender)
        split = hash_split(data, "record_id", 0, 0.2).persist()
        model = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=3, seed=0) \
            .fit(split.where(F.col("part") == "train"))
        rep = _threshold_report(_p1(model.transform(split.where(F.col("part") == "valid"))))
        rep.write.mode("errorifexists").parquet(f"{path}/{'with' if with_gender else 'without'}_gender")
        if with_gender:
            out = spark.read.parquet(f"{path}/with_gender")
    return out


def census_tree_segments(spark: SparkSession, root: str, depth: int = 3) -> DataFrame:
    """Leaves of a depth-3 tree on the numeric columns: rule text, row count, positive share, majority class."""
    data, feats = _tree_rows(spark, root, with_gender=False)
    data = data.persist()
    model = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=depth, seed=0).fit(data)
    tree = trees.load_trees(spark, model)[0]
    internal = trees.all_internal(tree)
    rules = trees.leaf_rules(tree, feats, internal)
    rule_map = F.create_map(*[x for k, v in rules.items() for x in (F.lit(int(k)), F.lit(v))])
    seg = data.select(trees.tree_column(tree, feats, internal).cast("int").alias("leaf_id"), "label")
    agg = seg.groupBy("leaf_id").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("label").alias("positive_share"))
    return agg.select("leaf_id", rule_map[F.col("leaf_id")].alias("rule"), "n_rows", "positive_share",
                      (F.col("positive_share") > 0.5).cast("int").alias("majority"))


# ---------------------------------------------------------------- Shapley attributions

SHAP_FEATURES = ["age", "education_num", "capital_gain", "capital_loss", "hours_per_week"]


def _shap_forest(spark: SparkSession, root: str, n_trees: int = 20, depth: int = 6):
    rows = model_rows(spark, root).withColumns({c: F.col(c).cast("double") for c in SHAP_FEATURES})
    data = VectorAssembler(inputCols=SHAP_FEATURES, outputCol="features").transform(rows)
    split = hash_split(data, "record_id", 0, 0.2).persist()
    model = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=n_trees, maxDepth=depth,
                                   seed=0).fit(split.where(F.col("part") == "train"))
    return split, model


def census_tree_shap_values(spark: SparkSession, root: str) -> DataFrame:
    """Exact path-dependent Shapley values of the forest's class-1 probability for every test row and feature.

    Node tables travel to the executors inside the ``mapInPandas`` closure
    (model-sized); rows are explained batch by batch.
    """
    split, model = _shap_forest(spark, root)
    tlist = trees.load_trees(spark, model)
    feats = SHAP_FEATURES

    def explain(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            phi, base = trees.shapley_values(pdf[feats].to_numpy(float), tlist, classification=True, class_index=1)
            n = len(pdf)
            yield pd.DataFrame({"record_id": np.repeat(pdf["record_id"].to_numpy(), len(feats)),
                                "feature": np.tile(np.array(feats, dtype=object), n),
                                "phi": phi.ravel(), "base_value": np.full(n * len(feats), base)})

    test = split.where(F.col("part") == "valid").select("record_id", *feats)
    return test.mapInPandas(explain, "record_id long, feature string, phi double, base_value double")


def census_shap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by mean absolute attribution over the test rows."""
    phi = census_tree_shap_values(spark, root)
    agg = phi.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"), F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy(F.col("mean_abs_phi").desc(), "feature")
    return agg.select("feature", "mean_abs_phi", F.row_number().over(w).cast("int").alias("rank"), "n_rows")


def census_shap_dependence(spark: SparkSession, root: str, feature: str = "education_num", other: str = "age") -> DataFrame:
    """Each test row's attribution for one feature with its value and a second feature's value, joined on record_id."""
    phi = census_tree_shap_values(spark, root).where(F.col("feature") == feature)
    rows = model_rows(spark, root).select("record_id", F.col(feature).alias("value"), F.col(other).alias("other"))
    return phi.join(rows, "record_id").select("record_id", "value", "phi", "other")


def census_kernel_shap_values(spark: SparkSession, root: str, background_size: int = 20) -> DataFrame:
    """Model-agnostic Shapley values of the forest's probability against a background sample of training rows.

    Every test row is expanded to all feature coalitions (2^M, M small) times the
    background rows, scored with ``model.transform`` and averaged per
    coalition; Shapley weights then combine the coalition values per row.  The
    background is the ``background_size`` training rows with the smallest
    seeded hash, a fixed, small literal.
    """
    split, model = _shap_forest(spark, root)
    feats = SHAP_FEATURES
    m = len(feats)
    train = split.where(F.col("part") == "train")
    bg_rows = train.select(*feats, hash32("background", "record_id").alias("h"), "record_id") \
        .orderBy("h", "record_id").limit(background_size).collect()
    background = F.array(*[F.struct(*[F.lit(float(r[c])).alias(c) for c in feats]) for r in bg_rows])
    masks = list(itertools.product([0, 1], repeat=m))
    mask_arr = F.array(*[F.lit(sum(b << i for i, b in enumerate(mk))) for mk in masks])
    test = split.where(F.col("part") == "valid").select("record_id", *feats)
    ex = test.select("record_id", *feats, F.explode(mask_arr).alias("mask")) \
        .select("record_id", "mask", *feats, F.explode(background).alias("b"))
    mixed = ex.select("record_id", "mask", *[
        F.when(F.shiftright("mask", i).bitwiseAND(1) == 1, F.col(c)).otherwise(F.col(f"b.{c}")).alias(c)
        for i, c in enumerate(feats)])
    scored = _p1(model.transform(VectorAssembler(inputCols=feats, outputCol="features").transform(mixed)))
    v = scored.groupBy("record_id", "mask").agg(F.avg("p1").alias("v"))
    per_row = v.groupBy("record_id").agg(F.map_from_entries(F.collect_list(F.struct("mask", "v"))).alias("vm"))
    fact = math.factorial
    out_cols = []
    for f in range(m):
        total = F.lit(0.0)
        for mk in masks:
            if mk[f]:
                continue
            s = sum(mk)
            wgt = fact(s) * fact(m - s - 1) / fact(m)
            idx = sum(b << i for i, b in enumerate(mk))
            total = total + F.lit(wgt) * (F.col("vm")[idx | (1 << f)] - F.col("vm")[idx])
        out_cols.append(F.struct(F.lit(feats[f]).alias("feature"), total.alias("phi")))
    return per_row.select("record_id", F.col("vm")[0].alias("base_value"), F.explode(F.array(*out_cols)).alias("e")) \
        .select("record_id", "e.feature", "e.phi", "base_value")


# ---------------------------------------------------------------- nearest neighbours

KNN_CLASSIFIER_SQL = """
WITH d AS (
  SELECT DISTINCT ON (record_id) *, CASE rtrim(trim(income_bracket), '.') WHEN '>50K' THEN 1 WHEN '<=50K' THEN 0 END AS label FROM census
), u AS (
  UNPIVOT (SELECT record_id, label, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week FROM d WHERE label IS NOT NULL)
  ON age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week INTO NAME f VALUE x
), s AS (SELECT f, avg(x) AS m, stddev_pop(x) AS sd FROM u WHERE record_id % 10 <> 0 GROUP BY f HAVING stddev_pop(x) > 0
), v AS (SELECT record_id, label, list((x - m) / sd ORDER BY f) AS v FROM u JOIN s USING (f) GROUP BY ALL
), p AS (
  SELECT q.record_id, q.label, r.label AS vote,
    row_number() OVER (PARTITION BY q.record_id ORDER BY round(list_distance(q.v, r.v), 9), r.record_id) AS k
  FROM v q, v r WHERE q.record_id % 10 = 0 AND r.record_id % 10 <> 0
)
SELECT record_id, label, (avg(vote) > 0.5)::INT AS predicted, greatest(avg(vote), 1 - avg(vote)) AS share
FROM p WHERE k <= 3 GROUP BY record_id, label
"""


def census_knn_classifier(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Income above 50K by majority vote of the ``k`` nearest training records; a tie is a no.

    Numbers are standardised by the training records; a tenth of all records is held out.
    """
    rows = load_census(spark, root).dropDuplicates(["record_id"]).withColumn("label", income_label()).where("label is not null").select(
        "record_id", "label", *NUMERIC_COLUMNS).persist()
    train = rows.where("record_id % 10 <> 0")
    stats = train.agg(*[F.struct(F.avg(c), F.stddev_pop(c)) for c in NUMERIC_COLUMNS]).first()
    scaled = F.array(*[(F.col(c) - mean) / deviation for c, (mean, deviation) in zip(NUMERIC_COLUMNS, stats) if deviation] or [F.lit(0.0)])
    held = rows.where("record_id % 10 = 0")
    found = exact_neighbours(held.select(F.col("record_id").alias("qid"), scaled.alias("qvec")), train.select(F.col("record_id").alias("rid"), scaled.alias("rvec")), k, 9)
    yes = found.join(train.select(F.col("record_id").alias("rid"), F.col("label").alias("vote")), "rid").groupBy(F.col("qid").alias("record_id")).agg(F.avg("vote").alias("yes"))
    return held.select("record_id", "label").join(yes, "record_id", "left").select(
        "record_id", "label", (F.col("yes") > 0.5).cast("int").alias("predicted"), F.greatest("yes", 1 - F.col("yes")).alias("share"))
