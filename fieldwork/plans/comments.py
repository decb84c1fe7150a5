"""Reader comments: toxicity labels, word counts, frequent words and a word-count logistic classifier."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.text import WORD_PATTERN, tokens
from fieldwork.operators.split import stratified_split
from fieldwork.session import work_dir
from fieldwork.sources import sink
from fieldwork.sources.tables import read_table

log = logging.getLogger(__name__)

TOXIC_ABOVE = 0.7
#: The vocabulary has no limit of its own: this is the most that an array of weights can hold.
ALL_WORDS = 2**31 - 1
#: Comments whose words one task keeps and reads again for each step of the optimiser.
COMMENTS_A_TASK = 20_000


def load_comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comments").dropDuplicates(["comment_id"])


def comment_toxic_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per article: rated comments, toxic ones (share strictly above 0.7) and the toxic share."""
    df = load_comments(spark, root).where(F.col("target").isNotNull())
    toxic = (F.col("target") > TOXIC_ABOVE).cast("int")
    return df.groupBy("article_id").agg(F.count(F.lit(1)).alias("n_rated"), F.sum(toxic).cast("long").alias("n_toxic")) \
        .withColumn("toxic_share", F.col("n_toxic") / F.col("n_rated"))


TOXIC_LABELS_SQL = """
SELECT article_id, count(*) AS n_rated, sum((target > 0.7)::INT)::BIGINT AS n_toxic, sum((target > 0.7)::INT) / count(*)::DOUBLE AS toxic_share
FROM (SELECT DISTINCT ON (comment_id) * FROM comments) WHERE target IS NOT NULL GROUP BY article_id
"""


def comment_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """(comment_id, word, n) for every word of every comment: lower case, runs of 2+ letters, digits or underscores."""
    df = load_comments(spark, root)
    words = df.select("comment_id", F.explode(tokens("comment_text")).alias("word"))
    return words.groupBy("comment_id", "word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (comment_id) comment_id, comment_text FROM comments),
w AS (SELECT comment_id, unnest(regexp_extract_all(lower(comment_text), '[\\p{L}\\p{N}_]{2,}')) AS word FROM d WHERE comment_text IS NOT NULL)
SELECT comment_id, word, count(*) AS n FROM w GROUP BY ALL
"""


def comment_frequent_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words over all comments with their counts.

    Counting is an ordinary distributed aggregation (map-side partial counts
    absorb hot words) and the top k is a distributed partial sort, so the
    counts are exact, well inside the allowed error.
    """
    words = load_comments(spark, root).select(F.explode(tokens("comment_text")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), "word").limit(k)
    w = Window.orderBy(F.col("n").desc(), "word")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


FREQUENT_WORDS_SQL = """
WITH w AS (SELECT unnest(regexp_extract_all(lower(comment_text), '[\\p{L}\\p{N}_]{2,}')) AS word
           FROM (SELECT DISTINCT ON (comment_id) * FROM comments) WHERE comment_text IS NOT NULL),
c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n FROM c ORDER BY n DESC, word LIMIT 100
"""


def fit_toxic_model(spark: SparkSession, root: str, holdout: float = 0.3, c: float = 1.0, seed: int = 0):
    """Stratified split, vocabulary from training tokens, and an L2 logistic model with C = 1.

    MLlib minimises mean log loss + reg / 2 |w|^2; C-parameterised L2
    (0.5 |w|^2 + C * total log loss) is the same objective with reg = 1 / (C n).
    """
    df = load_comments(spark, root).where(F.col("target").isNotNull() & F.col("comment_text").isNotNull())
    df = df.withColumn("label", (F.col("target") > TOXIC_ABOVE).cast("int"))
    split = stratified_split(df.select("comment_id", "label", "comment_text"), "comment_id", "label", seed, holdout)
    tasks = 1 + read_table(spark, root, "comments").count() // COMMENTS_A_TASK
    split = split.repartition(tasks, "comment_id").withColumn("words", tokens("comment_text")).persist()
    train = split.where(F.col("part") == "train")
    cv = CountVectorizer(inputCol="words", outputCol="features", vocabSize=ALL_WORDS, minDF=1.0).fit(train)
    data = cv.transform(split).withColumn("label_d", F.col("label").cast("double"))
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label_d", regParam=1.0 / (c * n), elasticNetParam=0.0,
                            standardization=False, maxIter=2000, tol=1e-9)
    model = lr.fit(data.where(F.col("part") == "train"))
    return data, cv, model


def toxic_comment_classifier(spark: SparkSession, root: str, weights_path: str | None = None) -> DataFrame:
    """Held-out comments scored by the word-count logistic model; accuracy is logged, word weights written."""
    data, cv, model = fit_toxic_model(spark, root)
    scored = model.transform(data.where(F.col("part") == "valid")).select(
        "comment_id", "label", vector_to_array("probability")[1].alias("probability"))
    scored = scored.withColumn("predicted", (F.col("probability") > 0.5).cast("int")).persist()
    acc, base = scored.agg(F.avg((F.col("label") == F.col("predicted")).cast("double")),
                           F.avg((F.col("label") == 0).cast("double"))).collect()[0]
    log.info("toxic classifier held-out accuracy %.4f (always 0: %.4f)", acc, base)
    term_weights(spark, cv, model).write.mode("errorifexists").parquet(sink.output_dir(spark, weights_path, "toxic_word_weights"))
    return scored


def term_weights(spark: SparkSession, cv, model) -> DataFrame:
    """(word, weight) for the whole vocabulary, built on the executors from the model's arrays."""
    vocab = cv.vocabulary
    coef = model.coefficients.toArray().tolist()
    rows = spark.createDataFrame(list(zip(vocab, coef)), "word string, weight double")
    return rows


def toxic_term_weights(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten vocabulary words with the largest weights in the toxic-comment model."""
    _, cv, model = fit_toxic_model(spark, root)
    w = term_weights(spark, cv, model)
    top = w.orderBy(F.col("weight").desc(), "word").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("weight").desc(), "word")).cast("int").alias("rank"),
                      "word", "weight")


def toxic_comment_word_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each comment's own words with their counts and weights in the toxic-comment model; null for words the model never saw.

    The counts times the weights add up to the comment's log-odds, less one constant.
    """
    _, cv, model = fit_toxic_model(spark, root)
    return comment_word_counts(spark, root).join(term_weights(spark, cv, model), "word", "left").select("comment_id", "word", "n", "weight")
