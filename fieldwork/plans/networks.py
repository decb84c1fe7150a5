"""Dense-network jobs: cancellations, song popularity, digit classes and the census income network.

Preprocessing (fills, standardisation, one-hot and hashed buckets) is fitted
on training rows and applied as column expressions; the networks are trained
with ``operators.network`` and score the held-out rows in ``mapInArrow``.
"""

from __future__ import annotations

import logging
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.calendar import month_number
from fieldwork.functions.hashing import bucket_hash
from fieldwork.functions.metrics import binned_auc
from fieldwork.operators import encode
from fieldwork.operators.network import NetworkSpec, history_frame, score_network, train_network
from fieldwork.operators.split import group_split, hash_split, stratified_split
from fieldwork.plans import census as census_plans
from fieldwork.plans.digits import N_PIXELS, load_digits, pixel_range, scale_by_max, usable
from fieldwork.plans.hotels import distinct_bookings
from fieldwork.session import work_dir
from fieldwork.sources import sink
from fieldwork.sources.tables import read_table

log = logging.getLogger(__name__)


def _numeric_block(train: DataFrame, cols: list[str], fill: float | None = 0.0):
    stats = encode.standardize_stats(train.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(fill)) for c in cols}), cols)
    return [encode.standardized(F.coalesce(F.col(c).cast("double"), F.lit(fill)), *stats[c]) for c in cols]


def _one_hot_block(train: DataFrame, cols: list[str], null_as: str = "NA"):
    filled = {c: F.coalesce(F.col(c).cast("string"), F.lit(null_as)) for c in cols}
    cats = encode.category_dictionary(train.withColumns(filled), cols)
    out = []
    for c in cols:
        out += [F.coalesce((filled[c] == F.lit(v)).cast("double"), F.lit(0.0)) for v in cats[c]]
    return out


# ---------------------------------------------------------------- hotel cancellations

HOTEL_NUMERIC = ["lead_time", "arrival_date_week_number", "arrival_date_day_of_month", "stays_in_weekend_nights",
                 "stays_in_week_nights", "adults", "children", "babies", "is_repeated_guest", "previous_cancellations",
                 "previous_bookings_not_canceled", "required_car_parking_spaces", "total_of_special_requests", "adr"]
HOTEL_CATEGORIES = ["hotel", "arrival_month", "meal", "market_segment", "distribution_channel", "reserved_room_type",
                    "deposit_type", "customer_type"]


HOTEL_NETWORK = NetworkSpec(hidden=[256, 256], dropout=0.3, output="sigmoid", loss="bce", batch_size=512,
                            epochs=200, patience=5, min_delta=0.001, seed=0)


def _hotel_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bookings in two parts, with features whose scaling and encodings are fitted on the training rows."""
    df = distinct_bookings(spark, root).withColumn("arrival_month", month_number("arrival_date_month").cast("string"))
    split = stratified_split(df, "booking_id", "is_canceled", 0, 0.25).persist()
    train = split.where(F.col("part") == "train")
    feats = F.array(*(_numeric_block(train, HOTEL_NUMERIC) + _one_hot_block(train, HOTEL_CATEGORIES)))
    return split.select("booking_id", "is_canceled", "part", feats.alias("features"), F.col("is_canceled").cast("double").alias("label"))


def hotel_cancellation_classifier(spark: SparkSession, root: str, history_path: str | None = None,
                                  epochs: int = 200) -> DataFrame:
    """Two 256-unit ReLU layers with dropout 0.3 and a sigmoid output, early-stopped on the held-out quarter.

    The per-epoch history is written next to the scores.
    """
    data = _hotel_inputs(spark, root)
    net = train_network(data, replace(HOTEL_NETWORK, epochs=epochs), key="booking_id")
    history_frame(spark, net).write.mode("errorifexists").parquet(sink.output_dir(spark, history_path, "hotel_history"))
    return score_network(data.where(F.col("part") == "valid"), net, ["booking_id", "is_canceled"])


def hotel_network_batchnorm(spark: SparkSession, root: str, epochs: int = 200) -> DataFrame:
    """Training history of the cancellation network with and without batch normalisation, on the same bookings."""
    data = _hotel_inputs(spark, root).persist()
    rows = []
    for name, normalised in (("plain", False), ("batch_norm", True)):
        measures = train_network(data, replace(HOTEL_NETWORK, epochs=epochs, batch_norm=normalised, bn_momentum=0.9), key="booking_id", measure=True).measures
        best = min(measures, key=lambda m: m[2], default=(None,))[0]
        rows += [(name, *m, m[0] == best) for m in measures]
    data.unpersist()
    return spark.createDataFrame(rows, "model string, epoch int, train_loss double, valid_loss double, train_accuracy double, valid_accuracy double, best boolean")


# ---------------------------------------------------------------- song popularity

SONG_NUMERIC = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness",
                "valence", "tempo", "key", "mode", "duration_ms"]


def _song_network(spark: SparkSession, root: str, epochs: int = 50):
    df = read_table(spark, root, "songs").where(F.col("track_artist").isNotNull()).dropDuplicates(["track_id", "playlist_id"])
    split = group_split(df, "track_artist", 0, 0.75).persist()
    train = split.where(F.col("part") == "train")
    feats = F.array(*(_numeric_block(train, SONG_NUMERIC) + _one_hot_block(train, ["playlist_genre"])))
    data = split.select("track_id", "playlist_id", "part", feats.alias("features"),
                        (F.col("track_popularity") / 100.0).alias("label"),
                        F.concat_ws("\u0001", "track_id", "playlist_id").alias("row_key"))
    spec = NetworkSpec(hidden=[128, 64], dropout=0.3, output="linear", loss="mae", batch_size=256,
                       epochs=epochs, patience=5, min_delta=0.001, seed=0)
    return data, train_network(data, spec, key="row_key")


def song_popularity_regressor(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Popularity of validation-artist songs predicted by a 128-64 ReLU network trained on the other artists."""
    data, net = _song_network(spark, root)
    history_frame(spark, net).write.mode("errorifexists").parquet(sink.output_dir(spark, history_path, "song_history"))
    scored = score_network(data.where(F.col("part") == "valid"), net, ["track_id", "playlist_id", "label"], out_col="p")
    scored = scored.select("track_id", "playlist_id", (F.col("p") * 100.0).alias("predicted"), "label").persist()
    mae = scored.agg(F.avg(F.abs(F.col("predicted") - 100.0 * F.col("label")))).collect()[0][0]
    log.info("song popularity validation MAE (0-100 scale): %.3f", mae if mae is not None else float("nan"))
    return scored.drop("label")


def regression_training_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-epoch training and validation loss of the song popularity network, with best and final epochs."""
    _, net = _song_network(spark, root)
    return history_frame(spark, net)


# ---------------------------------------------------------------- digits

#: By model: hidden layers, dropout, epochs and batch size.
DIGIT_NETWORKS = {"linear": ([], 0.0, 10, 100), "one_layer": ([784], 0.0, 20, 100), "two_layers": ([784, 784], 0.0, 10, 100), "dropout": ([784], 0.5, 30, 500)}


def digit_network_comparison(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Loss and accuracy of a linear softmax model of digits and of three deeper ones, after their last epoch, on one 90/10 split.

    Also writes what each epoch of each model reached.
    """
    split = hash_split(usable(load_digits(spark, root)), "image_id", 0, 0.1).persist()
    lo, hi = pixel_range(split.where(F.col("part") == "train"))
    data = split.select("image_id", "part", F.col("label").cast("double").alias("label"), scale_by_max("pixels", lo, hi).alias("features")).persist()
    rows = []
    for name, (hidden, dropout, epochs, batch) in DIGIT_NETWORKS.items():
        spec = NetworkSpec(hidden=hidden, dropout=dropout, output="softmax", loss="ce", n_out=10, batch_size=batch, epochs=epochs, patience=None)
        rows += [(name, *m) for m in train_network(data, spec, key="image_id", measure=True).measures]
    data.unpersist()
    schema = "model string, epoch int, train_loss double, valid_loss double, train_accuracy double, valid_accuracy double"
    history = spark.createDataFrame(rows, schema)
    history.write.mode("errorifexists").parquet(sink.output_dir(spark, history_path, "digit_networks"))
    last = {r[0]: r for r in rows}
    return spark.createDataFrame(list(last.values()), schema).drop("epoch")


def digit_classifier_report(spark: SparkSession, root: str, epochs: int = 30) -> DataFrame:
    """Softmax network on max-scaled pixels; per-class precision, recall, F1 and support on a 10% hold-out."""
    df = usable(load_digits(spark, root))
    split = hash_split(df, "image_id", 0, 0.1).persist()
    lo, hi = pixel_range(split.where(F.col("part") == "train"))
    data = split.select("image_id", "part", F.col("label").cast("double").alias("label"),
                        scale_by_max("pixels", lo, hi).alias("features"))
    spec = NetworkSpec(hidden=[128], dropout=0.2, output="softmax", loss="ce", n_out=10, batch_size=32,
                       epochs=epochs, patience=5, min_delta=0.001, seed=0)
    net = train_network(data, spec, key="image_id")
    scored = score_network(data.where(F.col("part") == "valid"), net, ["image_id", "label"], out_col="probs")
    pred = F.array_position(F.col("probs"), F.array_max("probs")) - 1
    rows = scored.select(F.col("label").cast("int").alias("label"), pred.cast("int").alias("p")).persist()
    support = rows.groupBy("label").agg(F.count(F.lit(1)).alias("support"),
                                        F.count_if(F.col("label") == F.col("p")).alias("tp"))
    predicted = rows.groupBy(F.col("p").alias("label")).agg(F.count(F.lit(1)).alias("n_pred"))
    classes = spark.range(10).select(F.col("id").cast("int").alias("label"))
    rep = classes.join(support, "label", "left").join(predicted, "label", "left").fillna(0, ["support", "tp", "n_pred"])
    prec = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    rep = rep.select("label", prec.alias("precision"), rec.alias("recall"), F.col("support").cast("long"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return rep.select("label", "precision", "recall", f1.alias("f1"), "support")


# ---------------------------------------------------------------- census income network

def _census_network(spark: SparkSession, root: str, epochs: int = 15):
    rows = census_plans.model_rows(spark, root)
    split = hash_split(rows, "record_id", 0, 0.2).persist()
    parts = [(census_plans.age_bucket() == k).cast("double") for k in range(len(census_plans.AGE_EDGES) + 1)]
    for c, vocab in (("workclass", census_plans.WORKCLASS_VOCAB), ("education", census_plans.EDUCATION_VOCAB),
                     ("relationship", census_plans.RELATIONSHIP_VOCAB)):
        parts += [(F.col(c) == F.lit(v)).cast("double") for v in vocab]
    data = split.select("record_id", "gender", "part", F.col("label").cast("double").alias("label"),
                        F.array(*parts).alias("features"),
                        bucket_hash("occupation", census_plans.HASH_BUCKETS, seed="occupation").alias("occupation_bucket"),
                        bucket_hash("native_country", census_plans.HASH_BUCKETS, seed="country").alias("country_bucket"))
    spec = NetworkSpec(hidden=[64, 32], dropout=0.1, output="sigmoid", loss="bce", batch_size=500, epochs=epochs,
                       patience=None, seed=0, learning_rate=3e-3,
                       embeddings=[("occupation_bucket", census_plans.HASH_BUCKETS, 8),
                                   ("country_bucket", census_plans.HASH_BUCKETS, 8)])
    train_part = data.withColumn("part", F.when(F.col("part") == "train", "train").otherwise("test"))
    net = train_network(train_part, spec, key="record_id")
    return data, net


def census_income_network_audit(spark: SparkSession, root: str) -> DataFrame:
    """Income network (bucketed age, vocabulary indicators, hashed embeddings; gender left out) audited per gender.

    One grouped aggregation over the test rows gives accuracy, precision,
    recall and binned AUC per gender.
    """
    data, net = _census_network(spark, root)
    scored = score_network(data.where(F.col("part") == "valid"), net, ["record_id", "gender", "label"], out_col="p")
    q = (F.col("p") > 0.5).cast("double")
    tp = F.count_if((F.col("label") == 1) & (q == 1))
    fp = F.count_if((F.col("label") == 0) & (q == 1))
    fn = F.count_if((F.col("label") == 1) & (q == 0))
    return scored.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg((F.col("label") == q).cast("double")).alias("accuracy"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"), F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        binned_auc("label", "p").alias("auc"))


def census_occupation_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The learnt 8-number vector of every hashed occupation bucket (0..999) of the census income network."""
    _, net = _census_network(spark, root)
    table = net.embedding(0)
    rows = [(int(i), [float(x) for x in table[i]]) for i in range(table.shape[0])]
    return spark.createDataFrame(rows, "bucket int, vector array<double>")
