"""Vehicle photos: catalogue and quarantine, grey resize, emboss features, augmentation and a classifier.

Class and split come from the folder names in ``origin``
(``.../{train|valid}/{car|truck}/NAME.jpg``).  Pixel work runs per image in
``mapInPandas``; only a trained network's weights reach the driver.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import images
from fieldwork.operators.network import NetworkSpec, score_network, train_network
from fieldwork.session import work_dir
from fieldwork.sources import sink
from fieldwork.sources.tables import read_table
from fieldwork.sources.text_files import read_image_folder

log = logging.getLogger(__name__)

SIZE = 64
#: Photos that a task holds decoded, resized or copied at a time.
PHOTOS_AT_ONCE = 32


def load_images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vehicle_images")


def catalogue(df: DataFrame) -> DataFrame:
    parts = F.split("origin", "/")
    label = F.element_at(parts, -2)
    split = F.element_at(parts, -3)
    return df.select("image_id", F.when(label.isin("truck", "car"), label).alias("label"),
                     F.when(split.isin("train", "valid"), split).alias("split"), "height", "width", "n_channels",
                     (F.length("data") == F.col("height") * F.col("width") * F.col("n_channels")).alias("byte_ok"))


def vehicle_image_catalogue(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """One row per image with class, split and a byte-length check; mismatched images are also written aside."""
    photos = load_images(spark, root)
    photos.where(F.length("data") != F.col("height") * F.col("width") * F.col("n_channels")).withColumn("reason", F.lit("byte length does not match height * width * channels")) \
        .write.mode("errorifexists").parquet(sink.output_dir(spark, quarantine_path, "image_quarantine"))
    return catalogue(photos)


CATALOGUE_SQL = """
SELECT image_id,
  CASE WHEN string_split(origin, '/')[-2] IN ('truck', 'car') THEN string_split(origin, '/')[-2] END AS label,
  CASE WHEN string_split(origin, '/')[-3] IN ('train', 'valid') THEN string_split(origin, '/')[-3] END AS split,
  height, width, n_channels, octet_length(data) = height * width * n_channels AS byte_ok FROM vehicle_images
"""


def _good(spark: SparkSession, root: str) -> DataFrame:
    df = load_images(spark, root)
    return df.where(F.length("data") == F.col("height") * F.col("width") * F.col("n_channels"))


def _few_photos(batches, columns: list[str]):
    """Lists of the columns' values for a few rows at a time, so that memory doesn't grow with the batches."""
    for batch in batches:
        for first in range(0, len(batch), PHOTOS_AT_ONCE):
            some = batch.slice(first, PHOTOS_AT_ONCE)
            yield [some.column(c).to_pylist() for c in columns]


def _batch(columns: dict[str, pa.Array | list], pixels: str, values: list[np.ndarray]) -> pa.RecordBatch:
    lengths = np.cumsum([0, *map(len, values)])
    lists = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(values).astype(np.float32)))
    return pa.RecordBatch.from_pydict({**columns, pixels: lists})


def _grey(data: bytes, height: int, width: int, channels: int, size: int) -> np.ndarray:
    grey = images.to_grey(images.decode(data, height, width, channels)) / 255.0
    return np.clip(images.resize_bilinear(grey, size, size), 0.0, 1.0).astype(np.float32)


PHOTO = ["data", "height", "width", "n_channels"]


def grey_resized(df: DataFrame, size: int = SIZE) -> DataFrame:
    """(image_id, origin, pixels array<float>): grey in [0, 1], bilinear-resized to size x size."""
    def run(batches):
        for ids, origins, *photos in _few_photos(batches, ["image_id", "origin", *PHOTO]):
            yield _batch({"image_id": pa.array(ids, pa.int64()), "origin": pa.array(origins, pa.string())}, "pixels", [_grey(*p, size).ravel() for p in zip(*photos)])

    return df.select("image_id", "origin", *PHOTO).mapInArrow(run, "image_id long, origin string, pixels array<float>")


def vehicle_image_resize(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed image as 64 x 64 grey values in [0, 1] (bilinear, half-pixel centres)."""
    return grey_resized(_good(spark, root)).select("image_id", "pixels")


def vehicle_image_emboss_pool(spark: SparkSession, root: str) -> DataFrame:
    """Emboss filter (zero padding, no flip), ReLU and 2 x 2 max pooling of the 64 x 64 grey images."""
    def run(batches):
        for ids, *photos in _few_photos(batches, ["image_id", *PHOTO]):
            grey = (_grey(*p, SIZE).astype(np.float64) for p in zip(*photos))
            yield _batch({"image_id": pa.array(ids, pa.int64())}, "features",
                         [images.max_pool(images.relu(images.convolve_same(x, images.EMBOSS))).ravel() for x in grey])

    return _good(spark, root).select("image_id", *PHOTO).mapInArrow(run, "image_id long, features array<float>")


def vehicle_image_augment(spark: SparkSession, root: str, seed: int = 0, copies: int = 2) -> DataFrame:
    """Copy 0 of each training image unchanged; further copies flipped, contrast-scaled and rotated, seeded per (image, copy)."""
    def run(batches):
        for ids, *photos in _few_photos(batches, ["image_id", *PHOTO]):
            grey = [_grey(*p, SIZE).astype(np.float64) for p in zip(*photos)]
            for copy in range(copies):
                yield _batch({"image_id": pa.array(ids, pa.int64()), "copy": pa.array([copy] * len(ids), pa.int32())}, "pixels",
                             [(images.augment(x, seed, int(i), copy) if copy else x).ravel() for i, x in zip(ids, grey)])

    training = _good(spark, root).where(F.element_at(F.split("origin", "/"), -3) == "train")
    return training.select("image_id", *PHOTO).mapInArrow(run, "image_id long, copy int, pixels array<float>")


def vehicle_image_classifier(spark: SparkSession, root: str, size: int = 128, epochs: int = 60) -> DataFrame:
    """Fixed convolution-bank features (ReLU, 2 x 2 max pool) feeding a trained dense sigmoid head.

    Labels and splits come from folder names; features are standardised with
    training statistics before the head is trained on 'train' images.
    """
    cat = catalogue(load_images(spark, root)).where(F.col("byte_ok") & F.col("label").isNotNull() & F.col("split").isNotNull())
    df = _good(spark, root).join(cat.select("image_id", "label", "split"), "image_id")

    def run(batches):
        for pdf in batches:
            feats = []
            for data, h, w, c in zip(pdf["data"], pdf["height"], pdf["width"], pdf["n_channels"]):
                rgb = images.resize_bilinear(images.to_rgb(images.decode(data, h, w, c)), size, size) / 255.0
                feats.append(images.bank_features(rgb))
            yield pd.DataFrame({"image_id": pdf["image_id"], "label": (pdf["label"] == "truck").astype("int32"),
                                "part": np.where(pdf["split"] == "train", "train", "valid"), "raw": feats})

    raw = df.select("image_id", "label", "split", "data", "height", "width", "n_channels").mapInPandas(
        run, "image_id long, label int, part string, raw array<double>").persist()
    stats = raw.where(F.col("part") == "train").select(F.posexplode("raw").alias("j", "x")).groupBy("j") \
        .agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).orderBy("j").collect()
    mean = F.array(*[F.lit(float(r["m"])) for r in stats])
    std = F.array(*[F.lit(float(r["s"]) if r["s"] else 1.0) for r in stats])
    data = raw.select("image_id", "label", "part", F.col("label").cast("double").alias("y"),
                      F.zip_with(F.zip_with("raw", mean, lambda x, m: x - m), std, lambda d, s: d / s).alias("features"))
    spec = NetworkSpec(hidden=[16], dropout=0.2, output="sigmoid", loss="bce", batch_size=16, epochs=epochs,
                       patience=None, seed=0, l2=1e-3)
    net = train_network(data.withColumn("part", F.when(F.col("part") == "train", "train").otherwise("test")),
                        spec, key="image_id", label="y")
    return score_network(data.where(F.col("part") == "valid"), net, ["image_id", "label"])


def folder_edge_features(spark: SparkSession, path: str) -> DataFrame:
    """Edge features of all photos under ``path``, each at its own size: emboss filter, negatives to 0, maximum of each 2 x 2 block.

    ``name`` is the file name without its ending, ``label`` 1 for trucks and 0
    for cars.  Files outside the folders ``{train|valid}/{car|truck}`` are left out.
    """
    photos = read_image_folder(spark, path).withColumn("parts", F.split("origin", "/")).select(
        F.regexp_replace(F.element_at("parts", -1), r"\.[^.]*$", "").alias("name"), F.element_at("parts", -3).alias("split"),
        F.element_at("parts", -2).alias("kind"), "height", "width", "n_channels", "data").where(
        F.col("split").isin("train", "valid") & F.col("kind").isin("car", "truck"))

    def features(frames):
        for frame in frames:
            found = []
            for data, h, w, c in zip(frame["data"], frame["height"], frame["width"], frame["n_channels"]):
                edges = images.relu(images.convolve_same(images.to_grey(images.decode(data, h, w, c)) / 255.0, images.EMBOSS))
                found.append(images.max_pool(edges, 2, keep_edge=True).astype(np.float32).ravel())
            yield frame[["name", "split", "kind", "height", "width"]].assign(features=found)

    return photos.mapInPandas(features, "name string, split string, kind string, height int, width int, features array<float>").select(
        "name", "split", (F.col("kind") == "truck").cast("int").alias("label"), "height", "width", "features")
