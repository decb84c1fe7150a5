"""Score texts for toxicity: noisy voters label a sample, a linear classifier learns from it.

The voters are a lexicon and patterns: words, and beginnings of words, that
occur far more often in documents labelled toxic.  A label model estimates how
far each can be trusted and which of them say the same thing; people's labels are one
more voter.  The classifier is trained on its probabilities and sees nothing of a document but its text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.common import settle, text_or_empty
from fieldwork.llm.weak_labels import LabelModel, fit_linear, linear_score
from fieldwork.sources.tables import read_table

#: Labelled documents that the models are fitted on, at most; chosen by a hash of their ids.
FIT_DOCUMENTS = 20_000
VOTERS = 80
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def plain_words(text: str) -> str:
    """Lower-case words with one space around each."""
    return f" {_NOT_LETTERS.sub(' ', text.lower())} "


def terms(text: str) -> set[str]:
    """The words of a text (``" word "``) and how words begin (``" wor"``), as they are looked up in ``plain_words``."""
    words = set(plain_words(text).split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in (4, 5, 6, 7, 8) if len(w) > n}


def votes(text: str, voters: list[str]) -> list[int]:
    words = plain_words(text)
    return [words.count(v) for v in voters]


def _features(hits: np.ndarray) -> np.ndarray:
    return np.column_stack([np.minimum(hits, 5) / 5, np.minimum(hits.sum(1), 3) / 3, np.minimum(hits.sum(1), 10) / 10])


def _said(hits: np.ndarray, known: np.ndarray) -> np.ndarray:
    """One column of votes for each term, and one for the people who labelled the sample."""
    return np.column_stack([hits > 0, np.where(known > 0, 1, -1)])


def choose_voters(sample: DataFrame) -> list[str]:
    """Terms that speak for toxicity in rows of ``text, toxic``."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            found = [Counter(), Counter()]
            for text, toxic in zip(rows["text"], rows["toxic"]):
                found[toxic].update(terms(text))
            # a term that no toxic document of the batch has can still be needed for its clean ones
            names = list(found[0] | found[1])
            yield pd.DataFrame({"term": names, "clean": [found[0][t] for t in names], "toxic": [found[1][t] for t in names]})

    total = sample.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    if not total["n"] or not total["toxic"] or total["toxic"] == total["n"]:
        return []
    n_toxic, n_clean = total["toxic"], total["n"] - total["toxic"]
    counts = sample.mapInPandas(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + 1) / n_clean)
    strong = counts.where((F.col("toxic") >= max(3, 0.01 * n_toxic)) & (lift >= 8))
    # a bounded number of rows: each toxic document has few of the terms that a hundredth of them share
    found = strong.orderBy(F.desc(F.col("toxic") / n_toxic - 3 * F.col("clean") / n_clean), F.length("term"), "term").limit(50 * VOTERS)
    chosen: list[str] = []
    for term in (r["term"] for r in found.select("term").collect()):
        if len(chosen) < VOTERS and not any(term.startswith(c.rstrip()) or c.startswith(term) for c in chosen):
            chosen.append(term)
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Voters and weights, from ``docs`` (``id, text``) and ``labels`` (``id, toxic`` 0 or 1; others are left out)."""
    chosen = labels.where("toxic in (0, 1) and id is not null").select("id", F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("id"), "id").limit(FIT_DOCUMENTS)
    sample = settle(docs.join(F.broadcast(chosen), "id").select("text", "toxic"), "labelled")
    voters = choose_voters(sample)

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            yield pd.DataFrame({"hits": [votes(t, voters) for t in rows["text"]], "toxic": rows["toxic"]})

    seen = sample.mapInPandas(vote, "hits array<int>, toxic int").toPandas() if voters else sample.limit(0).toPandas()
    if seen.empty:
        return [], np.array([0.0, 0.0, -2.0])
    hits, known = np.array(seen["hits"].tolist()), seen["toxic"].to_numpy(float)
    said, cases = _said(hits, known), np.ones(len(hits))
    probability = LabelModel().fit(said, cases, known).probability(said)
    return voters, fit_linear(_features(hits), probability, cases)


def score_toxicity(docs: DataFrame, voters: list[str], weights: np.ndarray) -> DataFrame:
    """``id, score`` for rows of ``id, text``: the probability that a text is toxic."""
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            hits = np.array([votes(t, voters) for t in rows["text"]], np.int64).reshape(len(rows), len(voters))
            yield pd.DataFrame({"id": rows["id"], "score": linear_score(_features(hits), weights)})

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInPandas(score, f"id {id_type}, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its toxicity score; a fifth of the ids is held out from all fitting."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), text_or_empty("text").alias("text"))
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("id"), "toxic").where(~held_out)
    return score_toxicity(docs, *fit_toxicity(docs, labels)).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
