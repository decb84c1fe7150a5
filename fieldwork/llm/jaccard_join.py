"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Each document is a set of hashed 5-word shingles.  By size band, the universe
of hashes is cut into segments, and a document is indexed by its subsets in
them.  Sets that are similar enough differ in few elements, so by the
pigeonhole principle some segments hold the same subset in both:

* Large sets: of ``m`` segments, two sets that differ in at most ``d`` elements
  agree in ``m - d``.  Each set indexes the ``d + 1`` subsets that cost least.
  The order of cost is the same for all sets, hence the cheapest subset they
  share is indexed by both.  A subset is cheap when few other documents are
  likely to hold it: it has many elements that a sample doesn't show to be common.
* Small sets: ``d // 2 + 1`` segments, each indexed by its subset and all that
  lack one element.  In one of them the sets differ in one element at most.

Documents that share an index entry are candidates, and their sets are
compared.  An entry names one of its documents as pivot, and each document is
first compared to one pivot, then to other pivots of each of its entries.  All
pairs between documents that this leaves in different components follow, so
large groups of near copies cost a few comparisons a document and no link is
lost.  Sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.common import may_be_among, settle, split_words, text_or_empty
from fieldwork.llm.components import connected_components
from fieldwork.llm.tokens import slices
from fieldwork.sources.tables import read_table

WORDS = 5
#: Similar means intersection / union >= 4 / 5, so sets differ in at most a quarter of the smaller one's elements.
SIMILAR_OF_100 = 80
SMALL_SET = 32
#: The sample that shows which shingles are common; it only orders the index entries by cost.
COST_SAMPLE_DOCS = 20_000
COMMON_SHARE = 1 / 1000
PARITY_BITS = 512
#: The bits that candidates are looked at by before their sets are fetched: few bits tell nothing about sets of a thousand elements.
WIDE_PARITY_BITS = 4096
#: How many more pivots each entry names before all pairs that are still apart are compared.
DRAWS = 3
#: Entries of a document that are looked up to tell whether a pair was met before; any number gives the same links.
FIRST_ENTRIES = 16
_M = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M[1]
    x = (x ^ (x >> np.uint64(27))) * _M[2]
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, n: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; the whole sequence where a text has fewer than ``n`` words."""
    words = split_words(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = words.flatten().dictionary_encode()
    # lower-casing comes here because Arrow's kernel misreads slices of an array
    known = pc.ascii_lower(coded.dictionary).to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(known, categorize=False) if len(known) else np.zeros(0, np.uint64)
    code = coded.indices.to_numpy()
    real = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False)[code] > 0 if len(code) else np.zeros(0, bool)
    ends = np.concatenate([[0], np.cumsum(real)])[np.cumsum(pc.list_value_length(words).to_numpy())]
    flat = hashes[code[real]].astype(np.uint64)
    rolled = np.zeros(max(0, len(flat) - n + 1), np.uint64)
    for i in range(n):
        rolled = rolled * _M[0] + flat[i:i + len(rolled)]
    rolled = _mix(rolled)
    out, start = [], 0
    for end in ends.tolist():
        if end - start >= n:
            out.append(np.unique(rolled[start:end - n + 1]))
        elif end > start:
            whole = np.uint64(end - start)
            for h in flat[start:end]:
                whole = _mix(np.array([whole], np.uint64) * _M[0] + h)[0]
            out.append(np.array([whole], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
        start = end
    return out


def _segment_sums(elements: np.ndarray, segment: np.ndarray, m: int) -> np.ndarray:
    order = np.argsort(segment, kind="stable")
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(elements[order] + _M[0]), dtype=np.uint64)])
    cuts = np.concatenate([[0], np.cumsum(np.bincount(segment, minlength=m))])
    return sums[cuts[1:]] - sums[cuts[:-1]]


def index_entries(elements: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The index entries of a set; similar sets have one in common."""
    n = len(elements)
    if not n:
        return np.zeros(0, np.uint64)
    band = n.bit_length()  # sizes from 2 ** (band - 1) to 2 ** band - 1
    bands = [band, band + 1] if 5 * n >= 4 << band else [band]
    out = []
    for b in bands:
        most = (1 << b) - 1
        if most < SMALL_SET:
            m = most // 4 // 2 + 1
            segment = ((elements >> np.uint64(20)) % np.uint64(m)).astype(np.int64)
            sums = _segment_sums(elements, segment, m)
            place = (np.arange(m, dtype=np.uint64) + np.uint64(b << 32)) * _M[0]
            out += [_mix(sums + place), _mix(sums[segment] - _mix(elements + _M[0]) + place[segment])]
            continue
        m = most // 4 + 1 + most // 8
        segment = ((elements >> np.uint64(20)) % np.uint64(m)).astype(np.int64)
        size = np.bincount(segment, minlength=m)
        at = np.minimum(np.searchsorted(common, elements), max(0, len(common) - 1))
        rare = size if not len(common) else np.bincount(segment[common[at] != elements], minlength=m)
        entry = _mix(_segment_sums(elements, segment, m) + (np.arange(m, dtype=np.uint64) + np.uint64(b << 32)) * _M[0])
        out.append(entry[np.lexsort((entry, -size, -rare))[:n // 4 + 1]])
    return np.unique(np.concatenate(out))


def parity_bits(elements: np.ndarray, width: int = PARITY_BITS) -> np.ndarray:
    """``width`` bits, each telling whether an odd number of elements fall on it. Sets differ in at least as many elements as bits."""
    odd = np.bincount(((elements >> np.uint64(8)) & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _common_shingles(docs: DataFrame) -> np.ndarray:
    step = max(1, docs.count() // COST_SAMPLE_DOCS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(rows.column("text"))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["shingle", "n"])

    sample = docs.where(F.pmod(F.xxhash64("id", F.length("text")), F.lit(step)) == 0)
    counts = sample.repartition(4).mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= max(5, COST_SAMPLE_DOCS * COMMON_SHARE)).select("shingle").toPandas()["shingle"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _may_be_similar() -> Column:
    """False where the sizes ``na, nb`` or parity bits ``xa, xb`` of two sets rule out that they are similar."""
    # similar sets differ in at most a ninth of the sum of their sizes
    differing = sum((F.bit_count(F.col("xa")[i].bitwiseXOR(F.col("xb")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return (100 * F.least("na", "nb") >= SIMILAR_OF_100 * F.greatest("na", "nb")) & (9 * differing <= F.col("na") + F.col("nb"))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b`` of the ``pairs`` whose ``sets`` are similar. Only sets of pairs that their wide parity bits don't rule out are fetched."""
    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            both = rows.column("na").to_numpy() + rows.column("nb").to_numpy()
            x, y = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint64).reshape(-1, WIDE_PARITY_BITS // 64) for c in ("xa", "xb"))
            # similar sets differ in at most a ninth of the sum of their sizes
            yield rows.select(["a", "b"]).filter(pa.array(9 * np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64) <= both))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for x, y in zip(rows.column("x"), rows.column("y")):
                one, other = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(one, other), len(one) - 1)
                both = int((one[at] == other).sum())
                out.append(100 * both >= SIMILAR_OF_100 * (len(one) + len(other) - both))
            yield rows.select(["a", "b"]).filter(pa.array(out, pa.bool_()))

    wide = sets.select("key", "n", "parity")
    sketched = pairs.join(wide.toDF("a", "na", "xa"), "a").join(wide.toDF("b", "nb", "xb"), "b")
    close = settle(sketched.select("a", "b", "na", "nb", "xa", "xb").mapInArrow(sift, "a bigint, b bigint"), "close-pairs")
    wanted = sets.select(F.col("key").alias("b"), F.col("elements").alias("y")).join(close.select("b").distinct(), "b", "left_semi")
    both = close.join(sets.select(F.col("key").alias("a"), F.col("elements").alias("x")), "a").join(wanted, "b")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def _united(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``key, component`` after components that ``links`` (``a, b``) connect have become one."""
    between = links.join(labels.toDF("a", "ca"), "a").join(labels.toDF("b", "cb"), "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
    joined = connected_components(between).toDF("component", "joined")
    return settle(labels.join(joined, "component", "left").select("key", F.coalesce("joined", "component").alias("component")), "labels")


def _pairs_apart(shared: DataFrame, labels: DataFrame, bits: DataFrame) -> DataFrame:
    """``a, b``: all pairs of different components that share an entry and may be similar.

    Documents of an entry's largest component are paired with the others only,
    not with each other.  A pair that shares many entries comes from the first.
    """
    placed = shared.select("entry", "key").join(labels, "key")
    mixed = placed.groupBy("entry", "component").agg(F.count("*").alias("held")).groupBy("entry").agg(
        F.max_by("component", F.struct("held", "component")).alias("largest"), F.count("*").alias("components")).where("components > 1")
    apart = settle(placed.join(mixed.drop("components"), "entry"), "apart")
    # a document has a bounded number of entries for its length
    first = apart.groupBy("key").agg(F.slice(F.array_sort(F.collect_list("entry")), 1, FIRST_ENTRIES).alias("first"))
    apart = apart.join(first, "key").join(bits, "key")
    one = apart.where("component <> largest").select("entry", "largest", *[F.col(c).alias(d) for c, d in (("key", "a"), ("n", "na"), ("component", "ca"), ("first", "fa"), ("bits", "xa"))])
    other = apart.select("entry", *[F.col(c).alias(d) for c, d in (("key", "b"), ("n", "nb"), ("component", "cb"), ("first", "fb"), ("bits", "xb"))])
    once = (F.col("cb") == F.col("largest")) | (F.col("a") < F.col("b"))
    earlier = F.array_min(F.array_intersect("fa", "fb")) < F.col("entry")
    return one.join(other, "entry").where((F.col("ca") != F.col("cb")) & once & _may_be_similar() & ~F.coalesce(earlier, F.lit(False))).select("a", "b").distinct()


def _labelled(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text_hash, n, component`` for every row; rows without words have no component."""
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    common = _common_shingles(rows)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = shingle_sets(part.column("text"))
            entries = [index_entries(s, common) for s in found]
            # sets as wide as 64 bits each tell classes apart
            whole = [int(_mix(np.array([_mix(s + _M[1]).sum(dtype=np.uint64) + np.uint64(len(s))], np.uint64)).view(np.int64)[0]) for s in found]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text_hash"), pa.array(map(len, found), pa.int64()), pa.array(whole, pa.int64()),
                                              pa.array([e.view(np.int64) for e in entries], pa.list_(pa.int64())),
                                              pa.array([parity_bits(s) for s in found], pa.list_(pa.int64()))], names=["id", "text_hash", "n", "whole", "entries", "bits"])

    id_type = rows.schema["id"].dataType.simpleString()
    indexed = settle(rows.mapInArrow(index, f"id {id_type}, text_hash bigint, n bigint, whole bigint, entries array<bigint>, bits array<bigint>")
                     .withColumn("key", F.monotonically_increasing_id()), "shingle-index")
    # rows with equal sets are a class, known by the key of its first row: neighbours have similar keys, which compress well next to their entries
    filled = indexed.where("n > 0")
    classes = settle(filled.groupBy("whole", "n").agg(F.min("key").alias("key"), F.count("*").alias("rows")), "classes")
    same_entry = Window.partitionBy("entry")
    # the long lists of entries are moved only where a class may have several rows
    repeated = classes.where("rows > 1")
    sifted = may_be_among(filled.select("key", "whole", "entries"), "whole", repeated.select("whole"))
    firsts = sifted.where("not may_be_among").select("key", "entries").union(
        sifted.where("may_be_among").join(classes.select("key"), "key", "left_semi").select("key", "entries"))
    entries = firsts.select("key", F.explode("entries").alias("entry"))
    shared = settle(entries.withColumns({"held": F.count("*").over(same_entry), "pivot": F.min("key").over(same_entry)})
                    .where("held > 1").select("entry", "key", "pivot"), "shared-entries")
    members = settle(shared.select("key").distinct(), "members")
    listed = filled.join(members, "key", "left_semi")
    bits = settle(listed.select("key", "n", "bits"), "bits")

    def near(pairs: DataFrame) -> DataFrame:
        return pairs.join(bits.toDF("a", "na", "xa"), "a").join(bits.toDF("b", "nb", "xb"), "b").where(_may_be_similar()).drop("na", "xa", "nb", "xb")

    # each document is compared to the pivot it shares most entries with
    met = near(shared.where("key <> pivot").groupBy(F.col("key").alias("a"), F.col("pivot").alias("b")).agg(F.count("*").alias("times")))
    first = settle(met.groupBy("a").agg(F.max_by("b", F.struct("times", "b")).alias("b")), "pairs")

    def keep_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(map(len, found), pa.int64()), pa.array([s.tobytes() for s in found], pa.binary()),
                                              pa.array([parity_bits(s, WIDE_PARITY_BITS).tobytes() for s in found], pa.binary())], names=["key", "n", "elements", "parity"])

    # one text for each class that shares an entry; rows may repeat an id with another text, or id and text
    row = F.xxhash64("id", "text_hash")
    owners = settle(listed.select(row.alias("owner"), "key"), "owners")
    wanted = may_be_among(rows.withColumn("owner", row), "owner", owners.select("owner")).where("may_be_among")
    texts = wanted.join(owners, "owner").dropDuplicates(["owner"]).select("key", "text")
    sets = settle(texts.mapInArrow(keep_set, "key bigint, n bigint, elements binary, parity binary"), "shingle-sets")
    labels = _united(members.select("key", F.col("key").alias("component")), _similar(first, sets))
    # other pivots of each entry, drawn by hash: a document meets a few for each of its entries
    placed = shared.select("entry", "key").join(labels, "key")
    drawn = F.array(*[F.min(F.struct(F.xxhash64("entry", "key", F.lit(i)).alias("draw"), "key", "component")) for i in range(DRAWS)])
    pivots = placed.groupBy("entry").agg(drawn.alias("drawn"), F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    met = placed.join(pivots, "entry").select("key", F.explode(F.filter("drawn", lambda d: d["component"] != F.col("component"))).alias("d")).select(
        F.col("key").alias("a"), F.col("d.key").alias("b")).distinct()
    labels = _united(labels, _similar(near(met), sets))
    labels = _united(labels, _similar(_pairs_apart(shared, labels, bits), sets))

    named = classes.drop("rows").join(labels, "key", "left").select("whole", "n", F.coalesce("component", "key").alias("component"))
    return indexed.select("id", "text_hash", "n", "whole").join(named, ["whole", "n"], "left").select("id", "text_hash", "n", "component")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for every row.

    The component is the smallest id reachable over links, the row's own
    included.  Texts without words (null, empty, white space) are linked with
    nothing.  Rows with equal shingle sets are one class, whatever their ids.
    """
    named = _labelled(docs, id_col, text_col)
    least = named.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each component with all its columns: that with the smallest id (null first).

    Rows without words are linked with nothing and all stay.
    """
    named = _labelled(docs, id_col, text_col)
    stay = named.where("n > 0").groupBy("component").agg(F.min(F.struct("id", "text_hash")).alias("first")).select(
        F.col("first.id").alias("stay_id"), F.col("first.text_hash").alias("stay_hash"), F.lit(True).alias("has_words"))
    stay = settle(stay.union(named.where("n = 0").select("id", "text_hash", F.lit(False)).distinct()), "staying")
    text = text_or_empty(text_col)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"))
    same = rows.join(stay, F.col("id").eqNullSafe(F.col("stay_id")) & (F.col("text_hash") == F.col("stay_hash")))
    repeats = Window.partitionBy("text_hash", "id").orderBy(F.xxhash64("row"))
    found = same.where("has_words").withColumn("place", F.row_number().over(repeats)).where("place = 1").select("row")
    return found.union(same.where("not has_words").select("row")).select("row.*")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the component of near copies it belongs to."""
    return similar_documents(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
