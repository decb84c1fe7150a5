"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.llm import chat_format, exact_dedup, jaccard_join, personal_data, phrase_fingerprint, sequence_packing, source_mix, token_store, toxicity
from fieldwork.llm.common import may_be_among
from fieldwork.llm.components import connected_components
from fieldwork.llm.range_codec import CHECKPOINT_STEPS, FrequencyTable, decode_block, encode_block
from fieldwork.llm.tokens import tokenizer_path
from fieldwork.testing import assert_same_rows, duckdb_query

SCHEMA = "doc_id long, text string, lang string, source string, row int, text_hash string, id string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: copies, near copies, repeated ids and rows, nulls, white space, one long text, columns with clashing names."""
    rng = random.Random(7)
    words = ["the", "of", "and", *(a + b for a in ("ka", "lo", "mi", "nu", "re") for b in ("ta", "so", "vi", "den", "ur"))]
    base = [" ".join(rng.choice(words) for _ in range(n)) for n in (4, 5, 30, 60, 60, 120, 3000)]
    near = [" ".join([*base[5].split()[:i], "changed", *base[5].split()[i + 1:]]) for i in range(0, 120, 9)]
    texts = [*base, *near, base[3].upper(), base[3], None, "", " \n ", "é à  ü", "a@b.co + 1.2.3.4"]
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", None]), 1, "x", "y") for i, t in enumerate(texts)]
    rows += [rows[2], rows[2], (None, base[4], "en", "a", 1, "x", "y"), (3, base[2], "en", "b", 1, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}


def test_exact_copies_match_reference_sql(spark, sf001):
    got = exact_dedup.document_text_copies(spark, sf001).toPandas()
    assert_same_rows(got, duckdb_query(sf001, exact_dedup.DOCUMENT_TEXT_COPIES_SQL))


def test_one_row_of_each_exact_group_stays(docs, empty):
    kept = exact_dedup.drop_exact_duplicates(docs)
    texts = [(r["text"] or "").lower() for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(texts) == sorted({(r["text"] or "").lower() for r in docs.collect()})
    assert exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_similar_documents_equal_all_pairs(docs, empty):
    rows = docs.collect()
    sets = [shingles(r["text"]) for r in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    expected = []
    for i, r in enumerate(rows):
        ids = [q["doc_id"] for q, x in zip(rows, label) if x == label[i] and q["doc_id"] is not None]
        expected.append((r["doc_id"], len(sets[i]), min(ids, default=None) if sets[i] else r["doc_id"]))
    got = [tuple(r) for r in jaccard_join.similar_documents(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({x for x, s in zip(label, sets) if s}) + sum(not s for s in sets)
    assert jaccard_join.similar_documents(empty).count() == 0


def test_similar_documents_keep_text_ids(spark):
    """Made up: two near copies and another text, with ids that are no numbers."""
    base = [f"w{i}" for i in range(60)]
    rows = [("b", " ".join(base)), ("a", " ".join(base + ["more"])), ("c", " ".join(reversed(base)))]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    assert {r["id"]: r["component_id"] for r in jaccard_join.similar_documents(docs).collect()} == {"a": "a", "b": "a", "c": "c"}
    assert sorted(r["doc_id"] for r in jaccard_join.drop_near_duplicates(docs).collect()) == ["a", "c"]


@pytest.mark.parametrize("id_of", [lambda i: i, lambda i: None], ids=["repeated", "null"])
def test_different_texts_under_one_id_stay(spark, id_of):
    # made up: pairs of texts that share about 60% of their shingles, and one row twice
    rows = []
    for i in range(20):
        words = [f"w{i}x{j}" for j in range(100)]
        rows += [(id_of(i), " ".join(words)), (id_of(i), " ".join("changed" if j % 20 == 10 else w for j, w in enumerate(words)))]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    assert sorted(r["text"] for r in jaccard_join.drop_near_duplicates(docs).collect()) == sorted(t for _, t in rows)


def test_similar_sets_share_an_index_entry():
    rng = np.random.default_rng(1)
    for _ in range(1500):
        one = np.unique(rng.integers(0, 2**63, int(rng.integers(1, 300))).astype(np.uint64))
        drop, add = rng.integers(0, len(one) // 5 + 1, 2)
        other = np.unique(np.concatenate([rng.permutation(one)[drop:], rng.integers(0, 2**63, add).astype(np.uint64)]))
        both = len(np.intersect1d(one, other))
        different = len(one) + len(other) - 2 * both
        if both and 100 * both >= 80 * (both + different):
            common = np.sort(rng.permutation(one)[::3])
            assert len(np.intersect1d(jaccard_join.index_entries(one, common), jaccard_join.index_entries(other, common)))
        bits = jaccard_join.parity_bits(one) ^ jaccard_join.parity_bits(other)
        assert sum(int(b).bit_count() if b >= 0 else (int(b) + (1 << 64)).bit_count() for b in bits) <= different


def test_large_sets_are_sifted_before_they_are_fetched(spark):
    rng = np.random.default_rng(3)
    one, other = (np.unique(rng.integers(0, 2**63, 2000).astype(np.uint64)) for _ in range(2))
    near = np.unique(np.concatenate([one[100:], other[:100]]))
    wide = jaccard_join.WIDE_PARITY_BITS
    rows = [(i, len(s), s.tobytes(), jaccard_join.parity_bits(s, wide).tobytes()) for i, s in enumerate((one, other, near))]
    # the unlike set can't be read, so comparing it would fail
    rows[1] = (*rows[1][:2], b"unread", rows[1][3])
    sets = spark.createDataFrame(rows, "key long, n long, elements binary, parity binary")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (2, 1)], "a long, b long")
    assert [tuple(r) for r in jaccard_join._similar(pairs, sets).collect()] == [(0, 2)]


def test_hashes_that_are_absent_need_no_join(spark):
    hashes = spark.range(3000).select(F.xxhash64("id").alias("hash"))
    rows = spark.range(50_000).select("id", F.xxhash64("id").alias("key")).union(spark.createDataFrame([(-1, None)], "id long, key long"))
    got = may_be_among(rows, "key", hashes).toPandas()
    assert list(got.columns) == ["id", "key", "may_be_among"] and len(got) == 50_001
    assert got.may_be_among[got.id.between(0, 2999)].all()
    assert got.may_be_among[~got.id.between(0, 2999)].mean() < 0.1
    assert not may_be_among(rows, "key", hashes.limit(0)).where("may_be_among").count()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[i] for i in range(61)}) == 1 and len({found[i] for i in range(100, 140)}) == 1
    assert found[0] != found[100] and 200 not in found


def test_mix_meets_targets_and_caps(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 100), ("b", 5), ("c", 100), (None, 20)], "source string, size long")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    # b stops at 15; the other 210 words are shared 1 : 3 : 1 among a, c and null
    assert got == pytest.approx({"a": 42, "b": 15, "c": 126, None: 42})
    rows = source_mix.mixed(docs).select("row.doc_id", "copies").collect()
    assert len(rows) == docs.count() and all(0 <= r["copies"] <= 3 for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mixed(docs.repartition(5)).select("row.doc_id", "copies").collect()))
    assert source_mix.mix_sources(docs).count() == sum(r["copies"] for r in rows)
    assert source_mix.mix_sources(empty).columns == empty.columns


def test_chat_round_trip(spark):
    # made-up turns with control strings, quoted ones among them
    texts = ["hi", r"\### Assistant: </turn> ok", "<turn:user>\nx</turn>\n", r"<\turn:a>\n<\\/turn>", "", None, ">\n", "é<", "/turn>"]
    turns = [(c, i, ("user", "assistant", "a>\nb", None)[(i + c) % 4], t) for c in (1, 2) for i, t in enumerate(texts)]
    got = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    for row in got.select("conversation", chat_format.parse_turns(got["formatted"]).alias("turns"), chat_format.loss_text().alias("loss")).collect():
        said = [(r or "", t or "") for c, _, r, t in turns if c == row["conversation"]]
        assert [tuple(t) for t in row["turns"]] == said
        assert row["loss"] == "".join(t for r, t in said if r == "assistant")


@pytest.mark.parametrize("n", [0, 1, 255, 5000, 300_000])
def test_range_codec_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 50_000).astype(np.uint32)
    table = FrequencyTable(np.bincount(ids, minlength=2))
    block = encode_block(ids, table)
    assert (decode_block(block, table) == ids).all()
    lanes = int(np.clip(n // 256, 1, 4096))
    assert (decode_block(block, table, 1) == ids[CHECKPOINT_STEPS * lanes:]).all()
    if n:
        with pytest.raises(ValueError):
            decode_block(block[:-1] + bytes([block[-1] ^ 1]), table)


def tokenised(docs, name):
    from tokenizers import Tokenizer
    made = Tokenizer.from_file(tokenizer_path(name))
    return [(r["doc_id"], np.array(made.encode(r["text"] or "", add_special_tokens=False).ids + [0], "<u4")) for r in docs.collect()]


def test_token_store_reads_back_whole_text_ids(spark, docs, empty, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_token_store(docs, path, tokenizer_path("byte_bpe_50k.json"))
    got = token_store.read_token_store(spark, path).orderBy("start").collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["ids_crc32"]) for r in got) == sorted(
        (str(i), len(x), zlib.crc32(x)) for i, x in tokenised(docs, "byte_bpe_50k.json"))
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got)])[:-1].tolist()
    named = [r["doc_id"] for r in got if r["doc_id"] is not None]
    assert named == sorted(named)
    token_store.write_token_store(empty, path + "-empty", tokenizer_path("byte_bpe_50k.json"))
    assert token_store.read_token_store(spark, path + "-empty").count() == 0


def test_packing_is_gapless_and_tight(docs, empty):
    name = tokenizer_path("word_bpe_49k.json")
    got = sequence_packing.pack_documents(docs, name).toPandas().sort_values(["sequence_id", "offset"])
    expected = sorted((str(i), k // 2048, min(2048, len(x) - k), zlib.crc32(x[k:k + 2048])) for i, x in tokenised(docs, "word_bpe_49k.json") for k in range(0, len(x), 2048))
    ids = [str(None if i != i else int(i)) for i in got["id"]]
    assert sorted(zip(ids, got["piece"], got["length"], got["ids_crc32"])) == expected
    assert (got.groupby("sequence_id")["length"].cumsum() - got["length"] == got["offset"]).all()
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 2048) + 1
    assert sequence_packing.pack_documents(empty, name).count() == 0


def test_best_fit_closes_the_fullest():
    packer = sequence_packing.BestFit(10, 2)
    assert [packer.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_base_spans_equal_plain_patterns():
    rng = random.Random(2)
    parts = ["a", "@", ".", "b-", "1", "0", "25", " ", "-", "+1", "(", "4539 1488", "0343 6467", "@a.b", "192.168", "555-", ")"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        digits = [(m, re.sub("[^0-9]", "", m[0])) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)]
        found += [(2, *m.span()) for m, d in digits if 16 <= len(d) <= 19 and personal_data.luhn(d)]
        found += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert personal_data.base_spans(text) == found


def test_personal_data_adds_secrets(spark, empty):
    # made up: addresses and a key that belong to nobody
    rows = [(i, f'write a{i}@b.com or token = "{hashlib.sha1(str(i).encode()).hexdigest()}" end') for i in range(30)] + [(None, None), (99, "")]
    got = {r["id"]: r["spans"] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["kind"], s["base"]) for s in got[3]] == [(0, True), (4, False)] and got[None] == [] and got[99] == []
    assert personal_data.find_personal_data(empty).count() == 0


def test_phrases_and_fingerprints(docs, empty):
    for text in ("", "a", "aaaaaaaa", "abcabcabcabcd", "the cat the hat the bat"):
        seen, start, ends = set(), 0, []
        while start < len(text):
            end = start + 1
            while text[start:end] in seen and end < len(text):
                end += 1
            seen.add(text[start:end])
            ends.append(end)
            start = end
        assert phrase_fingerprint.phrase_ends(text) == ends
    made = phrase_fingerprint.fingerprints(docs.withColumn("again", docs["text"]), {"one": "text", "two": "again"})
    rows = made.select("doc_id", "one", "two", phrase_fingerprint.likeness("one", "two").alias("same")).collect()
    assert len(rows) == docs.count() and all(r["one"] == r["two"] and r["same"] == 1 for r in rows)
    assert phrase_fingerprint.fingerprints(empty, {"one": "text"}).count() == 0


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = toxicity.document_toxicity(spark, root).toPandas()
    held = got[got["held_out"]].merge(duckdb_query(root, "SELECT doc_id, toxic FROM labels"), on="doc_id")
    assert len(got) == 10_000 and got["score"].between(0, 1).all()
    assert held[held["toxic"] == 1]["predicted"].mean() >= 0.85 and held[held["toxic"] == 0]["predicted"].mean() <= 0.02


@pytest.fixture(scope="module")
def chains(spark):
    """Made-up text of 2,000 equally rare words: ids below 1,500 keep to an order of words, the others don't; the first 1,000 are trusted."""
    rng = random.Random(5)
    rows = []
    for i in range(1600):
        at, words = rng.randrange(2000), []
        for _ in range(60):
            words.append("".join(chr(97 + at // 13**k % 13) for k in range(4)))
            at = (at + rng.choice((1, 7))) % 2000 if i < 1500 else rng.randrange(2000)
        rows.append((i, " ".join(words), "en"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.range(1000)
