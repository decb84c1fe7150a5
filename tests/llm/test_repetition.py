"""Repeated lines, periodic runs and vector codes against brute force, on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fieldwork.llm.line_dedup import LineRuns, drop_repeated_lines
from fieldwork.llm.periodic_runs import find_runs, periodic_runs, run_digests
from fieldwork.llm.product_codes import product_codes
from fieldwork.llm.recompression import Grammar

SPACE = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, id string, key string, runs int"


def made_lines():
    """Made up: long and short lines in many documents, odd white space and case, nulls, repeated ids."""
    rng = random.Random(3)
    pool = [f"line {i} " + "word " * 8 + "end" for i in range(12)] + ["short line", "", "É" * 39, "É" * 40]
    def dress(line):
        return rng.choice(["", " ", "\t\v"]) + (line.upper() if line.isascii() and rng.random() < 0.3 else line) + rng.choice(["", "\r", "  "])
    rows = [(i, "\n".join(dress(rng.choice(pool)) for _ in range(rng.randint(1, 6))), "x", "y", 1) for i in range(40)]
    return [*rows, (40, None, "x", "y", 1), (41, "", "x", "y", 1), (42, "\n\n", "x", "y", 1), rows[39], rows[3], (None, pool[0] + "\n" + pool[1], "x", "y", 1)]


def key_of(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def lines_by_hand(rows, min_chars, min_docs):
    held, last = Counter(), {}
    for r in rows:
        for key in {key_of(x) for x in (r[1] or "").split("\n")}:
            held[key] += 1
            last[key] = max((i for i in (last.get(key), r[0]) if i is not None), default=None)
    out = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < min_chars or held[key_of(x)] < min_docs or last[key_of(x)] == r[0]]
        out.append((r[0], len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("batches", [1, 9])
def test_repeated_lines_stay_once(spark, batches):
    rows = made_lines()
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), batches=batches)
    assert got.columns == ["id", "n_lines", "n_dropped", "kept_text"]
    expected = lines_by_hand(rows, 40, 5)
    assert sum(r[2] for r in expected) > 20
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_repeated_lines_of_text_ids_and_empty_table(spark):
    rows = [(f"d{i}", "the same long line in every document of the table\nown") for i in range(6)]
    got = {r["id"]: r["kept_text"] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert [i for i, text in got.items() if text != "own"] == ["d5"]
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_are_merged_and_known_lines_left_out(spark):
    runs = LineRuns(spark, enough=2, fan_in=3)
    for ids in ([8, 9], [1, 2], [3], [10]):
        runs.add(spark.createDataFrame([("a", i) for i in ids], "key string, id long"))
    # the second and third batch add nothing; three runs became one
    assert [len(level) for level in runs.levels] == [1, 1]
    assert [tuple(r) for r in runs.frequent().collect()] == [("a", 3, 10)]
    runs.close()


def runs_by_hand(words):
    """All maximal stretches of at least 6 words and 4 periods, with their smallest period."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - p:
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - start >= max(6, 4 * p):
                found.setdefault((start, end + p), p)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def made_words(rng):
    words = []
    while len(words) < rng.choice([0, 3, 20, 90]):
        part = [rng.choice("abc") for _ in range(rng.randint(1, 7))]
        words += part * rng.choice([1, 1, 4, 6]) + part[:rng.randint(0, len(part))]
    return words


def test_extensions_equal_comparing_one_by_one():
    rng = random.Random(5)
    for _ in range(60):
        words = np.array([-1, *(ord(w) for w in made_words(rng)), -2])
        grammar = Grammar(words)
        one, other = (x.ravel() for x in np.meshgrid(np.arange(len(words)), np.arange(len(words))))
        one, other = one[one < other], other[one < other]
        for step in (1, -1):
            expected = []
            for a, b in zip(one, other):
                n = 0
                while words[a + n * step] == words[b + n * step]:
                    n += 1
                expected.append(n)
            assert grammar.extension(one, other, step).tolist() == expected


def test_runs_equal_trying_all_periods(spark):
    rng = random.Random(11)
    texts = [made_words(rng) for _ in range(150)] + [[], ["a"] * 2000, ["a", "b", "c"] * 700]
    rows = [(i, " \n".join(words), "x", "y", 1) for i, words in enumerate(texts)] + [(None, None, "x", "y", 1), (3, " \t ", "x", "y", 1)]
    got = periodic_runs(spark.createDataFrame(rows, SCHEMA).coalesce(2)).collect()
    by_id = {r["id"]: r for r in got if r["runs"] or r["id"] != 3}
    assert len(got) == len(rows)
    for i, words in enumerate(texts):
        expected = runs_by_hand(words)
        dropped = {k for s, n, p in expected for k in range(s + p, s + n)}
        if i in by_id:
            assert [tuple(r) for r in by_id[i]["runs"]] == expected
            assert by_id[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert by_id[None]["runs"] == [] and by_id[None]["collapsed"] == ""
    assert len(find_runs(np.zeros(0, np.int64), np.zeros(0, np.int64))) == 0


def test_run_digests_name_the_longest_run(spark):
    rows = [(1, "x a a a a a a b c b c b c b c y"), (2, "no run")]
    one, two = run_digests(periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"))).orderBy("id").collect()
    assert (one["n_runs"], one["start"], one["length"], one["period"], one["exponent_milli"]) == (2, 7, 8, 2, 4000)
    assert (two["n_runs"], two["start"], two["length"], two["period"], two["exponent_milli"]) == (0, None, None, None, None)


def codes_by_hand(rows, parts, entries, rounds):
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    whole = [[int(np.floor(x * 256)) for x in r[1]] for r in kept]
    width = len(whole[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in whole]
    order = sorted(range(len(kept)), key=lambda i: kept[i][0])[:entries]
    books = [[cut[i][p] for i in order] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(v[p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)] for v in cut]

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p] for v, f in zip(cut, found) if f[p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    return {r[0]: ([k for _, k in f], sum(d for d, _ in f)) for r, f in zip(kept, assign())}, books


@pytest.mark.parametrize("n", [3, 120])
def test_codes_equal_plain_lloyd(spark, n):
    rng = np.random.default_rng(2)
    rows = [(int(i), rng.normal(size=8).tolist() if i % 4 else [0.5] * 8, int(i) % 3 or None) for i in rng.permutation(n)]
    rows += [(900, None, 1), (901, [float("nan")] + [0.0] * 7, 1), (902, [None] + [0.0] * 7, 1), (903, [float("-inf")] + [0.0] * 7, 1)]
    codes, books = product_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), parts=4, entries=6)
    expected, expected_books = codes_by_hand(rows, 4, 6, 2)
    assert {r["id"]: (r["code"], r["error"]) for r in codes.collect()} == expected
    assert books.tolist() == expected_books


def test_codes_of_an_empty_table(spark):
    codes, books = product_codes(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        product_codes(spark.createDataFrame([(1, [1.0, 2.0], 1)], "vec_id long, embedding array<double>, label int"), parts=4)
