r"""Find personal data in texts: exact patterns, and what noisy voters add to them.

Four base patterns (e-mail and IP addresses, payment cards, phone numbers) are
always reported.  Looser candidates, secrets among them, are judged: pattern,
gazetteer and context labelers vote on each, a label model learns from all
votes of the corpus how far each can be trusted, and a linear classifier
trained on its probabilities decides which candidates are spans, too.

Texts are read once.  Vote patterns are few whatever the corpus size, so the
models are fitted from their counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.common import settle, text_or_empty
from fieldwork.llm.weak_labels import LabelModel, fit_linear, linear_score
from fieldwork.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# no match can begin inside a run of digits, as one from its first digit would have ended there
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HAS_ANY = re.compile(r"[0-9@]|[(\[]at[)\]]")
# looser candidates
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63})+")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,5}(?![0-9.-]|\x20[0-9])")
_KEY = re.compile(r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{16,}+")
#: Suffixes of public host names, and starts of access keys in common use.
HOST_ENDINGS = ("com", "org", "net", "edu", "gov", "de", "fr", "es", "io", "uk")
KEY_STARTS = ("AKIA", "ghp_", "sk_", "xoxb", "AIza")
#: Words that announce each kind shortly before it.
CONTEXT = {
    "email": re.compile(r"mail|contact|write|@", re.I), "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|payment|iban", re.I), "phone": re.compile(r"phone|call|tel|fax|mobile", re.I),
    "secret": re.compile(r"token|password|passwd|secret|key|=\s*\"?$", re.I)}


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the base patterns, leftmost first and without overlap within a kind."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((0, start, m.end()))
            free = m.end()
        at = text.find("@", free)
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """``(kind, start, end, votes)`` of all spans to judge; the votes are three base-3 digits, 1 for none.

    The base spans are among them, so that the models see what real ones look like.
    """
    base = base_spans(text)
    loose = [(0, *m.span()) for m in _SPELLED.finditer(text)] if "at)" in text or "at]" in text else []
    loose += [(3, *m.span()) for m in _LOCAL_PHONE.finditer(text)]
    loose += [(4, *m.span()) for m in _KEY.finditer(text) if any(c.isdigit() for c in m[0]) and not m[0].isdigit()]
    taken = sorted((s, e) for _, s, e in base)
    starts = np.array([s for s, _ in taken], np.int64)
    reach = np.maximum.accumulate([e for _, e in taken]) if taken else starts
    out = [(k, s, e, _votes(text, k, s, e, True)) for k, s, e in base]
    for k, s, e in loose:
        i = int(np.searchsorted(starts, e)) - 1
        if i < 0 or reach[i] <= s:
            out.append((k, s, e, _votes(text, k, s, e, False)))
    return out


def _votes(text: str, kind: int, start: int, end: int, base: bool) -> int:
    found = text[start:end]
    if kind == 4:
        digits = sum(c.isdigit() for c in found) / len(found)
        shape = 1 if 0.15 < digits < 0.9 else -1
        known = 1 if found.startswith(KEY_STARTS) else 0
    else:
        shape = 1 if base else 0 if kind == 0 else -1
        known = (1 if found.rstrip(")]").rsplit(".", 1)[-1].strip().lower() in HOST_ENDINGS else 0) if kind == 0 else 0
    context = 1 if CONTEXT[KINDS[kind]].search(text[max(0, start - 24):start]) else -1 if kind == 3 and not base else 0
    return (shape + 1) * 9 + (known + 1) * 3 + context + 1


def _patterns(kind: np.ndarray, votes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    votes = np.column_stack([votes // 9, votes // 3 % 3, votes % 3]) - 1
    return votes, np.column_stack([votes == 1, votes == -1, kind[:, None] == np.arange(len(KINDS))])


def accepted_patterns(counts: pd.DataFrame) -> set[tuple[int, int]]:
    """The ``(kind, votes)`` patterns that the final classifier takes for personal data, from their numbers of cases."""
    if counts.empty:
        return set()
    votes, features = _patterns(counts["kind"].to_numpy(), counts["votes"].to_numpy())
    cases = counts["n"].to_numpy(float)
    model = LabelModel().fit(votes, cases, 0.5 + votes.sum(1) / 7)
    weights = fit_linear(features, model.probability(votes), cases)
    good = linear_score(features, weights) >= 0.5
    return set(zip(counts["kind"][good].tolist(), counts["votes"][good].tolist()))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans``: for each row an array of ``kind, start, end, base`` in order of kind and start.

    Places are code points, the end exclusive; ``kind`` indexes ``KINDS``.
    Null and empty texts have no spans; repeated rows are rows of their own.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            found = []
            for text in rows["text"]:
                n_base = len(base_spans(text)) if _HAS_ANY.search(text) else -1
                found.append([{"kind": k, "start": s, "end": e, "votes": v, "base": i < n_base}
                              for i, (k, s, e, v) in enumerate(candidates(text))] if n_base >= 0 else [])
            yield pd.DataFrame({"id": rows["id"], "spans": found})

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    span = "struct<kind:int,start:bigint,end:bigint,votes:int,base:boolean>"
    found = settle(docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).mapInPandas(
        scan, f"id {id_type}, spans array<{span}>"), "personal-data")
    # at most 27 patterns per kind
    counts = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").agg(F.count("*").alias("n")).toPandas()
    good = [k * 27 + v for k, v in sorted(accepted_patterns(counts))]
    code = (lambda s: s["kind"] * 27 + s["votes"])
    stays = (lambda s: s["base"] | F.array_contains(F.array(*[F.lit(g) for g in good]), code(s))) if good else (lambda s: s["base"])
    return found.select("id", F.array_sort(F.transform(F.filter("spans", stays), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")))).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of base spans of each kind, their digest, and all spans as ``kind:start:end``."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def written(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kind(kind: int):
        return lambda s: s["kind"] == kind

    found = find_personal_data(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    counts = [F.size(F.filter(base, of_kind(i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:4])]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"))
