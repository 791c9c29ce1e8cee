"""Personal data and secrets in texts, decided by weak labelers instead of marked examples.

Strict patterns are always personal data.  Looser candidates are judged: a
pattern, a gazetteer and a context labeler vote on every span, expectation
maximisation estimates how far each can be trusted, and a span classifier is
trained on what they say together.  Only counts of equal votes leave the tasks.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tasks import map_batches, replace_text
from tessera.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone", "secret")

# An address is found from its sign on; a search for what stands before would start anew at each letter.
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Candidates beyond the strict patterns: national phone numbers and long mixed tokens.
LOOSE_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9]{3,4}[ -][0-9]{3,5}(?![\w-])")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{16,}(?![A-Za-z0-9_-])")
SECRET_SHAPE = re.compile(r"[A-Z]{4}[A-Z0-9]{16}|[0-9a-f]{16,}|[a-z]{2,4}_[A-Za-z0-9]{20,}")

# Endings and beginnings that are known to belong to such data.
DOMAINS = frozenset("com org net edu gov io co de fr es uk it nl ch at eu info".split())
COUNTRY_CODES = ("1", "20", "27", "3", "4", "5", "6", "7", "8", "9")
CARD_ISSUERS = ("34", "37", "4", "5", "6", "2")
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "sk_", "pk_", "xoxb", "xoxp", "AIza")
# Words shortly before a span that speak for or against it.
CUES = re.compile(r"mail|phone|tel|call|fon|card|karte|tarjeta|carte|visa|addr|ip|host|server|pass|token|secret|key|pwd")
COUNTER_CUES = re.compile(r"version|isbn|issn|order|page|article|commit|sha|hash|uuid|doi|file|http|build")


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Addresses from left to right, each with all of its mailbox that no earlier one took."""
    done = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in MAILBOX:
            start -= 1
        if start < m.start():
            done = m.end()
            yield "email", start, done


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the strict patterns and their checks accept."""
    found = [*emails(text)]
    if "." in text:
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def votes(text: str, kind: str, start: int, end: int, strict: bool) -> tuple[int, int, int]:
    """What the pattern, gazetteer and context labelers say: 1 for, -1 against, 0 nothing."""
    span = text[start:end]
    pattern = 1 if strict or kind == "phone" or SECRET_SHAPE.fullmatch(span) else -1
    digits = re.sub(r"[^0-9]", "", span[:12])
    known = {"email": span.rpartition(".")[2].lower() in DOMAINS, "ip": not span.startswith(("0.", "127.")),
             "card": digits.startswith(CARD_ISSUERS), "phone": span[0] == "+" and digits.startswith(COUNTRY_CODES),
             "secret": span.startswith(KEY_PREFIXES)}[kind]
    before = text[max(0, start - 20):start].lower()
    context = -1 if COUNTER_CUES.search(before) else 1 if CUES.search(before) else 0
    return pattern, int(known), context


def candidates(text: str) -> list[tuple[str, int, int, bool, tuple[int, int, int]]]:
    """Strict spans and looser ones: (kind, start, end, strict, votes).

    A loose phone number may not touch a strict span, nor a token lie within one.
    """
    strict = strict_spans(text)
    loose = [("phone", *m.span()) for m in LOOSE_PHONE.finditer(text)]
    loose += [("secret", *m.span()) for m in TOKEN.finditer(text) if re.search("[A-Za-z]", m[0])]
    starts = sorted(start for _, start, _ in strict)
    reach = [0, *accumulate((end for _, _, end in sorted(strict, key=lambda s: s[1])), max)]  # of the first i spans
    free = [(kind, start, end) for kind, start, end in loose
            if (reach[bisect_left(starts, end)] <= start if kind == "phone" else reach[bisect_right(starts, start)] < end)]
    return [(*s, is_strict, votes(text, *s, is_strict)) for spans, is_strict in ((strict, True), (free, False)) for s in spans]


@dataclass
class SpanModel:
    """Reliability of each labeler, and the classifier's weights over kinds and votes."""

    reliability: np.ndarray  # [labeler, personal or not, vote + 1]
    weights: np.ndarray

    def accepts(self, kind: str, vote: tuple[int, int, int]) -> bool:
        return float(design([(kind, vote)])[0] @ self.weights) > 0


def design(patterns: list[tuple[str, tuple[int, int, int]]]) -> np.ndarray:
    """One row per pattern: 1, the kind, and each labeler's vote for and against."""
    return np.array([[1.0, *(kind == k for k in KINDS), *(v == s for v in vote for s in (1, -1))]
                     for kind, vote in patterns], dtype=float).reshape(-1, 1 + len(KINDS) + 6)


def fit_spans(counts: list[tuple[str, tuple[int, int, int], int]], rounds: int = 50) -> SpanModel:
    """Expectation maximisation over equal votes and their numbers, then a logistic classifier on its posteriors.

    Pseudo-counts say that labelers are right more often than wrong, which also
    decides where there are few candidates or none.  A labeler that says nothing
    is no evidence.
    """
    patterns = [(k, v) for k, v, _ in counts]
    n = np.array([c for *_, c in counts], dtype=float)
    vote = np.array([v for _, v in patterns], dtype=int).reshape(-1, 3) + 1
    prior_counts = np.array([[4.0, 0.0, 1.0], [1.0, 0.0, 4.0]])  # not personal, personal: against, nothing, for
    reliability = np.repeat((prior_counts / prior_counts.sum(axis=1, keepdims=True))[None], 3, axis=0)
    share = 0.5
    posterior = np.zeros(len(n))
    for _ in range(rounds):
        like = np.array([[np.prod([reliability[j, y, v[j]] for j in range(3) if v[j] != 1]) for y in (0, 1)] for v in vote]).reshape(-1, 2)
        posterior = share * like[:, 1] / (share * like[:, 1] + (1 - share) * like[:, 0])
        share = (1 + n @ posterior) / (2 + n.sum())
        for j in range(3):
            for y, weight in ((0, n * (1 - posterior)), (1, n * posterior)):
                seen = prior_counts[y] + np.bincount(vote[:, j], weight, minlength=3) * [1, 0, 1]
                reliability[j, y] = seen / seen.sum()
    # Each pattern counts by its logarithm, so common ones don't drown the rare; the prior patterns keep it defined.
    x = np.vstack([design(patterns), design([(k, (s, s, s)) for k in KINDS for s in (1, -1)])])
    y = np.concatenate([posterior, [1.0, 0.0] * len(KINDS)])
    weight = np.concatenate([np.log1p(n), np.ones(2 * len(KINDS))])
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.05 * np.eye(len(w)), x.T @ (weight * (y - p)) - 0.05 * w)
    return SpanModel(reliability, w)


def train(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Fit on the votes over all texts; the driver gets a row per kind and combination of votes, 135 at most."""

    def count(batch: pa.RecordBatch) -> dict:
        seen: dict = {}
        for text in batch.column(0):
            for kind, *_, vote in candidates(text.as_py() or ""):
                seen[kind, vote] = seen.get((kind, vote), 0) + 1
        return {"kind": pa.array([k for k, _ in seen], pa.string()),
                "vote": pa.array([list(v) for _, v in seen], pa.list_(pa.int32())), "n": pa.array([*seen.values()], pa.int64())}

    counted = map_batches(docs.select(text_col), count, "kind string, vote array<int>, n bigint")
    rows = counted.groupBy("kind", "vote").agg(F.sum("n").alias("n")).collect()
    return fit_spans(sorted((r.kind, tuple(r.vote), r.n) for r in rows))


def spans(text: str, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, strict) of all personal data in a text, in order of start and kind."""
    kept = [(k, s, e, strict) for k, s, e, strict, vote in candidates(text) if strict or model.accepts(k, vote)]
    return sorted(kept, key=lambda x: (x[1], KINDS.index(x[0])))


def redacted(text: str, found: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span, or run of overlapping ones, replaced by its first kind in angle brackets."""
    parts, at = [], 0
    for kind, start, end, _ in found:
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def listed(found) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in found)


def find_spans(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, counts of strict spans, their SHA-256 and all ``spans`` as kind:start:end.

    A null text counts as empty, repeated rows give repeated results, an empty
    table gives none, other columns are ignored.
    """

    def convert(batch: pa.RecordBatch) -> dict:
        found = [spans(t.as_py() or "", model) for t in batch.column(1)]
        counts = {f"n_{k}": pa.array([sum(x[0] == k and x[3] for x in row) for row in found], pa.int64()) for k in KINDS[:4]}
        return {id_col: batch.column(0), **counts,
                "base_sha256": pa.array([hashlib.sha256(listed(x for x in row if x[3]).encode()).hexdigest() for row in found]),
                "spans": pa.array([listed(row) for row in found])}

    rows = docs.select(id_col, text_col)
    return map_batches(rows, convert, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_email bigint, n_ip bigint, "
                                      "n_card bigint, n_phone bigint, base_sha256 string, spans string")


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in its text replaced by its kind; null texts stay null."""
    return replace_text(docs, text_col, lambda t: None if t is None else redacted(t, spans(t, model)))


def document_pii(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, by a model trained on the same documents."""
    docs = load_table(spark, root, "documents")
    return find_spans(docs, train(docs))
