"""A quality classifier learned from trusted good texts and unlabelled ones.

Bad texts are never labelled for training: web text is a mixture of good and
bad, whose share of good texts is estimated.  The classifier minimises the
non-negative unbiased risk of positive-unlabelled learning, so it can't profit
from fitting the unlabelled texts below zero loss.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tasks import keep_rows, map_batches
from tessera.session import scratch_path
from tessera.sources.tables import load_table

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

SYMBOLS = re.compile(r"[#*$%&|<>{}\[\]\\^~=_@]")
PUNCTUATION = re.compile(r"[!?;:]")
CAPITALS = re.compile(r"[^\W\d_a-zß-öø-ÿ]")
DIGITS = re.compile(r"[0-9]")
N_FEATURES = 8
LEVELS = 4  # of a feature, where texts are counted by cells
UNIT = 1 << 20  # of whole numbers that stand for shares
BINS = 1000
LIMITS = [0.5, 0.75, 0.9, 0.97]  # shares of the good texts that the prior is estimated by
DESIGN = [f"d{i}" for i in range(1, 1 + 2 * N_FEATURES)]


def features(text: str) -> list[float]:
    """Shares that tell prose from lists, markup, shouting and filler; all of the whole text.

    Counts are set against 20 words at least, since shares of fewer say little.
    """
    words = text.split()
    n = max(20, len(words))
    same = sum(map(str.__eq__, words, words[1:]))
    windows = set(zip(words, words[1:], words[2:]))
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        len(SYMBOLS.findall(text)) / n,
        len(PUNCTUATION.findall(text)) / n,
        len(CAPITALS.findall(text)) / max(100, len(text)),
        len(DIGITS.findall(text)) / n,
        same / n,
        max(0, len(words) - 2 - len(windows)) / n,
        (len(lines) - len(set(lines))) / max(10, len(lines)),
        sum(len(w) < 2 for w in words) / n,
    ]


@dataclass
class Model:
    """A logistic score over features measured against ``cap``, twice what good texts rarely exceed."""

    cap: np.ndarray
    weights: np.ndarray

    def design(self, x: np.ndarray) -> np.ndarray:
        z = np.minimum(x, self.cap) / self.cap
        return np.hstack([np.ones((len(z), 1)), z, z**4])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.design(x) @ self.weights, -30, 30)))


def cap_of(high: np.ndarray) -> np.ndarray:
    """From what 98% of the good texts don't exceed."""
    return np.maximum(2 * high, 0.2)


def extremes(x: np.ndarray, cap: np.ndarray) -> np.ndarray:
    """Per row, the highest share of ``cap`` that a feature has."""
    return (x / cap).max(axis=1)


def class_prior(positive: np.ndarray, unlabelled: np.ndarray, cap: np.ndarray) -> float:
    """The share of positives among the unlabelled, as the largest one that their features allow.

    If a share p of the positives and u of the unlabelled stay below some share
    of ``cap`` in every feature, the prior is at most u / p.
    """
    p, u = extremes(positive, cap), extremes(unlabelled, cap)
    limits = np.quantile(p, LIMITS)
    return _prior(*(np.array([np.mean(x <= at) for at in limits]) for x in (p, u)))


def _prior(p: np.ndarray, u: np.ndarray) -> float:
    return float(np.clip((u / p).min(), 0.05, 0.99))


@dataclass
class Cells:
    """Texts as cells of similar features: a mean row of the design and a number of texts for each."""

    design: np.ndarray
    n: np.ndarray


@dataclass
class Good(Cells):
    """Texts labelled good, and the ``cap`` that they give."""

    cap: np.ndarray


@dataclass
class Mixture(Cells):
    """Unlabelled texts."""

    prior: float  # share of good texts


def quantiles(rows: DataFrame, shares: list[float]) -> np.ndarray:
    """For each of ``shares`` that quantile of every place of the arrays ``x``, over all ``rows``.

    Values are counted by bins 0.1% wide, so the driver gets some thousand counts per place.
    """
    place = F.ceil(BINS * F.log1p(BINS * F.col("value"))).alias("bin")
    counts = np.array(sorted(rows.select(F.posexplode("x").alias("i", "value")).groupBy("i", place).agg(F.count(F.lit(1))).collect()))
    found = []
    for i in range(int(counts[:, 0].max()) + 1):
        _, at, n = counts[counts[:, 0] == i].T
        found.append(at[np.searchsorted(np.cumsum(n), np.array(shares) * n.sum())])
    return np.expm1(np.array(found).T / BINS) / BINS


def _placed(rows: DataFrame, cap: np.ndarray) -> DataFrame:
    """The cell of each row of features ``x``, its extreme (as ``x``, an array of one) and its row of the design.

    Each feature has ``LEVELS`` levels, so there are 65,536 cells at most.
    """
    model = Model(cap, np.zeros(0))

    def place(batch: pa.RecordBatch) -> dict:
        x = batch.column(0).flatten().to_numpy().reshape(-1, N_FEATURES)
        design = model.design(x)[:, 1:]
        cell = np.minimum(LEVELS * design[:, :N_FEATURES], LEVELS - 1).astype(np.int64) @ LEVELS ** np.arange(N_FEATURES)
        # Whole numbers add up to the same sums in any order.
        return {"cell": pa.array(cell), "x": pa.array(list(extremes(x, cap)[:, None]), pa.list_(pa.float64())),
                **{name: pa.array(column) for name, column in zip(DESIGN, np.rint(design.T * UNIT).astype(np.int64))}}

    return map_batches(rows.select("x"), place, "cell bigint, x array<double>, " + ", ".join(f"{name} bigint" for name in DESIGN))


def _gather(placed: DataFrame, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Design and sizes of all cells, and the shares of rows whose extremes reach no further than ``limits``."""
    below = [F.count_if(F.col("x")[0] <= float(at)) for at in limits]
    cells = np.array(sorted(placed.groupBy("cell").agg(F.count(F.lit(1)), *below, *map(F.sum, DESIGN)).collect()), dtype=float)
    if not len(cells):
        return None
    n, below, sums = cells[:, 1], cells[:, 2:2 + len(limits)], cells[:, 2 + len(limits):]
    return np.hstack([np.ones((len(n), 1)), sums / UNIT / n[:, None]]), n, below.sum(axis=0) / n.sum()


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None) -> Model:
    """Learn from features of good and of unlabelled texts."""
    cap = cap_of(np.quantile(positive, 0.98, axis=0))
    good, mixed = (Model(cap, np.zeros(0)).design(x) for x in (positive, unlabelled))
    prior = class_prior(positive, unlabelled, cap) if prior is None else prior
    return fit_mixture(Good(good, np.ones(len(good)), cap), Mixture(mixed, np.ones(len(mixed)), prior))


def fit_mixture(positive: Good, mixture: Mixture, steps: int = 1500, rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Minimise the non-negative risk by gradient steps on all rows at once.

    With the logistic loss l, the risk is prior * E+[l(1)] + max(0, Eu[l(0)] - prior * E+[l(0)]).
    While the second part is negative, steps go up along it instead of down.
    """
    prior = mixture.prior
    model = Model(positive.cap, np.zeros(1 + 2 * len(positive.cap)))
    p, u = positive.design, mixture.design
    known, share = positive.n / positive.n.sum(), mixture.n / mixture.n.sum()
    first, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        fp, fu = p @ model.weights, u @ model.weights
        sp, su = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        negative = share @ np.logaddexp(0, fu) - prior * (known @ np.logaddexp(0, fp))
        slope = u.T @ (share * su) - prior * (p.T @ (known * sp))
        grad = -slope if negative < 0 else prior * (p.T @ (known * (sp - 1))) + slope
        grad = grad + decay * model.weights
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        model.weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def held_out(id_col: str = "doc_id"):
    """Rows kept out of training, a third of all by a hash of their id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit on all texts labelled good and all unlabelled ones, outside the held-out third.

    Texts are read once; their features are kept in the shared folder, so that only numbers are joined
    to the labels.  Without any good text, or any unlabelled one, nothing can be learned: every text then scores 0.5.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "quality")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).filter(~held_out("_id"))

    def measure(batch: pa.RecordBatch) -> dict:
        return {"_id": batch.column(0), "x": pa.array([features(t.as_py() or "") for t in batch.column(1)], pa.list_(pa.float64()))}

    map_batches(texts, measure, f"_id {texts.schema[0].dataType.simpleString()}, x array<double>").write.parquet(f"{path}/all")
    measured = spark.read.parquet(f"{path}/all")
    usable = labels.select(F.col(id_col).alias("_id"), "quality").filter(~held_out("_id"))
    measured.join(usable.filter("quality = 1").select("_id"), "_id").select("x").write.parquet(f"{path}/good")
    good = spark.read.parquet(f"{path}/good")
    if not good.isEmpty():
        cap = cap_of(quantiles(good, [0.98])[0])
        placed = _placed(good, cap)
        limits = quantiles(placed, LIMITS)[:, 0]
        design, n, p = _gather(placed, limits)
        free = _gather(_placed(measured.join(usable.filter("quality is not null").select("_id"), "_id", "left_anti"), cap), limits)
        if free:
            return fit_mixture(Good(design, n, cap), Mixture(*free[:2], _prior(p, free[2])))
    return Model(np.ones(N_FEATURES), np.zeros(1 + 2 * N_FEATURES))


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5).

    A null text counts as empty, repeated rows give repeated results, an empty
    table gives none, and other columns, the id among them, have no say.
    """

    def convert(batch: pa.RecordBatch) -> dict:
        score = model.score(np.array([features(t.as_py() or "") for t in batch.column(1)]))
        return {id_col: batch.column(0), "score": pa.array(score), "predicted": pa.array((score >= 0.5).astype(np.int32))}

    rows = docs.select(id_col, text_col)
    return map_batches(rows, convert, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double, predicted int")


def good_texts(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is predicted to be good."""
    return keep_rows(docs, text_col, lambda texts: (model.score(np.array([features(t or "") for t in texts])) >= 0.5).tolist())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; ``held_out`` marks those whose labels were never used."""
    docs = load_table(spark, root, "documents")
    model = train(docs, load_table(spark, root, "labels", LABELS_SCHEMA))
    return score_texts(docs, model).withColumn("held_out", held_out())
