"""Benchmark passages that leaked into training texts, paraphrases included.

Windows of documents and benchmark items meet in a latent space: the leading
right singular vectors of a TF-IDF matrix of all passages, found by a randomised
decomposition whose product is formed in the pass that counts words.  Close pairs are then checked
word by word, by their longest common subsequence and the item's answer.
Windows have the item's length and start at every word; only those are left out
that have too few of the item's rare words to pass the check by words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tasks import keep_rows, map_batches
from tessera.sources.tables import load_table

WORD = re.compile(r"\w+")
STOP = object()
FAR = 0.6  # least share of an item's words that a leak has in order
MARGIN = 12  # words on each side of a window that are checked with it, as a paraphrase may be longer
PIECE = 1 << 15  # words searched for items at once


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def common_length(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, a whole row of the table per machine operation."""
    where: dict[str, int] = {}
    for i, w in enumerate(a):
        where[w] = where.get(w, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for w in b:
        hits = row & where.get(w, 0)
        row = ((row + hits) | (row - hits)) & full
    return len(a) - row.bit_count()


@dataclass
class Items:
    """A block of benchmark items with the vectors to find them by."""

    ids: list[int]
    words: list[list[str]]
    term: dict[str, int]  # from 1; 0 is any other word
    idf: np.ndarray
    latent: np.ndarray | None = None  # terms x dimensions, weighted by idf
    units: np.ndarray | None = None  # items x dimensions, each of length 1
    rare: tuple[np.ndarray, np.ndarray] | None = None  # by term: where its items begin in the second array
    least: np.ndarray | None = None  # by item: how many of its rare words any leak has
    phrases: dict[str, list[tuple[list[str], int]]] = field(default_factory=dict)  # short items by their first word

    def terms(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.term.get, words, repeat(0)), dtype=np.int64, count=len(words))


def _product(texts: list[np.ndarray], weights: np.ndarray, start: np.ndarray, passage_words: int) -> np.ndarray:
    """A'(A start), where A has a row per passage of the ``texts`` (arrays of terms) with the weights of its terms."""
    weighted, squares = weights[:, None] * start, weights**2
    total = np.zeros(start.shape)
    passage = np.cumsum(np.concatenate([np.arange(len(t)) % passage_words == 0 for t in texts])) - 1
    terms = np.concatenate(texts)
    for at in range(0, len(terms), PIECE):
        part, rows = terms[at:at + PIECE], passage[at:at + PIECE] - passage[at]
        counts = np.bincount(rows * len(weights) + part, minlength=(rows[-1] + 1) * len(weights)).reshape(-1, len(weights)).astype(np.float32)
        image = counts @ weighted / np.maximum(np.bincount(rows, squares[part]), 1e-9)[:, None]
        total += counts.T @ image.astype(np.float32)
    return total * weights[:, None]


def _statistics(docs: DataFrame, term: dict[str, int], weights: np.ndarray, start: np.ndarray,
                passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed inverse document frequencies of a block's terms and ``_product``, both over all of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((term, weights, start))  # terms of a block x dimensions

    def count(batches):
        term, weights, start = shared.value
        seen, total = np.zeros(len(weights), dtype=np.int64), np.zeros(start.shape)
        n, group, n_words = 0, [], 0
        for text in chain((t for batch in batches for t in batch.column(0)), [STOP]):
            if text is not STOP:
                words = words_of(text.as_py())
                group.append(np.fromiter(map(term.get, words, repeat(0)), dtype=np.int64, count=len(words)))
                seen[np.unique(group[-1])] += 1
                n, n_words = n + 1, n_words + len(words)
            if n_words >= PIECE or (text is STOP and n_words):
                total += _product(group, weights, start, passage_words)
                group, n_words = [], 0
        seen[0] = n
        at = np.flatnonzero(seen)
        for i in range(0, len(at), 4096):
            rows = at[i:i + 4096]
            yield pa.RecordBatch.from_pydict({"term": pa.array(rows), "n": pa.array(seen[rows]),
                                              "v": pa.array(list(total[rows]), pa.list_(pa.float64()))})

    sums = [F.sum(F.col("v")[j]).alias(str(j)) for j in range(start.shape[1])]
    counts, product = np.zeros(len(weights)), np.zeros(start.shape)
    for r in docs.mapInArrow(count, "term bigint, n bigint, v array<double>").groupBy("term").agg(F.sum("n"), *sums).toLocalIterator():
        counts[r[0]], product[r[0]] = r[1], r[2:]
    idf = np.log((counts[0] + 1) / (counts + 1)) + 0.1
    idf[0] = 0
    return idf, product


def singular_vectors(product: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors and values of a matrix A, from ``product`` = A'(A ``start``) for a random ``start``."""
    basis, r = np.linalg.qr(start)
    image = np.linalg.solve(r.T, product.T).T
    values, rotation = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
    least = 1e-7 * values.max() + 1e-12
    vectors, roots, _ = np.linalg.svd(image @ rotation / np.sqrt(np.maximum(values, least)), full_matrices=False)
    return vectors, roots


def prepare(docs: DataFrame, items: list[tuple[int, list[str]]], dimensions: int, passage_words: int = 64, least_words: int = 8) -> Items:
    """Term statistics and a latent space, both of all ``docs``; the items' own passages count for the space too.

    Passages are first weighted by how rare their terms are among the items, as
    ``docs`` are read once; the product is then brought to the weights of ``docs``.

    Items of fewer than ``least_words`` words need neither, as only exact copies count.
    """
    phrases: dict[str, list[tuple[list[str], int]]] = {}
    for i, ws in items:
        if len(ws) < least_words:
            phrases.setdefault(ws[0], []).append((ws, i))
    items = [(i, ws) for i, ws in items if len(ws) >= least_words]
    if not items:
        return Items([], [], {}, np.zeros(1), phrases=phrases)
    term = {w: i + 1 for i, w in enumerate(sorted({w for _, ws in items for w in ws}))}
    block = Items([i for i, _ in items], [ws for _, ws in items], term, np.zeros(len(term) + 1), phrases=phrases)
    own = [block.terms(ws) for ws in block.words]
    weights = np.log((len(own) + 1) / (np.bincount(np.concatenate([np.unique(t) for t in own]), minlength=len(term) + 1) + 1)) + 0.1
    weights[0] = 0
    weights = weights.astype(np.float32)
    start = np.random.default_rng(7).standard_normal((len(weights), min(dimensions, len(term)))).astype(np.float32)
    block.idf, product = _statistics(docs, term, weights, start, passage_words)
    product += _product(own, weights, start, passage_words)
    scale = (block.idf[1:] / weights[1:])[:, None]
    vectors, values = singular_vectors(product[1:] * scale, start[1:] / scale)
    vectors = np.vstack([np.zeros((1, vectors.shape[1])), vectors])
    # Divided by the singular values, else what all texts of a language share would outweigh the rest.
    block.latent = (block.idf[:, None] * vectors / np.maximum(values, 1e-3 * values.max() + 1e-9)).astype(np.float32)
    v = np.array([block.latent[block.terms(ws)].sum(axis=0) for ws in block.words])
    block.units = v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)
    block.rare, block.least = _rare_words(block)
    return block


def _rare_words(items: Items) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """``rare`` and ``least`` of the items.

    A leak has at least ``need`` of an item's ``n`` words, so of any
    ``n - need + least`` of them it has ``least``.
    """
    pairs, least = set(), []
    for i, ws in enumerate(items.words):
        need = math.ceil(FAR * len(ws) - 1e-9)
        least.append(-(-need // 4))
        terms = items.terms(ws)
        rarest = np.argsort(-items.idf[terms], kind="stable")[:len(ws) - need + least[-1]]
        pairs.update((t, i) for t in terms[rarest].tolist())
    term, item = np.array(sorted(pairs)).T
    return (np.searchsorted(term, np.arange(len(items.idf) + 1)), item), np.array(least)


def _spans(terms: np.ndarray, doc: np.ndarray, ends: np.ndarray, items: Items) -> Iterator[tuple[int, int, int]]:
    """Item number, first and last start of the windows that have, with their margins, enough of the item's rare words."""
    begin, owner = items.rare
    size = np.array([len(ws) for ws in items.words])
    reach = size + 2 * MARGIN
    for piece in range(0, len(terms), PIECE):
        part = terms[piece:piece + PIECE + int(reach.max())]
        n = begin[part + 1] - begin[part]
        at = np.repeat(np.arange(piece, piece + len(part)), n)
        item = owner[np.arange(len(at)) + np.repeat(begin[part] - np.cumsum(n) + n, n)]
        order = np.argsort(item, kind="stable")
        at, item = at[order], item[order]
        # A run of hits is long enough if its last one is of the same item and text, and near.
        last = np.arange(len(at)) + items.least[item] - 1
        there = np.flatnonzero(last < len(at))
        last = last[there]
        there, last = (x[(item[last] == item[there]) & (doc[at[last]] == doc[at[there]]) & (at[last] - at[there] < reach[item[there]])]
                       for x in (there, last))
        i, text = item[there], doc[at[there]]
        begins = np.where(text > 0, ends[text - 1], 0)
        latest = np.maximum(begins, ends[text] - size[i])
        low = np.clip(at[last] - reach[i] + 1 + MARGIN, begins, latest)
        high = np.clip(at[there] + MARGIN, begins, latest)
        new = np.flatnonzero(np.r_[True, (i[1:] != i[:-1]) | (text[1:] != text[:-1]) | (low[1:] > high[:-1] + 1)][:len(i)])
        yield from zip(i[new].tolist(), low[new].tolist(), high[np.r_[new[1:], len(i)][:len(new)] - 1].tolist())


def _close_starts(terms: np.ndarray, size: int, n_starts: int, latent: np.ndarray, unit: np.ndarray, cosine: float) -> list[int]:
    """Starts of the windows of ``size`` words that are close to an item's vector."""
    total = np.cumsum(np.vstack([np.zeros((1, latent.shape[1])), latent[terms]]), axis=0, dtype=np.float64)
    first = np.arange(n_starts)
    windows = total[np.minimum(first + size, len(terms))] - total[first]
    return np.flatnonzero(windows @ unit >= cosine * np.linalg.norm(windows, axis=1) - 1e-9).tolist()


def copies(docs: list[list[str]], phrases: dict[str, list[tuple[list[str], int]]]) -> dict[tuple[int, int], float]:
    """The short items that stand word by word in each text, as ``leaks`` gives them."""
    return {(n, item): 1.0 for n, ws in enumerate(docs) for at, w in enumerate(ws) if w in phrases
            for phrase, item in phrases[w] if ws[at:at + len(phrase)] == phrase}


def leaks(docs: list[list[str]], items: Items, cosine: float, near: float = 0.8, answer: int = 5) -> dict[tuple[int, int], float]:
    """(number of the text, item id): share of the item's words that the text has in order.

    A share of ``near`` is a leak.  From ``FAR`` on it is one if the answer, the
    item's last words, is there too: a paraphrase.
    """
    found = copies(docs, items.phrases) if items.phrases else {}
    if not items.ids:
        return found
    lengths = np.array([len(ws) for ws in docs], dtype=np.int64)
    ends = np.cumsum(lengths)
    doc = np.repeat(np.arange(len(docs)), lengths)
    terms = items.terms([w for ws in docs for w in ws])
    for i, low, high in _spans(terms, doc, ends, items):
        item, n = items.words[i], int(doc[low])
        key, begin = (n, items.ids[i]), low - int(ends[n] - lengths[n])
        part = terms[low:min(high + len(item), int(ends[n]))]
        for start in _close_starts(part, len(item), high - low + 1, items.latent, items.units[i], cosine):
            if found.get(key) == 1:
                break
            there = docs[n][max(0, begin + start - MARGIN):begin + start + len(item) + MARGIN]
            if sum(map(set(there).__contains__, item)) < FAR * len(item):  # no order of them can reach that share
                continue
            share = common_length(item, there) / len(item)
            if share >= near or (share >= FAR and common_length(item[-answer:], there) == min(answer, len(item))):
                found[key] = max(share, found.get(key, 0.0))
    return found


def leaks_in(texts: Iterable[str | None], items: Items, cosine: float, most_words: int = 200_000) -> dict[tuple[int, int], float]:
    """``leaks`` of any number of texts, about ``most_words`` words at a time."""
    found, group, n_words, first = {}, [], 0, 0
    for text in chain(texts, [STOP]):
        if text is not STOP:
            group.append(words_of(text))
            n_words += len(group[-1])
        if text is STOP or n_words >= most_words:
            found |= {(first + n, item): share for (n, item), share in leaks(group, items, cosine).items()}
            first, group, n_words = first + len(group), [], 0
    return found


def blocks_of_items(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int, list[str]]]]:
    """The benchmark in blocks of at most ``size`` items, each text once."""
    rows = benchmark.select("item_id", "text").dropna().distinct().orderBy("item_id", "text").toLocalIterator()
    items = ((r.item_id, ws) for r in rows if (ws := words_of(r.text)))
    while block := list(islice(items, size)):
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", dimensions: int = 64,
               cosine: float = 0.65, block_items: int = 2000, least_words: int = 8) -> DataFrame:
    """Per leaked item and document: ``id_col``, ``item_id`` and ``shared``, the
    share of the item's words that the document has in order.

    Every window of every text that has an item's length is a candidate, from
    each word on, for a block of items at a time.  Of an item of fewer than ``least_words`` words
    only an exact copy counts; one without words is left out.  Null texts count as empty, repeated rows
    give repeated results, other columns are ignored, and without documents or
    items the result is empty.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    rows = docs.select(id_col, text_col)
    schema = f"`{id_col}` {rows.schema[0].dataType.simpleString()}, item_id bigint, shared double"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in blocks_of_items(benchmark, block_items):
        result = result.union(map_batches(rows, _finder(prepare(texts, block, dimensions, least_words=least_words), rows, cosine), schema))
    return result


def _finder(items: Items, rows: DataFrame, cosine: float):
    shared = rows.sparkSession.sparkContext.broadcast(items)  # one block
    id_col = rows.columns[0]

    def convert(batch: pa.RecordBatch) -> dict:
        found = leaks_in((t.as_py() for t in batch.column(1)), shared.value, cosine)
        return {id_col: batch.column(0).take(pa.array([n for n, _ in found], pa.int64())),
                "item_id": pa.array([item for _, item in found], pa.int64()), "shared": pa.array([*found.values()], pa.float64())}

    return convert


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", dimensions: int = 64, cosine: float = 0.65,
                  block_items: int = 2000, least_words: int = 8) -> DataFrame:
    """The rows of ``docs`` whose text has no item of ``benchmark``, by the rules of ``find_leaks``."""
    texts, kept = docs.select(F.col(text_col).alias("text")), docs
    for block in blocks_of_items(benchmark, block_items):
        shared = docs.sparkSession.sparkContext.broadcast(prepare(texts, block, dimensions, least_words=least_words))
        kept = keep_rows(kept, text_col, _clean(shared, cosine))
    return kept


def _clean(shared, cosine: float):
    def clean(texts: list) -> list[bool]:
        leaked = {n for n, _ in leaks_in(texts, shared.value, cosine)}
        return [n not in leaked for n in range(len(texts))]

    return clean


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(load_table(spark, root, "documents"), load_table(spark, root, "benchmark", "item_id bigint, text string"))
