"""How the tokens of two tokenizers overlap, and which pairs go together best.

Two tokens are linked where their bytes overlap.  A pair of ids is worth the
number of its links in the whole corpus, and each document gets the worth of
its own links.  Pairs are counted outside memory: documents are gathered into
runs of bounded size, each sorted by pair and cut by the second tokenizer's id
into compressed parts.  A part's runs are merged with a heap, which counts each
pair; as all pairs of an id are neighbours there, its best one is known as well.
The counts then return to the runs they came from.

No pair is hot: a run holds it once, with its number of links.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tasks import once, slices
from tessera.llm.tokens import TokenEnds
from tessera.session import scratch_path
from tessera.sources.tables import load_table

SPACE = "▁"  # how pieces write a space
RUN_LINKS = 4_000_000  # links after which a run is closed
RUN_DOCS = 1 << 16
DOC_BITS, ID_BITS = 20, 20  # of a link's sort key; the second id takes the rest


def pack(*columns: np.ndarray) -> bytes:
    """Non-negative integer columns, narrow and compressed."""
    import zstandard

    narrow = [c.astype(np.min_scalar_type(int(c.max()))) if len(c) else c for c in columns]
    return zstandard.compress(pickle.dumps(narrow), 1)


def unpack(data: bytes) -> list[np.ndarray]:
    import zstandard

    return [c.astype(np.int64) for c in pickle.loads(zstandard.decompress(data))]


class Tokenizers:
    """Both tokenizers, and how each id is spelled."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        import sentencepiece

        first = TokenEnds(byte_file)
        self.encode_bytes, self.byte_widths = first.encoding.encode_to_numpy, first.width
        self.pieces = sp = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        self.spelled = [bytes([int(sp.id_to_piece(i)[1:-1], 16)]) if sp.is_byte(i)
                        else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(sp.get_piece_size())]
        self.piece_widths = np.array([len(s) for s in self.spelled])
        most = max(len(self.byte_widths), len(self.spelled))
        self.digits = np.array([str(i).encode() for i in range(most)]).view(np.uint8).reshape(most, -1)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text by both; none where the pieces don't spell it."""
        none = np.array([], np.int64)
        if not text:
            return none, none
        second = self.pieces.encode(text)
        data = b" " + text.encode()
        if b"".join([self.spelled[i] for i in second]) != data:
            return none, none
        return self.encode_bytes(" " + text, disallowed_special=()).astype(np.int64), np.array(second, np.int64)

    def written(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> bytes:
        """The ids by group: ``a1,a2|b1;a3|b2,b3``."""
        if not len(a):
            return b""
        a_at = np.arange(len(a)) + np.searchsorted(b_group, a_group, "left")
        b_at = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
        rows = np.empty((len(a) + len(b), self.digits.shape[1] + 1), np.uint8)
        rows[a_at, :-1], rows[b_at, :-1] = self.digits[a], self.digits[b]
        rows[a_at, -1] = np.where(np.append(a_group[1:] != a_group[:-1], True), ord("|"), ord(","))
        rows[b_at, -1] = np.where(np.append(b_group[1:] != b_group[:-1], True), ord(";"), ord(","))
        return rows[rows != 0].tobytes()[:-1]


def link(tokenizers: Tokenizers, text: str | None) -> tuple[tuple, np.ndarray, np.ndarray]:
    """A text's measures, and the ids of each of its links."""
    a, b = tokenizers.encode(text or "")
    a_ends, b_ends = np.cumsum(tokenizers.byte_widths[a]), np.cumsum(tokenizers.piece_widths[b])
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    twice = np.diff(ends, prepend=0) == 0
    common, ends = ends[twice], ends[~twice]  # two tokens share exactly one stretch between neighbouring ends
    text_of = tokenizers.written(a, b, np.searchsorted(common, a_ends), np.searchsorted(common, b_ends))
    digest = hashlib.sha256(text_of).hexdigest() if text_of else ""
    return ((len(a), len(b), len(common), len(ends), digest),
            a[np.searchsorted(a_ends, ends)], b[np.searchsorted(b_ends, ends)])


def _part_order(n_ids: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids renumbered so that those of one part, ``id % parts``, are neighbours; and where parts start."""
    order = np.argsort(np.arange(n_ids) % parts, kind="stable")
    rank = np.empty(n_ids, np.int64)
    rank[order] = np.arange(n_ids)
    return rank, np.searchsorted(order % parts, np.arange(parts + 1))


def _run_rows(run: int, docs: list[tuple], keys: list[np.ndarray], starts: np.ndarray) -> Iterator[tuple]:
    """A run as rows ``(run, part, pairs, links)``; part -1 holds its documents."""
    yield run, -1, b"", pickle.dumps(docs)
    key = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.diff(key, prepend=-1))  # of equal links in one document
    n, key = np.diff(first, append=len(key)), key[first]
    pair = key >> DOC_BITS
    cuts = np.searchsorted(pair, starts << ID_BITS)
    for part, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        if lo < hi:
            heads = np.flatnonzero(np.diff(pair[lo:hi], prepend=-1))
            yield (run, part, pack(np.diff(pair[lo:hi][heads], prepend=0), np.add.reduceat(n[lo:hi], heads)),
                   pack(np.diff(heads, append=hi - lo), key[lo:hi] & ((1 << DOC_BITS) - 1), n[lo:hi]))


def _write_runs(docs: DataFrame, byte_file: str, piece_file: str, parts: int, path: str) -> None:
    """Encode every text once and store the runs."""
    files = []
    for name in (byte_file, piece_file):
        with open(name, "rb") as f:
            files.append(f.read())
    sent = docs.sparkSession.sparkContext.broadcast(files)  # two vocabularies

    def encode(batches):
        tokenizers = once(("tokenizers", byte_file, piece_file), lambda: Tokenizers(*sent.value))
        rank, starts = _part_order(len(tokenizers.spelled), parts)
        run = TaskContext.get().partitionId() << 32
        rows, keys, n_links = [], [np.array([], np.int64)], 0

        def closed() -> pa.RecordBatch:
            columns = zip(*_run_rows(run, rows, keys, starts))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], ["run", "part", "pairs", "links"])

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                measures, a, b = link(tokenizers, text.as_py())
                keys.append(((rank[b] << ID_BITS | a) << DOC_BITS) | len(rows))
                rows.append((doc_id, *measures))
                n_links += len(a)
                if n_links >= RUN_LINKS or len(rows) >= RUN_DOCS:
                    yield closed()
                    run, rows, keys, n_links = run + 1, [], [np.array([], np.int64)], 0
        if rows:
            yield closed()

    docs.mapInArrow(encode, "run bigint, part int, pairs binary, links binary").write.parquet(path)


def _pairs_of_run(at: int, data: bytes) -> Iterator[tuple[int, int]]:
    steps, n = unpack(data)
    return zip(np.cumsum(steps).tolist(), n.tolist())


def _merge(runs: pd.DataFrame) -> pd.DataFrame:
    """Count the pairs of one part over all its runs; each run gets back the counts of
    its own pairs, in its order, and whether they are their second id's best."""
    pairs, counts = [], []
    for pair, same in groupby(heapq.merge(*(_pairs_of_run(i, d) for i, d in enumerate(runs["pairs"]))), lambda x: x[0]):
        pairs.append(pair)
        counts.append(sum(n for _, n in same))
    pairs, counts = np.array(pairs), np.array(counts)
    second = pairs >> ID_BITS
    heads = np.flatnonzero(np.diff(second, prepend=-1))
    best = counts == np.repeat(np.maximum.reduceat(counts, heads), np.diff(heads, append=len(pairs)))
    found = [np.searchsorted(pairs, np.cumsum(unpack(d)[0])) for d in runs["pairs"]]
    return pd.DataFrame({"run": runs["run"], "part": runs["part"],
                         "counts": [pack(counts[at], best[at].astype(np.int64)) for at in found]})


def _settle(runs: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
    """A run's documents with the worth of their links."""
    counts_of = dict(zip(counted["part"], counted["counts"]))
    docs = next(pickle.loads(links) for part, links in zip(runs["part"], runs["links"]) if part < 0)
    n_best, count_sum = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    for part, links in zip(runs["part"], runs["links"]):
        if part >= 0:
            repeats, doc, n = unpack(links)
            counts, best = (np.repeat(c, repeats) for c in unpack(counts_of[part]))
            np.add.at(count_sum, doc, counts * n)
            np.add.at(n_best, doc, best * n)
    out = pd.DataFrame(docs, columns=["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    return out.assign(n_best=n_best, count_sum=count_sum)


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                     parts: int | None = None) -> DataFrame:
    """Per row of ``docs``: its id, ``n_a`` and ``n_b`` tokens by the byte-level ``.json`` and the
    piece ``.model`` file, ``n_groups`` that end at a common byte, ``n_links``, ``n_best`` (links whose
    pair is the commonest of its second id, ties included), ``count_sum`` (links of the pair in the whole
    corpus, summed over the row's links) and ``groups_sha256`` of the ids by group.

    Texts are encoded with a space before them and special tokens' strings as plain text.  A null or
    empty text, and one that the pieces can't spell, has no tokens: zeros and an empty digest.
    Repeated rows each count, an empty table gives none, other columns are ignored.

    ``parts`` splits the second ids for counting; it follows ``spark.sql.shuffle.partitions``.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "token-pairs")
    rows = docs.select(id_col, text_col)
    _write_runs(rows, byte_file, piece_file, parts, path)
    runs = spark.read.schema("run bigint, part int, pairs binary, links binary").parquet(path)
    counted = (runs.filter("part >= 0").select("run", "part", "pairs").groupBy("part")
               .applyInPandas(_merge, "run bigint, part int, counts binary"))
    kind = rows.schema[0].dataType.simpleString()
    settled = (runs.select("run", "part", "links").groupBy("run").cogroup(counted.groupBy("run")).applyInPandas(
        _settle, f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
                 "n_best bigint, count_sum bigint"))
    return settled.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_links(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Links between the 50k byte-level tokens and the 32k pieces of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(load_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
