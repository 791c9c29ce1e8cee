"""Exact token counts of documents of any length.

A byte-level BPE tokenizer keeps several times a text's size in memory, so a
huge document is encoded in overlapping chunks.  Two neighbouring chunks are
spliced where both have a token boundary that no text further left or right
can move; if their overlap holds none, it is widened.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.tasks import map_batches, once
from tessera.sources.tables import load_table

# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenEnds:
    """The tokenizer of a byte-level BPE ``.json`` file, giving token ends."""

    def __init__(self, file: bytes):
        import tiktoken

        spec = json.loads(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # The vocabulary writes printable bytes as themselves and the others as U+0100 onwards.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.width = np.zeros(self.encoding.n_vocab, dtype=np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.width[i] = len(token)

    def count(self, text: str) -> int:
        return len(self.encoding.encode_to_numpy(text, allowed_special="all"))

    def ends(self, data: bytes, start: int, stop: int) -> np.ndarray:
        """Byte offsets in ``data`` at which the tokens of a slice end."""
        ids = self.encoding.encode_to_numpy(data[start:stop].decode(), allowed_special="all")
        return start + np.cumsum(self.width[ids])


def _cut(data: bytes, at: int) -> int:
    """The first start of a character at or after ``at``."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return min(at, len(data))


def _stable(data: bytes, at: int) -> bool:
    """Whether the text is split at ``at`` whatever surrounds these two characters:
    a run of letters ends before anything else, and any token before white space."""
    if data[at] & 0xC0 == 0x80:
        return False
    before = data[max(0, at - 4):at].decode(errors="ignore")[-1:]
    after = data[at:at + 4].decode(errors="ignore")[:1]
    return (before.isalpha() and not after.isalpha()) or (not before.isspace() and after in " \n\t\r")


def count_spliced(tokenizer: TokenEnds, data: bytes, chunk: int, overlap: int) -> int:
    """Tokens of ``data``, holding two chunks' tokens at a time.

    ``settled`` is the last splice.  Where an overlap has no stable boundary in
    common, the left chunk is encoded again from there, further to the right.
    """
    total = settled = 0
    stop = _cut(data, chunk)
    left = tokenizer.ends(data, 0, stop)
    width = overlap
    while stop < len(data):
        start = _cut(data, max(settled, stop - width))
        right_stop = _cut(data, start + max(chunk, 2 * width))
        right = tokenizer.ends(data, start, right_stop)
        common = np.intersect1d(left, right, assume_unique=False)
        common = common[(common > max(start, settled)) & (common < stop)]
        splice = next((int(at) for at in common[::-1] if _stable(data, int(at))), None)
        if splice is None:
            width *= 2
            stop = _cut(data, stop + width)
            left = tokenizer.ends(data, settled, stop)
            continue
        total += int(np.count_nonzero((left > settled) & (left <= splice)))
        settled, left, stop, width = splice, right, right_stop, overlap
    return total + int(np.count_nonzero(left > settled))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text", chunk_bytes: int = 1 << 16, overlap_bytes: int = 1 << 10) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    Counts are those of the whole text without begin or end tokens; a special
    token's string inside a text counts as that token.  A null text counts as
    empty, repeated rows give repeated results, an empty table gives none, and
    other columns of ``docs`` are ignored.  The tokenizer file is read by the
    driver and sent to each executor once; its size is that of a vocabulary.
    """
    with open(tokenizer_file, "rb") as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())

    def convert(batch: pa.RecordBatch) -> dict:
        tokenizer = once(("token ends", tokenizer_file), lambda: TokenEnds(file.value))
        sizes, counts = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            data = text.encode()
            sizes.append(len(data))
            counts.append(tokenizer.count(text) if len(data) <= chunk_bytes
                          else count_spliced(tokenizer, data, chunk_bytes, overlap_bytes))
        return {id_col: batch.column(0), "n_bytes": pa.array(sizes, pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()),
                "over_limit": pa.array([n > limit for n in counts], pa.bool_())}

    rows = docs.select(id_col, text_col)
    return map_batches(rows, convert, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, "
                                      "n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document by the 50k byte-level BPE vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(load_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
