"""SentencePiece encoding and decoding with bounded memory.

A lattice of pieces is walked from left to right.  Each position keeps one
backpointer, that of the best segmentation ending there.  Future pieces start
within one piece length of the current position, so as soon as all paths from
there pass through one boundary, the ids before it are final and are given out.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tasks import map_batches, once
from tessera.sources.tables import load_table

SPACE = "▁"  # how pieces write a space
SHORT = 64  # characters of a word whose ids are kept
KNOWN = 50_000  # words after which those not met since are forgotten


class Pieces:
    """The pieces of a byte-pair ``.model`` file.

    The best segmentation of such a model is the one that merging the
    best-scored pair first arrives at.  It is found by pairs alone: a sequence
    is the result of merging exactly if each two neighbours would be left as
    they are, and each position has just one piece that ends there and may
    follow the one before.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        texts = [sp.id_to_piece(i) for i in ids]
        self.id_of = {texts[i]: i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        self.score = {t: sp.get_score(i) for t, i in self.id_of.items()}
        byte_ids = {int(texts[i][1:-1], 16): i for i in ids if sp.is_byte(i)}
        self.code = {key: np.int32(i).tobytes() for key, i in
                     [*self.id_of.items(), *((b, byte_ids.get(b, sp.unk_id())) for b in range(256))]}
        self.bytes_of = [bytes([int(texts[i][1:-1], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i)
                         else texts[i].replace(SPACE, " ").encode() for i in ids]
        self.longest = max(map(len, self.id_of))
        self.matches = ahocorasick.Automaton()
        for text in filter(lambda t: len(t) > 1, self.id_of):  # where none of these ends, a character stands alone
            self.matches.add_word(text, (text, len(text)))
        self.matches.make_automaton()
        # Where no piece goes on with a space after another character, words are independent of each other.
        self.apart = apart = not any(SPACE in t.lstrip(SPACE) for t in self.id_of)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s).+")
        self.split: dict[str, tuple[str, str] | None] = {}
        self.pairs: dict[str, dict[str, bool]] = defaultdict(dict)  # whether a piece may follow another
        self.n_pairs = 0
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words known before the last ones

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts that ``piece`` is merged from, or None if merging its characters doesn't end in it.

        The best-scored pair of neighbours is merged first, the first of equals.
        """
        if piece in self.split:
            return self.split[piece]
        parts = list(piece)
        while len(parts) > 2:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not pairs:
                break
            _, i = min(pairs)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        found = self.split[piece] = (parts[0], parts[1]) if len(parts) == 2 else None
        return found

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two pieces as they are."""
        if self.n_pairs > 150_000:
            for known in self.pairs.values():
                known.clear()
            self.n_pairs = 0
        self.n_pairs += 1
        fits = self.pairs[before][piece] = self._stays_apart(before, piece)
        return fits

    def _stays_apart(self, left: str, right: str) -> bool:
        """Undo the merges on both sides of the boundary, the last one first.  A merge across
        it that scores better than the one undone would have come before that."""
        if len(right) > 1 and not self.halves(right):
            return False
        score, never, always = self.score, float("-inf"), float("inf")
        undone, undone_right = never, False
        while left:
            across = score.get(left + right, never)
            if across > undone or (undone_right and across == undone):  # of equals the first is merged
                return False
            left_score = score[left] if len(left) > 1 else always
            right_score = score[right] if len(right) > 1 else always
            if left_score == right_score == always:
                return True
            undone_right = right_score <= left_score
            if undone_right:
                undone, right = right_score, self.halves(right)[0]
            else:
                undone, left = left_score, self.halves(left)[1]
        return True

    def segments(self, text: str) -> Iterator[list[str]]:
        """The pieces of ``text``, in runs that are final."""
        last, done, committed = {0: ""}, 0, 0  # last: the piece that ends at a position
        pairs, far = self.pairs, 8 * self.longest
        for end, (piece, size) in self.matches.iter(text):
            while done < end:  # positions where no piece ends follow a character of which none is made
                done += 1
                if done not in last:
                    last[done] = text[done - 1]
            end += 1
            if end in last:
                continue
            before = last[end - size]
            fits = pairs[before].get(piece)
            if self.follows(before, piece) if fits is None else fits:
                last[end] = piece
                if end - committed > far:
                    common = self._common(last, committed, end)
                    if common > committed:
                        yield self._path(last, committed, common)
                        last = {at: p for at, p in last.items() if at >= common}
                        committed = common
        for at in range(done + 1, len(text) + 1):
            last.setdefault(at, text[at - 1])
        yield self._path(last, committed, len(text))

    def short(self, word: str) -> list[str]:
        """The pieces of a word that is too short for anything to be final before its end."""
        last: list[str | None] = ["", *[None] * len(word)]
        after: list[dict[str, bool] | None] = [self.pairs[""], *[None] * len(word)]  # what may follow the last piece
        for end, (piece, size) in self.matches.iter(word):
            end += 1
            if last[end] is None:
                at = end - size
                known = after[at]
                if known is None:  # no piece ends there, so its character stands alone
                    last[at] = word[at - 1]
                    known = after[at] = self.pairs[last[at]]
                fits = known.get(piece)
                if self.follows(last[at], piece) if fits is None else fits:
                    last[end] = piece
                    after[end] = self.pairs[piece]
        path, at = [], len(word)
        while at:
            path.append(last[at] or word[at - 1])
            at -= len(path[-1])
        return path[::-1]

    def _common(self, last: dict[int, str], start: int, stop: int) -> int:
        """The last boundary that the paths from all live positions share."""
        shared = None
        for at in range(stop - self.longest + 1, stop + 1):
            path = {at}
            while at > start:
                at -= len(last[at])
                path.add(at)
            shared = path if shared is None else shared & path
        return max(shared)

    @staticmethod
    def _path(last: dict[int, str], start: int, stop: int) -> list[str]:
        path = []
        while stop > start:
            path.append(last[stop])
            stop -= len(path[-1])
        return path[::-1]

    def _ids(self, word: str, key: str | None = None) -> bytes:
        """The ids of ``word`` as they lie in an int32 array.  Those of recent short words are kept, under ``key``."""
        if data := self.older.get(key):
            self.known[key] = data
            return data
        code, short = self.code, len(word) <= SHORT
        pieces = self.short(word) if short else [p for run in self.segments(word) for p in run]
        data = b"".join([code.get(p) or b"".join([code[b] for b in p.encode()]) for p in pieces])
        if short and key is not None:
            if len(self.known) >= KNOWN:
                self.known, self.older = {}, self.known
            self.known[key] = data
        return data

    def encode(self, text: str) -> np.ndarray:
        ids, text = self._ids, self.processor.normalize(text)
        if self.apart and text.startswith(SPACE) and SPACE * 2 not in text:
            data = [self.known.get(w) or ids(SPACE + w, w) for w in text[1:].split(SPACE)]
        else:
            data = [ids(w) for w in self.words.findall(text)]
        return np.frombuffer(b"".join(data), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        text = b"".join([self.bytes_of[i] for i in ids.tolist()]).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


def _pieces(df: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        model = df.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary
    return lambda: once(("pieces", model_file), lambda: Pieces(model.value))


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``ids``, the whole text's piece ids without begin or end.

    A null or empty text has no ids.  Repeated rows give repeated results, an
    empty table gives none, other columns are ignored.
    """
    pieces = _pieces(docs, model_file)

    def convert(batch: pa.RecordBatch) -> dict:
        rows = [pieces().encode(t.as_py() or "") for t in batch.column(1)]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return {id_col: batch.column(0), "ids": pa.ListArray.from_arrays(ends, np.concatenate(rows))}

    rows = docs.select(id_col, text_col)
    return map_batches(rows, convert, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Per row: its id and ``text``, what its piece ids spell; null ids spell an empty text."""
    pieces = _pieces(encoded, model_file)

    def convert(batch: pa.RecordBatch) -> dict:
        texts = [pieces().decode(x.values.to_numpy() if x.is_valid else np.array([], np.int32)) for x in batch.column(1)]
        return {id_col: batch.column(0), "text": pa.array(texts, pa.string())}

    rows = encoded.select(id_col, ids_col)
    return map_batches(rows, convert, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, text string")


def encode_and_check(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``encode_texts`` with ``n_ids`` and ``restored``: whether decoding gives the text back.

    It doesn't where a text has the sign that pieces use for a space.
    """
    pieces = _pieces(docs, model_file)

    def convert(batch: pa.RecordBatch) -> dict:
        texts = [t.as_py() or "" for t in batch.column(1)]
        rows = [pieces().encode(t) for t in texts]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return {id_col: batch.column(0), "ids": pa.ListArray.from_arrays(ends, np.concatenate(rows)),
                "restored": pa.array([pieces().decode(r) == t for r, t in zip(rows, texts)])}

    rows = docs.select(id_col, text_col)
    kind = rows.schema[0].dataType.simpleString()
    return (map_batches(rows, convert, f"`{id_col}` {kind}, ids array<int>, restored boolean")
            .withColumn("n_ids", F.size("ids").cast("bigint")))


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as ids of the 32k byte-pair pieces, checked by decoding them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_and_check(load_table(spark, root, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
