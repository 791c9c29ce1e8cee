"""Phrases whose words belong together, mined from suffixes cut at four words.

The suffixes of a corpus form a tree whose nodes are phrases and whose leaf
totals are their counts.  It is built from the top.  One- and two-word prefixes
are counted first; below a prefix that is too rare no phrase can be frequent, so
only suffixes that go on from frequent ones are built at all.  They are dealt by
prefix to groups that fit in memory, longer prefixes where one has too many
suffixes, and each group's subtrees are built by themselves.

Words travel as 64-bit hashes.  Two words of one hash are noticed when words are
counted, and then another hash is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as numbers

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tasks import slices
from tessera.session import scratch_path
from tessera.sources.tables import load_table

DEPTH = 4  # words of a phrase
FILTER_BITS = 24  # of the table that tells which hashes may be frequent; its size doesn't follow the corpus
GROUP_ROWS = 250_000  # suffixes that a group holds about
SHARES = 64  # of a language's phrases that are ranked apart first
UNKNOWN = "und"

# What a byte is: part of a word, a blank between words, or the end of a piece.
WORD, BLANK, END = 0, 1, 2
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = BLANK
KIND[list(b".,;:!?\n\x0b\x0c\r")] = END
SMALL = np.arange(256, dtype=np.uint8)
SMALL[ord("A"):ord("Z") + 1] += 32


def hash_words(words: list[bytes], seed: int) -> np.ndarray:
    values = np.array([*words, None], object)[:-1]
    return pd.util.hash_array(values, hash_key=f"{seed:016d}", categorize=False).view(np.int64)


def words_of(texts: pa.Array, seed: int) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """The words of ``texts`` at once: each one's place in the vocabulary, whether it starts
    a piece, and the vocabulary with its hashes."""
    data = SMALL[np.frombuffer(b"\n".join(texts.cast(pa.binary()).drop_null().to_pylist()), np.uint8)]
    kind = KIND[data]
    inside = kind == WORD
    starts = np.flatnonzero(np.diff(inside, prepend=False) & inside)
    piece = np.cumsum(kind == END, dtype=np.int32)[starts]
    kept = np.cumsum(inside, dtype=np.int32)
    offsets = np.append(kept[starts] - 1, kept[-1:] if len(starts) else 0).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    words = words.dictionary_encode()
    return (words.indices.to_numpy(), np.diff(piece, prepend=-1) > 0, words.dictionary.cast(pa.string()),
            hash_words(words.dictionary.to_pylist(), seed))


def _by_lang(batches, seed: int) -> Iterator[tuple]:
    """``words_of`` for each language of each slice."""
    for batch in slices(batches):
        langs = batch.column(0).dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch.column(1).filter(pa.array(langs.indices.to_numpy() == i))
            yield lang, *words_of(texts, seed)


def _table(lang: str, **columns) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * n, pa.string()), **columns})


def count_words(docs: DataFrame, seed: int, least: int) -> DataFrame:
    """``lang, hash, word, last_word, n`` of words that occur ``least`` times, all others of a
    language together under a null hash.  The two words differ where a hash has several."""
    def run(batches):
        for lang, at, _, vocabulary, hashes in _by_lang(batches, seed):
            yield _table(lang, hash=hashes, word=vocabulary, n=np.bincount(at, minlength=len(vocabulary)))

    counted = (docs.mapInArrow(run, "lang string, hash bigint, word string, n bigint").groupBy("lang", "hash")
               .agg(F.min("word").alias("word"), F.max("word").alias("last_word"), F.sum("n").alias("n")))
    return (counted.groupBy("lang", F.when(F.col("n") >= least, F.col("hash")).alias("hash"))
            .agg(F.min("word").alias("word"), F.max("last_word").alias("last_word"), F.sum("n").alias("n")))


def pair_hash(first, second):
    """A hash of two neighbours from theirs, for columns and for arrays."""
    if isinstance(first, np.ndarray):
        return (first << 1) ^ second
    return F.shiftleft(first, 1).bitwiseXOR(second)


def frequent_filter(df: DataFrame, key: Column) -> Broadcast:
    """A table of ``2 ** FILTER_BITS`` bits, those of the keys set.

    The driver gets 2 MB at most.  Keys that share a bit with a frequent one only
    cost work, as exact counts decide.
    """
    bit = key.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND(F.lit(63)).cast("int"))
    blocks = (df.select(F.shiftright(bit, 6).alias("block"), one.alias("bits"))
              .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(table)


def _maybe(table: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter has the bits of ``hashes``."""
    return (table.value[(hashes >> 6) & ((1 << (FILTER_BITS - 6)) - 1)] >> (hashes & 63)) & 1 > 0


def count_pairs(docs: DataFrame, seed: int, words: Broadcast) -> DataFrame:
    """``lang, h1, h2, n`` of neighbours that may both be frequent."""
    def run(batches):
        for lang, at, starts, _, hashes in _by_lang(batches, seed):
            if len(at) < 2:
                continue
            known = _maybe(words, hashes)[at]
            both = np.flatnonzero(known[:-1] & known[1:] & ~starts[1:])
            pair, n = np.unique(at[both].astype(np.int64) << 32 | at[both + 1], return_counts=True)
            yield _table(lang, h1=hashes[pair >> 32], h2=hashes[pair & 0xFFFFFFFF], n=n)

    return (docs.mapInArrow(run, "lang string, h1 bigint, h2 bigint, n bigint")
            .groupBy("lang", "h1", "h2").agg(F.sum("n").alias("n")))


def suffixes(docs: DataFrame, seed: int, pairs: Broadcast, large: Broadcast) -> DataFrame:
    """``lang, h1, h2, h3, h4, n, large``: three or four words, cut where two neighbours are too rare.

    ``h4`` is null after a cut.  ``large`` tells whether the first two words may
    have more suffixes than a group holds.  Equal suffixes of a slice are one row.
    """
    def run(batches):
        for lang, at, starts, _, hashes in _by_lang(batches, seed):
            if len(at) < 3:
                continue
            pair = pair_hash(hashes[at[:-1]], hashes[at[1:]])
            goes_on = np.append(~starts[1:] & _maybe(pairs, pair), [False, False])
            first = np.flatnonzero(goes_on[:-2] & goes_on[1:-1])
            fourth = np.where(goes_on[first + 2], np.append(at, 0)[first + 3] + 1, 0)
            # Two numbers hold the four places in the vocabulary.
            left, right = at[first].astype(np.int64) << 32 | at[first + 1], at[first + 2].astype(np.int64) << 32 | fourth
            order = np.lexsort((right, left))
            left, right = left[order], right[order]
            heads = np.flatnonzero((np.diff(left, prepend=-1) != 0) | (np.diff(right, prepend=-1) != 0))
            n, left, right = np.diff(heads, append=len(left)), left[heads], right[heads]
            h1, h2, last = hashes[left >> 32], hashes[left & 0xFFFFFFFF], right & 0xFFFFFFFF
            yield _table(lang, h1=h1, h2=h2, h3=hashes[right >> 32], h4=pa.array(hashes[last - 1], mask=last == 0),
                         n=n, large=_maybe(large, pair_hash(h1, h2)))

    return docs.mapInArrow(run, "lang string, h1 bigint, h2 bigint, h3 bigint, h4 bigint, n bigint, large boolean")


def _subtree(group: pa.Table, least: int) -> pa.Table:
    """The nodes of three and four words over a group's suffixes, with their leaf totals."""
    langs = group.column("lang").combine_chunks().dictionary_encode()
    h1, h2, h3, h4, n, large = (group.column(c).combine_chunks() for c in ("h1", "h2", "h3", "h4", "n", "large"))
    key = [langs.indices, h1, h2, h3, h4.is_valid(), h4.fill_null(0)]
    key = [k.to_numpy(zero_copy_only=False) for k in key]
    order = np.lexsort(key[::-1])
    key = [k[order] for k in key]
    n, large = n.to_numpy()[order], large.to_numpy(zero_copy_only=False)[order]
    differs = np.logical_or.accumulate([np.append(True, k[1:] != k[:-1]) for k in key])  # by longer and longer prefixes
    nodes = []
    for words, new in ((key[1:4], differs[3]), ([*key[1:4], key[5]], differs[5])):
        heads = np.flatnonzero(new)
        total = np.add.reduceat(n, heads)
        # Three-word nodes of a large pair lie in several groups, so their totals aren't final.
        kept = (total >= least) | large[heads] if len(words) == 3 else (total >= least) & key[4][heads]
        at = heads[kept]
        values = np.stack([w[at] for w in words], axis=1)
        ends = np.arange(0, values.size + 1, len(words), dtype=np.int32)
        nodes.append(pa.table({"lang": langs.dictionary.take(pa.array(key[0][at])),
                               "words": pa.ListArray.from_arrays(ends, values.ravel()), "n": total[kept]}))
    return pa.concat_tables(nodes)


def subtrees(rows: DataFrame, least: int, n_groups: int) -> DataFrame:
    """``lang, words, n`` of the phrases of three and four words that occur ``least`` times.

    Suffixes are dealt to groups by their first two words, those of large pairs by all four.
    """
    group = F.when(F.col("large"), F.xxhash64("lang", "h1", "h2", "h3", "h4")).otherwise(F.xxhash64("lang", "h1", "h2"))
    nodes = (rows.groupBy(F.pmod(group, F.lit(n_groups)).alias("group"))
             .applyInArrow(lambda table: _subtree(table, least), "lang string, words array<bigint>, n bigint"))
    return nodes.groupBy("lang", "words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def score(phrases: DataFrame) -> DataFrame:
    """``lang, words, a, l, r, score`` of phrases of two words or more, by the cut that scores lowest.

    A phrase goes where a longer one with four fifths of its occurrences contains it.
    """
    def times(factor: int, n: str) -> Column:
        return F.lit(factor).cast("decimal(7,0)") * F.col(n).cast("decimal(20,0)")  # may pass 64 bits

    size = F.size("words")
    cuts = (phrases.filter(size > 1).select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .withColumns({"left": F.slice("words", 1, F.col("k")), "right": F.slice("words", F.col("k") + 1, DEPTH)}))
    part = phrases.select("lang", F.col("words").alias("left"), F.col("n").alias("l"))
    rest = phrases.select("lang", F.col("words").alias("right"), F.col("n").alias("r"))
    scored = (cuts.join(part, ["lang", "left"]).join(rest, ["lang", "right"])
              .withColumn("both", F.col("l").cast("decimal(20,0)") + F.col("r"))
              .withColumn("product", times(2_000_000, "a"))
              .groupBy("lang", "words", "a").agg(F.min(F.struct(F.expr("product div both").alias("score"), "k", "l", "r")).alias("cut")))
    # Parts of longer phrases: two or three words from each place on.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda i: F.slice("words", i, m))))
    covered = (phrases.filter(size > 2).select("lang", F.explode(inner).alias("words"), "n")
               .groupBy("lang", "words").agg(F.max("n").alias("longer")))
    return (scored.join(covered, ["lang", "words"], "left")
            .filter(F.col("longer").isNull() | (times(100, "longer") < times(80, "a")))
            .select("lang", "words", "a", "cut.l", "cut.r", "cut.score"))


def mine_phrases(docs: DataFrame, least: int = 30, top: int = 2000, lang_col: str = "lang", text_col: str = "text",
                 group_rows: int = GROUP_ROWS) -> DataFrame:
    """The ``top`` phrases of two to four words per language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of the language; the score is
    two million times ``a / (l + r)``, rounded down, at the cut where that is lowest.  Phrases don't cross
    punctuation or line ends; capitals A to Z are made small.  Ties go to the more frequent phrase, then to
    the first by bytes.

    A null text counts as empty and a null language as ``und``.  Repeated rows count each time; a table
    without words gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrases")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    for seed in numbers():
        counted = stored(count_words(texts, seed, least), f"words-{seed}")
        words = counted.filter(F.col("hash").isNotNull())
        if words.filter(F.col("word") != F.col("last_word")).isEmpty():
            break
    pairs = stored(count_pairs(texts, seed, frequent_filter(words, F.col("hash"))).filter(F.col("n") >= least), "pairs")
    pair = pair_hash(F.col("h1"), F.col("h2"))
    n_groups = (pairs.agg(F.sum("n")).first()[0] or 0) // group_rows + 1
    rows = suffixes(texts, seed, frequent_filter(pairs, pair), frequent_filter(pairs.filter(F.col("n") > group_rows), pair))
    phrases = stored(words.select("lang", F.array("hash").alias("words"), "n")
                     .unionByName(pairs.select("lang", F.array("h1", "h2").alias("words"), "n"))
                     .unionByName(subtrees(rows, least, n_groups)), "phrases")

    # Names are looked up only for phrases that can be among the first by their numbers.  They are ranked
    # in shares of a language before its tasks meet.
    by_lang = Window.partitionBy("lang")
    leading = score(phrases).withColumn("share", F.pmod(F.xxhash64("words"), F.lit(SHARES)))
    for among in (Window.partitionBy("lang", "share"), by_lang):
        place = F.rank().over(among.orderBy(F.desc("score"), F.desc("a")))
        leading = leading.withColumn("place", place).filter(F.col("place") <= top)
    named = (leading.select("*", F.posexplode("words").alias("i", "hash")).join(words.select("lang", "hash", "word"), ["lang", "hash"])
             .groupBy("lang", "words", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("named"))
             .withColumn("phrase", F.array_join(F.col("named.word"), " ")))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    order = by_lang.orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language of ``documents``."""
    return mine_phrases(load_table(spark, root, "documents"))
