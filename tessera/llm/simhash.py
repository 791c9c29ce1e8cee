"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

Fingerprints within a few bits of each other are linked.  Each table keeps the
bits that one mask selects; the masks are built so that every pair within the
radius agrees on all selected bits of some table.  No pair is missed, and the
tables are joined on exact keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tasks import map_batches
from tessera.session import scratch_path
from tessera.sources.tables import load_table


def fingerprint(text: str, shingle: int, seed: int = 42) -> int:
    """The text's 64-bit SimHash: a bit is set if it is set in over half of the
    shingles' hashes, repeats included.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  Fewer words than a shingle make one shingle; none give zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *stops[:n - 1].tolist()]
    ends = (stops[min(shingle, len(words)) - 1:] - 1).tolist()
    digest, view = xxhash.xxh64_intdigest, memoryview(joined)
    hashes = np.fromiter((digest(view[a:b], seed) for a, b in zip(starts, ends)), dtype="<u8", count=n)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 4096):
        counts += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id_col`` and ``fp``, the fingerprint as a signed long."""

    def convert(batch: pa.RecordBatch) -> dict:
        fps = np.fromiter((fingerprint(t.as_py() or "", shingle) for t in batch.column(1)),
                          dtype=np.uint64, count=batch.num_rows)
        return {id_col: batch.column(0), "fp": pa.array(fps.view(np.int64))}

    rows = docs.select(id_col, text_col)
    return map_batches(rows, convert, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, fp bigint")


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """2^(radius+1) - 1 masks, such that any ``radius`` bits are all unselected by one.

    Every bit position gets a non-zero vector of radius + 1 binary digits, and
    every other such vector v selects the positions whose product with v is
    odd.  ``radius`` vectors can't span the space, so some v is orthogonal to
    all of them.  Each mask selects about half of the bits.
    """
    n = 1 << (radius + 1)
    vectors = [i % (n - 1) + 1 for i in range(bits)]
    return [sum(1 << i for i, v in enumerate(vectors) if (v & mask).bit_count() % 2) for mask in range(1, n)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _refined(mask: int, radius: int) -> list[int]:
    """Masks that cover the bits which ``mask`` leaves free, each selecting ``mask`` too."""
    free = [i for i in range(64) if not mask >> i & 1]
    return sorted({mask | sum(1 << free[i] for i in range(len(free)) if m >> i & 1)
                   for m in covering_masks(radius, len(free))})


def _forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """(value, smallest value reachable) for the values of one bucket that have a link."""
    left, links = np.sort(values.view(np.uint64)), []
    while len(left):
        root, front, left = left[0], [left[0]], left[1:]
        while front and len(left):
            near = np.bitwise_count(left ^ front.pop()) <= radius
            found, left = left[near], left[~near]
            front += list(found)
            links += [(x, root) for x in found]
    return links


def bucket_links(values: DataFrame, radius: int, most: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs of ``fp`` within ``radius`` bits.

    ``values`` are distinct fingerprints.  A bucket is compared inside one task
    if it has at most ``most`` members; a fuller one is dealt again by masks
    over its free bits.  Each time about half of those are fixed, so after three
    times fewer than 2^8 different values can meet, which ``most`` must allow.  A
    bucket of m members gives fewer than m links, not a row per pair.
    """
    if most < 256:
        raise ValueError("most must be at least 256")
    spark = values.sparkSession

    def compare(batches):
        for batch in batches:
            links = [link for members in batch.column(0) for link in _forest(members.values.to_numpy(), radius)]
            pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    masks, links = covering_masks(radius), None
    tables = F.explode(F.array(*[F.lit(_signed(m)) for m in masks]))
    dealt = values.select("fp", tables.alias("mask"))
    while True:
        dealt = dealt.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = dealt.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        shared = stored(dealt.join(sizes, ["mask", "key"]), "simhash-buckets")
        found = (shared.filter(F.col("n") <= most).groupBy("mask", "key").agg(F.collect_list("fp").alias("members"))
                 .select("members").mapInArrow(compare, "a bigint, b bigint"))
        links = found if links is None else links.union(found)
        full = shared.filter(F.col("n") > most)
        if full.isEmpty():
            return links.distinct()
        finer = {m: _refined(m, radius) for m in masks}
        masks = sorted({x for group in finer.values() for x in group})
        table = spark.createDataFrame([(_signed(m), [_signed(x) for x in group]) for m, group in finer.items()],
                                      "mask bigint, finer array<bigint>")
        dealt = (full.join(F.broadcast(table), "mask")  # at most 15^2 rows
                 .select("fp", F.explode("finer").alias("mask")).distinct())


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that a lost executor doesn't repeat its plan."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root``: every linked node with the smallest node of its component.

    Alternates two steps until nothing changes: each node sends its larger
    neighbours to the smallest one, then its smaller neighbours.  Links never
    grow in number, and a node with many neighbours is reduced by map-side minima.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("u <> v").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(
                    F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                    F.struct(F.col("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").filter("u <> v").distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of at most ``radius`` bits.

    Copies share a fingerprint and are reduced to one value before any search,
    so a group of millions of copies costs no more than one document.  A null
    text counts as empty, and all empty texts form one group.  Null ids never
    become a component's id unless it has no other.  Repeated rows give
    repeated results, an empty table gives none, other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    values = stored(prints.groupBy("fp").agg(F.min(id_col).alias("first_id")), "fingerprint-values")
    roots = components(bucket_links(values, radius)).withColumnRenamed("node", "fp")
    rooted = values.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.select("fp", "root").join(groups, "root").select("fp", "component_id")
    return (prints.join(found, "fp")
            .select(id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest id.

    Rows without an id are told apart by their text, and so are rows that share
    an id.  Of rows that repeat both, any one stays.
    """
    key = next(name for i in range(len(docs.columns) + 1) if (name := f"key{i}") not in docs.columns)
    keyed = docs.withColumn(key, F.struct(F.coalesce(F.col(id_col), F.xxhash64(text_col, F.lit("no id"))).alias("id"),
                                       F.xxhash64(text_col).alias("text")))
    groups = near_duplicates(keyed, key, text_col, shingle, radius)
    first = stored(groups.filter(F.col(key) == F.col("component_id")).groupBy(key).agg(F.count(F.lit(1)).alias("component_id")),
                   "group-firsts")
    single, repeated = first.filter("component_id = 1").select(key), first.filter("component_id > 1").select(key)
    return (keyed.join(single, key, "left_semi")
            .union(keyed.join(repeated, key, "left_semi").dropDuplicates([key])).drop(key))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(load_table(spark, root, "documents"))
