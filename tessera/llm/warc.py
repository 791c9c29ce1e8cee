"""Web archives written in parallel, the same bytes for the same pages.

Pages are dealt to shards by ranges of their ids.  A task sorts its shard,
writes each archive under a temporary name, rolls to the next one at a given
compressed size and renames it when complete.  Readers open only what the
manifest lists, so files of lost tasks do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ids import dense_index
from tessera.session import scratch_path
from tessera.sources.tables import load_table

MANIFEST = "file string, n_records bigint, n_bytes bigint"
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
END = b"\r\n\r\n"


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response, or a revisit that has only the response's HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _uri(page_id)),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("WARC-Block-Digest", f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(url.splitlines())))
    if refers_to is not None:
        fields += [("WARC-Refers-To", _uri(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields)
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress(head.encode() + END + block + END) + gzip.flush()


def records(chunks: Iterable[bytes]) -> Iterator[tuple]:
    """The rows of ``RECORDS`` in an archive, each record checked against its digests."""
    gzip, data = zlib.decompressobj(31), bytearray()
    for chunk in chunks:
        while chunk:
            data += gzip.decompress(chunk)
            chunk = gzip.unused_data
            if gzip.eof:
                yield _parsed(bytes(data))
                gzip, data = zlib.decompressobj(31), bytearray()
    if data:
        raise ValueError("the archive ends inside a record")


def _parsed(data: bytes) -> tuple:
    head, _, rest = data.partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(END)
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    response = fields["WARC-Type"] == "response"
    if response and (hashlib.sha1(payload).digest() != digest or len(payload) != size):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its digest")
    return (_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest.hex(), fields["WARC-Type"],
            None if response else _page(fields["WARC-Refers-To"]))


def _store(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


class _Archive:
    """A file that gets its name when it is complete."""

    def __init__(self, store, path: str, attempt: int):
        self.store, self.path, self.temporary = store, path, f"{path}.{attempt}.tmp"
        self.out, self.n_records, self.n_bytes = store.open_output_stream(self.temporary, compression=None), 0, 0

    def add(self, data: bytes) -> None:
        self.out.write(data)
        self.n_records += 1
        self.n_bytes += len(data)

    def commit(self) -> dict:
        self.out.close()
        self.store.move(self.temporary, self.path)
        return {"file": [self.path.rpartition("/")[2]], "n_records": [self.n_records], "n_bytes": [self.n_bytes]}


def write_archives(pages: DataFrame, folder: str, shard_rows: int = 100_000, file_bytes: int = 1 << 28,
                   revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to ``folder``, which all executors share; return the manifest.

    Of pages with an equal payload of at least ``revisit_bytes`` bytes, the one
    with the largest id is a response and the others revisit it.  A null page
    is an empty payload.  Null ids go to the first shard and rows with equal ids
    to one shard, each row as a record; an empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(html).alias("digest"), F.length(html).alias("size"))
    large = digests.filter((F.col("size") >= revisit_bytes) & F.col("page_id").isNotNull())
    last = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    revisits = (large.join(last.filter("first < refers_to"), "digest").filter("page_id < refers_to")
                .select("page_id", "digest", "refers_to"))
    # One id per shard.  Sampled range bounds would differ from run to run.
    ordered = dense_index(pages.select("page_id").filter("page_id is not null"), [F.col("page_id")])
    bounds = np.array(sorted(r[0] for r in ordered.filter(F.col("idx") % shard_rows == 0).select("page_id").collect()),
                      dtype=np.int64)
    shards = spark.sparkContext.broadcast(bounds)

    @F.pandas_udf("int")
    def shard(ids):
        found = np.searchsorted(shards.value, ids.fillna(-(1 << 63)).to_numpy().astype(np.int64), side="right") - 1
        return type(ids)(np.maximum(found, 0).astype(np.int32))

    # A revisit's mark sorts before its page, so pages themselves are shuffled only once.
    rows = (pages.select("page_id", "url", F.col("html"), F.sha1(html).alias("digest"), F.lit(None).cast("bigint").alias("refers_to"))
            .unionByName(revisits.distinct().withColumns({"url": F.lit(None).cast("string"), "html": F.lit(None).cast("string")})))
    rows = (rows.withColumn("shard", shard("page_id")).repartitionById(max(1, len(bounds)), F.col("shard"))
            .sortWithinPartitions("page_id", "digest", F.col("refers_to").desc_nulls_last(), "url"))

    def write(batches):
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        attempt, archive, n_files, mark = TaskContext.get().taskAttemptId(), None, 0, None
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(6))):
                page_id, url, text, digest, refers_to, part = (x.as_py() for x in row)
                if refers_to is not None:
                    mark = (page_id, digest, refers_to)
                    continue
                if archive is None:
                    archive = _Archive(store, f"{root}/pages-{part:05d}-{n_files:05d}.warc.gz", attempt)
                same = mark is not None and mark[:2] == (page_id, digest)
                archive.add(record(page_id, url, (text or "").encode(), mark[2] if same else None, date))
                if archive.n_bytes >= file_bytes:
                    yield pa.RecordBatch.from_pydict(archive.commit())
                    archive, n_files = None, n_files + 1
        if archive:
            yield pa.RecordBatch.from_pydict(archive.commit())

    manifest = f"{folder}/manifest"
    rows.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that the folder's manifest lists, a file at a time and a record in memory."""
    names = [c.split(" ")[0] for c in RECORDS.split(", ")]
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")

    def read(batches):
        store, root = _store(folder)
        for batch in batches:
            for name in batch.column(0):
                with store.open_input_stream(f"{root}/{name.as_py()}", compression=None) as source:
                    found = []
                    for row in records(iter(lambda: source.read(1 << 20), b"")):
                        found.append(row)
                        if len(found) == 10_000:
                            yield _rows(found)
                            found = []
                    if found:
                        yield _rows(found)

    def _rows(found):
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)

    n = spark.sparkContext.defaultParallelism
    return files.select("file").repartition(n).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write every page to archives, 5,000 pages a shard, and read them back."""
    folder = folder or scratch_path(spark, "archives")
    pages = load_table(spark, root, "pages", "page_id bigint, url string, html string")
    write_archives(pages, folder, shard_rows=5_000)
    return read_archives(spark, folder)
