from __future__ import annotations

import glob
import hashlib
import os

import pytest

from tessera.llm.warc import read_archives, record, records, write_archives

LONG = "<p>é</p>" * 200
ROWS = [(3, "http://a/3", LONG, 1), (7, "http://a/7", LONG, 1), (5, None, LONG, 1), (2, "u", "short", 1),
        (4, "u", "short", 1), (9, "u", None, 1), (1, "u\r\nX: y", "", 1), (None, "u", LONG, 1), (6, "u", "x", 1), (6, "u", "x", 1)]
SCHEMA = "page_id bigint, url string, html string, digest int"


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, SCHEMA)
    for name in ("a", "b"):
        manifest = write_archives(pages.repartition(3), str(tmp_path / name), shard_rows=4, file_bytes=600).collect()
        assert sum(r.n_records for r in manifest) == len(ROWS)
    got = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                 for r in read_archives(spark, str(tmp_path / "a")).collect())
    want = []
    for page_id, _, html, _ in ROWS:
        data, revisit = (html or "").encode(), html == LONG and page_id in (3, 5)
        want.append((page_id or 0, len(data), hashlib.sha1(data).hexdigest(),
                     "revisit" if revisit else "response", 7 if revisit else None))
    assert got == sorted(want)
    files = [sorted(glob.glob(str(tmp_path / name / "*.warc.gz"))) for name in ("a", "b")]
    assert len(files[0]) > 3 and [os.path.basename(f) for f in files[0]] == [os.path.basename(f) for f in files[1]]
    assert all(open(a, "rb").read() == open(b, "rb").read() for a, b in zip(*files))


def test_cut_archives_are_noticed():
    data = record(1, "u", b"text", None, "1970-01-01T00:00:00Z")
    assert next(records([data[:9], data[9:]]))[0] == 1
    with pytest.raises(ValueError):
        list(records([data[:-20]]))


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
