"""File readers: quoting, empty strings versus nulls, JSON inference and
file labelling."""

from __future__ import annotations

import pytest

from tessera.sources.files import read_csv_typed, read_json_lines, read_lines_tagged


def test_csv_quotes_empties_and_nulls(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('TR1,"a, ""b""",,1999,2.5,AR1\nTR2,"",r,x,,AR2\nTR3,"two\nlines",r,2000,1,AR3\n')
    rows = read_csv_typed(spark, str(path), multiline=True, schema="track_id string, title string, release string, year int, "
                                            "duration float, artist_id string").orderBy("track_id").collect()
    assert [tuple(r) for r in rows] == [("TR1", 'a, "b"', None, 1999, 2.5, "AR1"),
                                        ("TR2", "", "r", None, None, "AR2"),
                                        ("TR3", "two\nlines", "r", 2000, 1.0, "AR3")]


def test_comma_space_file_keeps_blanks(spark, tmp_path):
    path = tmp_path / "boats.txt"
    path.write_text("7, Sea Otter, green\n8, Petrel, Grey\n")
    rows = read_csv_typed(spark, str(path), "bid int, bname string, color string").orderBy("bid").collect()
    assert [tuple(r) for r in rows] == [(7, " Sea Otter", " green"), (8, " Petrel", " Grey")]


def test_json_lines_infer_bigint_and_keep_dates(spark, tmp_path):
    path = tmp_path / "r.json"
    path.write_text('{"sid":5,"bid":7,"date":"2019-3-1"}\n{"sid":6}\n')
    df = read_json_lines(spark, str(path))
    assert df.dtypes == [("bid", "bigint"), ("date", "string"), ("sid", "bigint")]
    assert sorted(map(tuple, df.collect()), key=str) == sorted([(7, "2019-3-1", 5), (None, None, 6)], key=str)


def test_lines_tagged_by_file_and_unknown_file_fails(spark, tmp_path):
    (tmp_path / "A").mkdir()
    (tmp_path / "B").mkdir()
    (tmp_path / "A" / "a.txt").write_text("0,0,1\n")
    (tmp_path / "B" / "b.txt").write_text("0,1,2\n1,1,3\n")
    df = read_lines_tagged(spark, [str(tmp_path / "A"), str(tmp_path / "B")], {"/A/": "A", "/B/": "B"})
    assert sorted(map(tuple, df.collect())) == [("A", "0,0,1"), ("B", "0,1,2"), ("B", "1,1,3")]
    with pytest.raises(Exception, match="no known input"):
        read_lines_tagged(spark, str(tmp_path / "B"), {"/A/": "A"}).collect()


def test_delimited_text_one_file_per_value(spark, tmp_path):
    from tessera.sources.writers import write_delimited
    df = spark.createDataFrame([("TMAX", 2001, 1.5), ("TMAX", 2002, None), ("TMIN", 2001, -3.0)],
                               "element string, year int, mean double").repartition(3)
    out = tmp_path / "by_element"
    write_delimited(df, str(out), sep="\t", split_by=["element"], single_file=True)
    tmax = list((out / "element=TMAX").glob("part-*"))
    assert len(tmax) == 1
    assert sorted(tmax[0].read_text().splitlines()) == ["2001\t1.5", "2002\t"]
