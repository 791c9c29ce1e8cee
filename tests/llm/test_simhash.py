from __future__ import annotations

import itertools
import random

import xxhash

from tessera.llm.simhash import bucket_links, components, covering_masks, fingerprint, near_duplicates, one_of_each


def roots_of(values, radius=3):
    """Components by comparing all pairs."""
    root = {v: v for v in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= radius:
            root[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def test_every_choice_of_bits_is_left_out_by_a_mask():
    masks = covering_masks(3)
    assert len(masks) == 15 and all(25 <= m.bit_count() <= 40 for m in masks)
    for bits in itertools.combinations(range(64), 3):
        assert any(not any(m >> b & 1 for b in bits) for m in masks)


def test_fingerprint_by_its_definition():
    text = "The  cat\nsat ON the cat sat on É é\x85x"
    words = "the cat sat on the cat sat on É é\x85x".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 3) == want
    assert fingerprint("One two", 3) == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(" \n", 3) == fingerprint("", 3) == 0


def test_components_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    values = set()
    for _ in range(12):
        x = rng.getrandbits(62)
        for _ in range(40):
            values.add(x)
            x ^= sum(1 << b for b in rng.sample(range(62), rng.choice([1, 3, 4, 9])))
            x &= (1 << 62) - 1
    crowd = rng.getrandbits(48) << 14
    values |= {crowd + low for low in rng.sample(range(1 << 14), 700)}  # fills buckets, which are dealt anew
    df = spark.createDataFrame([(v,) for v in values], "fp bigint")
    want = {v: r for v, r in roots_of(sorted(values)).items() if v != r}
    assert {r.node: r.root for r in components(bucket_links(df, 3, most=256)).collect()} == want


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30000))
    rows = [(5, "a b c d", "x"), (3, "A b  c D", None), (3, "A b  c D", None), (9, None, "x"), (8, "", "x"),
            (None, "a b c d", "x"), (1, long, "x"), (2, long + " end", "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, fp string")
    got = {(r.doc_id, r.component_id) for r in near_duplicates(df).collect()}
    assert got == {(5, 3), (3, 3), (None, 3), (9, 8), (8, 8), (1, 1), (2, 1)}
    assert near_duplicates(df.limit(0)).count() == 0
    kept = one_of_each(df)
    assert kept.columns == df.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == 3 and {8, 1} < set(ids) and {3, None} & set(ids)


def test_different_texts_with_one_id_are_kept(spark):
    rows = [(1, "a b c d e"), (1, "v w x y z"), (1, "v w x y z"), (2, "A b c d e"), (3, "k l m n o")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept)) == [rows[0], rows[1], rows[4]]
