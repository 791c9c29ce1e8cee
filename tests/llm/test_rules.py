from __future__ import annotations

import re
from collections import Counter

import pytest

from tessera.llm.rules import BITS, POLICIES, ablation, apply_policies, mask, rule_ledger

TEXTS = [None, "", "  \n\t ", "one", "a b c a b c", "x y x y x y", "same\nsame\n\n same\nother | #", "ß 中文 é\x85z\x0bq",
         "word " * 60, " ".join(f"word{i}" for i in range(60)), " ".join(f"WORD{i}!!" for i in range(60)),
         " ".join(f"{i} | v{i}" for i in range(40)), "\n".join(["one long enough line of words here"] * 12)]


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [(i, t, i) for i, t in enumerate([*TEXTS, TEXTS[4]])]
    return rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).cache()


def test_measurements_equal_plain_counting(ledger):
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect()}
    assert got == {i: measured(t) for i, t in enumerate([*TEXTS, TEXTS[4]])}


def test_policies_read_bits_only(ledger):
    rows = apply_policies(ledger, {"base": POLICIES["base"], "v1": POLICIES["v1"]}).collect()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[9].v1 and by_id[9].failed == 0
    assert not by_id[8].base and by_id[8].failed == 1 << BITS["repeated_words"]
    assert by_id[10].base and not by_id[10].v1 and by_id[10].failed == 1 << BITS["exclamations"]
    assert by_id[11].base and not by_id[11].v1


def test_ablation_equals_counting_documents(ledger):
    rules = POLICIES["v1"]
    bits = [r.failed & mask(rules) for r in ledger.collect()]
    want = {r: (sum(bool(b >> BITS[r] & 1) for b in bits), sum(b == 1 << BITS[r] for b in bits)) for r in rules}
    assert {r.rule: (r.n_failed, r.n_only) for r in ablation(ledger, rules).collect()} == want


def test_empty_table(spark):
    assert rule_ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
