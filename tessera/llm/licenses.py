"""Licences named or quoted in texts, found by ordered signatures.

A signature is tried only where its keyword stands.  Where findings overlap,
the stronger level wins, and at one level the finding that contains the other.
Only column expressions are used and every row is judged by itself, so nothing
is shuffled.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.signatures import LEVELS, LONGEST, Signature, signatures
from tessera.sources.tables import load_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all of ASCII but digits and small letters
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The phrases that are counted wherever they stand, whatever else is found there.
PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def _by_keyword(rules: list[Signature]) -> Column:
    """keyword -> its signatures, a constant."""
    def constant(s: Signature) -> Column:
        return F.struct(F.lit(s.order).alias("rule"), F.lit(s.level).alias("level"), F.lit(s.label).alias("label"),
                        F.lit(f"^(?:{s.regex})(?= |$)").alias("regex"))

    ordered = sorted(rules, key=lambda s: (s.keyword, s.order))
    return F.create_map(*[c for keyword, same in groupby(ordered, lambda s: s.keyword)
                          for c in (F.lit(keyword), F.array(*map(constant, same)))])


def _findings(place: Column, rules: Column) -> Column:
    """What is found at a place ``(at, words)``, words being joined by spaces."""
    def finding(rule: Column) -> Column:
        covered = F.call_function("regexp_extract", place["words"], rule["regex"], F.lit(0))
        n_words = F.when(covered == "", 0).otherwise(F.length(covered) - F.length(F.replace(covered, F.lit(" "))) + 1)
        return F.struct(place["at"].alias("start"), (place["at"] + n_words).cast("int").alias("stop"),
                        rule["rule"].alias("rule"), rule["level"].alias("level"), rule["label"].alias("label"))

    keyword = F.substring_index(place["words"], " ", 1)
    return F.filter(F.transform(F.element_at(rules, keyword), finding), lambda f: f["stop"] > f["start"])


def _beaten(finding: Column, by: Column) -> Column:
    """Whether ``by`` contains ``finding`` and is stronger: by level, then length, then order."""
    inside = (by["start"] <= finding["start"]) & (by["stop"] >= finding["stop"])
    longer = (by["stop"] - by["start"]) > (finding["stop"] - finding["start"])
    return inside & ((by["level"] < finding["level"])
                     | ((by["level"] == finding["level"]) & (longer | (by["rule"] < finding["rule"]))))


def find_licenses(docs: DataFrame, rules: list[Signature] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``found`` and ``licenses``.

    ``found`` holds all that any signature covers, by place and rule:
    ``start``, ``stop`` (words from 0, end exclusive), ``rule``, ``level``,
    ``label``.  ``licenses`` is ``found`` without what lies in a stronger
    finding; neighbours that only touch or partly overlap both stay.

    A null or empty text has no words and nothing found.  Repeated rows give
    repeated results, an empty table gives none, other columns are ignored.
    """
    rules = signatures() if rules is None else rules
    keywords, most = {s.keyword for s in rules}, len(rules)
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    words = F.array_remove(F.split(text, SEPARATORS), "")
    # Each step is a column that the next one uses twice: inlined into a lambda, it would be evaluated for each element.
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(*keywords), i)), F.isnotnull)
    near = F.transform(places, lambda i: F.struct(
        i.alias("at"), F.array_join(F.slice("words", i + 1, LONGEST), " ").alias("words")))
    known = _by_keyword(rules)
    found = F.flatten(F.transform(near, lambda place: _findings(place, known)))
    # What contains a finding starts at most LONGEST words before it, so only so many neighbours are compared.
    reach = LONGEST * min(most, 16)
    kept = F.filter("found", lambda f, k: ~F.exists(
        F.slice("found", F.greatest(k + 1 - reach, F.lit(1)), 2 * reach), lambda other: _beaten(f, other)))
    return (docs.select(F.col(id_col), words.alias("words"))
            .select(id_col, F.size("words").cast("bigint").alias("n_words"), found.alias("found"))
            .select(id_col, "n_words", "found", kept.alias("licenses")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Per document: places of the counted phrases, their labels, all labels, and a score.

    The score is that of the strongest finding: a licence's own text, a name
    with version, a name, or a mention of rights.
    """
    rules = signatures()
    counted = [s.order for s in rules if s.regex in PHRASES]
    sure = F.create_map(*[F.lit(x) for level, (_, score) in LEVELS.items() for x in (level, score)])
    labels = {name: F.transform(name, lambda f: f["label"]) for name in ("phrases", "licenses")}
    return (find_licenses(load_table(spark, root, "documents"), rules)
            .withColumn("phrases", F.filter("found", lambda f: f["rule"].isin(*counted)))
            .select("doc_id", "n_words",
                    F.size("phrases").cast("bigint").alias("n_base"),
                    F.array_min(F.transform("phrases", lambda f: f["start"])).cast("bigint").alias("first_word"),
                    F.array_max(F.transform("phrases", lambda f: f["start"])).cast("bigint").alias("last_word"),
                    F.array_join(F.array_sort(F.array_distinct(labels["phrases"])), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union(labels["phrases"], labels["licenses"])), ",").alias("labels"),
                    F.coalesce(F.array_max(F.transform("licenses", lambda f: sure[f["level"]])), F.lit(0.0)).alias("score")))
