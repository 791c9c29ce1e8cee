"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  Its measurement and one bit for
"failed" are stored, so a policy is only a mask over the bits: changing one, or
asking what a rule costs, never reads a text again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import load_table

# The bit of each rule; a bit is never given to another rule, so stored ledgers stay readable.
BITS = {
    "few_words": 0,
    "repeated_words": 1,
    "symbols": 2,
    "exclamations": 3,
    "duplicate_lines": 4,
    "word_length": 5,
}

# The rules that each version of the policy applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "exclamations", "duplicate_lines", "word_length"),
}


def failures() -> dict[str, Column]:
    """Per rule, whether the measured columns fail it.

    Short texts fail only ``few_words``: the ratios of a few words say little.
    """
    words = F.col("n_words")
    return {
        "few_words": words < 50,
        "repeated_words": 100 * F.col("n_repeat_words") > 50 * words,
        "symbols": 10 * F.col("n_symbols") > words,
        "exclamations": 5 * F.col("n_exclamations") > words,
        "duplicate_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "word_length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words),
    }


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << BITS[rule] for rule in rules)


def _length(text: Column) -> Column:
    return F.length(text).cast("bigint")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _windows(words: Column) -> Column:
    """The text's three-word windows as (64-bit hash, position), sorted, so equal ones are neighbours."""
    windows = F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    return F.sort_array(F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0))))


def _repeated(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more."""
    before, after = (lambda k: F.get(windows, k - 1)["hash"]), (lambda k: F.get(windows, k + 1)["hash"])
    twice = F.filter(windows, lambda x, k: x["hash"].eqNullSafe(before(k)) | x["hash"].eqNullSafe(after(k)))
    return F.size(F.array_distinct(F.flatten(F.transform(
        twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the measurements and ``failed``, a bitmask by ``BITS``.

    A word is a run of characters other than ASCII white space.  A null or
    empty text measures zero and fails ``few_words``.  Repeated rows give
    repeated results, an empty table gives none, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    measured = (
        docs.select(F.col(id_col), text.alias("text"))
        .select(id_col, "text", _words(F.col("text")).alias("words"), lines.alias("lines"))
        # A column of its own: lambdas look at neighbours, and an inlined expression would be evaluated for each.
        .select("*", _windows(F.col("words")).alias("windows"))
        .select(
            id_col,
            F.size("words").cast("bigint").alias("n_words"),
            _length(F.array_join("words", "")).alias("word_chars"),
            _length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            _repeated(F.col("windows")).cast("bigint").alias("n_repeat_words"),
            F.size("lines").cast("bigint").alias("n_lines"),
            _length(F.regexp_replace("text", r"[^!]+", "")).alias("n_exclamations"),
        )
    )
    bits = [F.when(fails, F.lit(1 << BITS[rule])).otherwise(F.lit(0)) for rule, fails in failures().items()]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("bigint"))


def apply_policies(ledger: DataFrame, policies: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """The ledger with one boolean column per policy: true where none of its rules failed."""
    return ledger.withColumns({name: F.col("failed").bitwiseAND(F.lit(mask(rules))) == 0
                               for name, rules in policies.items()})


def ablation(ledger: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """What each of a policy's rules costs: ``rule``, ``n_failed`` documents and
    ``n_only``, those that would be kept without it.

    Documents are counted per bitmask first, so at most 2^rules rows are compared.
    """
    masks = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(rules))).alias("failed"))
             .agg(F.count(F.lit(1)).alias("n")))
    bit = F.col("bit")
    return (masks.select("failed", "n", F.explode(F.create_map(
                *[F.lit(x) for rule in rules for x in (rule, 1 << BITS[rule])])).alias("rule", "bit"))
            .groupBy("rule")
            .agg(F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(bit) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("failed") == bit, F.col("n"))), F.lit(0)).alias("n_only")))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rule ledger of every document with the verdicts of the base policy and the current one."""
    ledger = rule_ledger(load_table(spark, root, "documents"))
    return (apply_policies(ledger, {"passes_base": POLICIES["base"], "kept": POLICIES["v1"]})
            .withColumn("base_failed", ~F.col("passes_base")).drop("passes_base"))
