"""From raw documents to piece ids for training a language model.

Each stage takes all that the one before it kept.  Between stages the documents
are written to the shared folder, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, pieces, pii, quality, simhash
from tessera.session import scratch_path
from tessera.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return quality.good_texts(docs, quality.train(docs, load_table(spark, root, "labels", quality.LABELS_SCHEMA)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group: three-word shingles, at most three differing bits."""
    return simhash.one_of_each(docs, shingle=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with a benchmark item in them."""
    return decontaminate.without_leaks(docs, load_table(spark, root, "benchmark", "item_id bigint, text string"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and secrets by their kinds; ``n_chars`` follows the text."""
    clean = pii.redact(docs, pii.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return pieces.encode_and_check(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The whole pipeline over the documents under ``root``."""
    docs = load_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
