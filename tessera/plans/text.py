"""Text and matrix jobs: word counts, genre counts, sparse matrix products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import matrix as mx
from tessera.operators import text as tx
from tessera.session import scratch_path
from tessera.sources.tables import load_table
from tessera.sources.writers import write_delimited


def word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count words over every document and save them as tab-separated part
    files; returns the counts read back from those files."""
    counts = tx.word_count(load_table(spark, root, "documents").select("text"), "text")
    out = out or scratch_path(spark, "word-count")
    write_delimited(counts, out, sep="\t")
    back = spark.read.text(out)
    parts = F.split(F.col("value"), "\t", 2)
    return back.select(parts[0].alias("word"), parts[1].cast("bigint").alias("n"))


def movies_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return tx.movies_per_genre(load_table(spark, root, "movies"))


def read_matrix_files(spark: SparkSession, root: str) -> DataFrame:
    return mx.label_matrix_lines(load_table(spark, root, "matrix_lines"))


def matmul(spark: SparkSession, root: str) -> DataFrame:
    cells = read_matrix_files(spark, root)
    a = cells.filter(F.col("matrix") == "A").select("i", "j", "v")
    b = cells.filter(F.col("matrix") == "B").select("i", "j", "v")
    return mx.matmul(a, b)


WORD_COUNT_SQL = r"""
WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+')) AS token
             FROM documents)
SELECT lower(regexp_replace(token, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) AS word, count(*) AS n
FROM tok GROUP BY 1
"""

MOVIES_PER_GENRE_SQL = """
SELECT genre, count(DISTINCT name) AS n FROM movies WHERE genre <> '(no genres listed)' GROUP BY genre
"""

READ_MATRIX_FILES_SQL = """
SELECT CASE WHEN contains(file_name, '/A/') THEN 'A' WHEN contains(file_name, '/B/') THEN 'B' END AS matrix,
       CAST(trim(split_part(line, ',', 1)) AS BIGINT) AS i, CAST(trim(split_part(line, ',', 2)) AS BIGINT) AS j,
       CAST(trim(split_part(line, ',', 3)) AS DOUBLE) AS v
FROM matrix_lines
"""

MATMUL_SQL = f"""
WITH cells AS ({READ_MATRIX_FILES_SQL}),
a AS (SELECT i, j, sum(v) AS v FROM cells WHERE matrix = 'A' GROUP BY i, j),
b AS (SELECT i, j, sum(v) AS v FROM cells WHERE matrix = 'B' GROUP BY i, j)
SELECT a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j HAVING sum(a.v * b.v) <> 0
"""
