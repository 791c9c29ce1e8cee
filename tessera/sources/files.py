"""File readers: CSV with or without a declared schema, JSON lines, Parquet,
text lines labelled by the file they came from, and sparse-matrix triples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A string that never occurs in real data; used as the CSV null marker so that
# an empty unquoted field reads as null while a quoted empty field ("") reads
# as the empty string.
_NO_NULL_TEXT = "\u0000"


def read_csv_raw(spark: SparkSession, path: str | Sequence[str], multiline: bool = False) -> DataFrame:
    """CSV without header or schema: columns ``_c0, _c1, ...``, all strings as they stand.

    An empty unquoted field is null and ``""`` the empty string.  Line breaks in
    quoted fields need ``multiline``, with which one task reads each whole file.
    """
    return spark.read.csv(path, escape='"', multiLine=multiline, nullValue=_NO_NULL_TEXT)


def read_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: str,
                   header: bool = False, keep_empty_strings: bool = True,
                   multiline: bool = False, **options: str) -> DataFrame:
    """CSV with a declared schema.

    Fields are not trimmed, so the blank after a comma-plus-space separator
    stays part of the value.  Quotes escape by doubling (RFC 4180); quoted
    fields may hold commas and quotes.  Line breaks inside them need
    ``multiline``, with which one task reads each whole file.  A malformed number reads
    as null (permissive mode).  With ``keep_empty_strings`` an empty unquoted
    field is null and ``""`` is the empty string.
    """
    reader = spark.read.option("header", header).option("escape", '"') \
        .option("multiLine", multiline).option("mode", "PERMISSIVE")
    if keep_empty_strings:
        reader = reader.option("nullValue", _NO_NULL_TEXT)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path, schema=schema)


def read_json_lines(spark: SparkSession, path: str | Sequence[str],
                    schema: str | None = None) -> DataFrame:
    """One JSON object per line; the schema is inferred unless given
    (integers infer as bigint, strings such as unpadded dates stay text)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def tag_by_path(path_col: Column, roles: Mapping[str, str]) -> Column:
    """Label each row by the first ``roles`` key found in its file path;
    a path matching no key stops the job with an error."""
    expr = None
    for needle, role in roles.items():
        cond = path_col.contains(needle)
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    fail = F.raise_error(F.concat(F.lit("file belongs to no known input: "), path_col))
    return expr.otherwise(fail)


def read_lines_tagged(spark: SparkSession, paths: str | Sequence[str],
                      roles: Mapping[str, str]) -> DataFrame:
    """Scan text files and label each line by a substring of its file path.

    Returns ``role, line``.  Passing several paths is a union of all lines.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    return lines.select(tag_by_path(F.col("file_name"), roles).alias("role"), "line")


# One sparse-matrix cell per line: zero-based row and column, then a value in
# integer, decimal or exponent form.
COO_LINE = r"^\s*([0-9]+)\s*,\s*([0-9]+)\s*,\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s*$"


def parse_coo(line: Column) -> list[Column]:
    """``i, j, v`` columns from an ``i,j,v`` text line; a line that is not
    three such numbers stops the job with an error."""
    ok = line.rlike(COO_LINE)
    fail = F.raise_error(F.concat(F.lit("malformed matrix line: "), F.coalesce(line, F.lit("<null>"))))

    def field(idx: int, type_: str) -> Column:
        return F.when(ok, F.regexp_extract(line, COO_LINE, idx).cast(type_)).otherwise(fail)

    return [field(1, "bigint").alias("i"), field(2, "bigint").alias("j"),
            field(3, "double").alias("v")]


def read_coo(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Matrix triples from text files, one ``i,j,v`` cell per line."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(*parse_coo(F.col("value")))
