"""Helpers for Arrow functions that run inside tasks."""

from __future__ import annotations

import ctypes
import gc
import sys
import types
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


SLICE_BYTES = 8 << 20  # of a batch that is converted at a time, as Python needs several times a text's size


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES``, or of one row if that is larger."""
    for batch in batches:
        step = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)
        give_back_memory()


def give_back_memory() -> None:
    """Return freed memory to the system.

    Spark keeps Python workers for later tasks, and allocators keep what was
    freed, so a worker would otherwise hold the most that any task ever needed.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """``df`` through ``convert``, one small Arrow batch at a time.

    ``convert`` returns the output columns by name.  Nothing is shuffled, and a
    lost task is repeated from its input split.
    """

    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict(convert(batch))

    return df.mapInArrow(run, schema)


def keep_rows(df: DataFrame, col: str, keep: Callable[[list], list[bool]]) -> DataFrame:
    """The rows of ``df`` for whose values of ``col`` the function ``keep`` is true, all columns as they are."""
    at = df.columns.index(col)

    def run(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(keep(batch.column(at).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def replace_text(df: DataFrame, col: str, change: Callable[[str | None], str | None]) -> DataFrame:
    """``df`` with ``change`` applied to each value of the text column ``col``."""
    at = df.columns.index(col)

    def run(batches):
        for batch in slices(batches):
            yield batch.set_column(at, batch.schema.field(at), pa.array(map(change, batch.column(at).to_pylist()), batch.schema.field(at).type))

    return df.mapInArrow(run, df.schema)


def once(key: tuple, make: Callable[[], object]):
    """``make()``, kept for the life of the Python worker.

    Functions arrive anew with every task, so their own globals can't hold
    what is slow to build, such as a tokenizer.
    """
    kept = sys.modules.setdefault("_tessera_kept", types.ModuleType("_tessera_kept")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]
