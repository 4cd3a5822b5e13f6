"""Working on the bytes of many texts at once with numpy.

Hashes of byte strings are polynomials modulo 2**64 over a random table, so the
hash of any substring follows from running sums in constant time.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ..session import ship_package

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_powers = [np.ones(1, U64), np.ones(1, U64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 16)
        for k, base in enumerate((_BASE, _INVERSE)):
            row = np.full(size, base, U64)
            row[0] = 1
            _powers[k] = np.multiply.accumulate(row)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit of 64-bit values over all bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def running(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``span_hash`` reads substring hashes off them."""
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each span ``start:stop``; equal contents give equal hashes wherever they lie."""
    inverse = powers(len(sums))[1]
    return mix((sums[stop] - sums[start]) * inverse[start] + (stop - start).astype(U64))


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = 1 << 20):
    """Cut a batch into slices of at most about ``limit`` text bytes (one text at least).

    Yields the slice, its text bytes and the n + 1 offsets of its texts. A null
    text counts as empty.
    """
    text = batch.column(batch.schema.get_field_index(column))
    text = text.cast(pa.large_binary())
    if text.null_count:
        text = text.fill_null(b"")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


@lru_cache(4)
def _separators(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = b" \t\n\x0b\x0c\r"


def words(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACE):
    """Every word of every text: hash, row number, start and stop byte.

    Words are maximal runs of bytes that are not separators; they never cross texts.
    """
    inside = ~_separators(separators)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    stop = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return span_hash(running(BYTE_VALUES[data]), start, stop), row, start, stop


def ngrams(hashes: np.ndarray, row: np.ndarray, n: int):
    """Hashes and rows of all runs of ``n`` consecutive words of one text."""
    if len(hashes) < n:
        return hashes[:0], row[:0]
    stop = np.arange(n, len(hashes) + 1)
    whole = row[n - 1:] == row[:len(row) - n + 1]
    return span_hash(running(hashes), stop - n, stop)[whole], row[n - 1:][whole]


def characters(data: np.ndarray, offsets: np.ndarray):
    """Code points of UTF-8 texts, the byte where each begins (and the end), and the texts' offsets among them."""
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    at = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), out=at[1:])
    return codes, at, np.searchsorted(at, offsets)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.view(np.int64)


def map_batches(df: DataFrame, function, schema) -> DataFrame:
    """``mapInArrow`` with this package made importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def schema_with(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by ``columns``, written as in SQL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])
