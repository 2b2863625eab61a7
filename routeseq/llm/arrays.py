"""Whole columns of text as flat numpy arrays, so that tasks split and hash words without a loop over characters.

A batch's texts lie end to end in one byte array.  Hashes of any byte range come
from prefix sums of a polynomial over 64-bit integers, so hashing every word of a
batch costs a few array operations.  Such hashes are weak for long, regular ranges, so
ranges of ``LONG_RANGE`` bytes or more are hashed one by one.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Texts are worked on in runs of about this many bytes, which bounds a task's memory; a longer text is a run of its own.
RUN_BYTES = 1 << 18

#: Rows that a task works on and hands back at once.
SLICE_ROWS = 1_000

#: Modulo 2^64, ranges of about this length can be made that differ and have one polynomial hash.
LONG_RANGE = 512

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data, offsets


def runs(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end, bytes, offsets from 0) of consecutive runs of texts."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, side="right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges have equal hashes."""
    size = 1 << max(18, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts >= LONG_RANGE):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


#: Spaces, tabs and line ends of ASCII part words; the letters A-Z count as a-z.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of a run, and the index of each text's first word.

    Words are separated by ASCII white space; the last array has one more entry than there are texts.
    """
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(~space[1:] & (space[:-1] | cut))
    ends = np.flatnonzero(~space[:-1] & (space[1:] | cut))
    hashes = range_hashes(_LOWER[data], starts, ends) if len(starts) else np.zeros(0, dtype=np.uint64)
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words is one shingle; a text without words has none.
    """
    for _, _, data, offsets in runs(column):
        hashes, _, _, first = words(data, offsets)
        rolled = np.zeros(len(hashes), dtype=np.uint64)
        for k in range(width):
            n = max(0, len(hashes) - k)
            rolled[:n] = mix(rolled[:n] + hashes[k:] + np.uint64(k + 1)) if n else rolled[:n]
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                total = np.uint64(b - a)
                for h in hashes[a:b]:
                    total = mix(np.array([total ^ h]))[0]
                yield np.array([total], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[s:s+n]`` for each start and size, end to end."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return values[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


def as_lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """One list per size from values that lie end to end."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def add_columns(df: DataFrame, added: str, make: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns ``added`` (a DDL string), which ``make`` computes for each batch of rows.

    A column of ``df`` with the name of an added one is replaced.
    """
    fresh = StructType.fromDDL(added)
    taken = {f.name.lower() for f in fresh}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    places = [df.columns.index(f.name) for f in kept]
    names = [f.name for f in (*kept, *fresh)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in places), *make(part)], names=names)

    return df.mapInArrow(run, StructType([*kept, *fresh]))
