"""Column-name grammar of the wide exports.

Names carry coordinates: ``L{line}_S{station}_D{n}`` is a time column and
``L{line}_S{station}_F{n}`` a measurement or category column.  Only names
matching the full pattern count; stray columns such as ``L1_S24_Dref`` are
ignored.  Names are case-sensitive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql.types import StructType

# Time columns: L<digits>_S<digits>_D<digits>, nothing else.
DATE_PATTERN = r"L([0-9]+)_S([0-9]+)_D([0-9]+)"
# Measurement and category columns: L<digits>_S<digits>_F<digits>.
FEATURE_PATTERN = r"L([0-9]+)_S([0-9]+)_F([0-9]+)"


@dataclass(frozen=True)
class CoordColumn:
    name: str
    line: int
    station: int
    ordinal: int


def coord_columns(schema: StructType, pattern: str = DATE_PATTERN) -> list[CoordColumn]:
    """Columns whose names match ``pattern``, in table order, with their coordinates.

    This reads the schema only, never the rows.  ``ordinal`` is the 0-based
    position among the matching columns.
    """
    rx = re.compile(pattern)
    out: list[CoordColumn] = []
    for field in schema.fields:
        m = rx.fullmatch(field.name)
        if m is None:
            continue
        out.append(CoordColumn(field.name, int(m.group(1)), int(m.group(2)), len(out)))
    return out


def date_columns(schema: StructType, pattern: str = DATE_PATTERN) -> list[CoordColumn]:
    return coord_columns(schema, pattern)


def feature_columns(schema: StructType, pattern: str = FEATURE_PATTERN) -> list[CoordColumn]:
    return coord_columns(schema, pattern)


def batches(items: list, size: int) -> list[list]:
    """Split a list in order into groups of ``size``."""
    if size is None or size < 1:
        raise ValueError(f"batch size must be at least 1, got {size!r}")
    return [items[i : i + size] for i in range(0, len(items), size)]
