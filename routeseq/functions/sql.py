"""SQL text for wide expressions.

Per-column expressions over hundreds of columns are built as SQL text and
parsed once by Spark: building them through individual Column calls costs
seconds of driver time per query at a thousand columns.
"""

from __future__ import annotations


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
