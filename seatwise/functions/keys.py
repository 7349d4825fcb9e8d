"""Column expressions over the composite flight key and the match key.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python at run time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.schema import KEY_DELIMITER, KEY_PARTS, MATCH_KEY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_part(column: str | Column, delimiter: str, n: int) -> Column:
    """The ``n``-th ``delimiter``-separated field of a string, counting from 1.

    A missing field gives ``''`` and a NULL string gives NULL.  Index 0 is
    rejected because engines disagree on it.
    """
    if n == 0:
        raise ValueError("split_part counts fields from 1; index 0 is undefined")
    return F.split_part(_col(column), F.lit(delimiter), F.lit(n))


def key_part_columns(column: str | Column = "key", parts=KEY_PARTS,
                     delimiter: str = KEY_DELIMITER) -> dict[str, Column]:
    """``{name: field expression}`` for each named field of a composite key."""
    return {name: split_part(column, delimiter, n) for name, n in parts}


def decode_key(df: DataFrame, column: str = "key", parts=KEY_PARTS,
               delimiter: str = KEY_DELIMITER) -> DataFrame:
    """Append the named fields of a composite key as string columns.

    The key itself is kept; fields keep leading zeros, case and spaces.
    """
    return df.withColumns(key_part_columns(column, parts, delimiter))


def key_field_count(column: str | Column = "key", delimiter: str = KEY_DELIMITER) -> Column:
    """Number of ``delimiter``-separated fields (an empty string has one)."""
    c = _col(column)
    return (F.length(c) - F.length(F.replace(c, F.lit(delimiter), F.lit(""))) + 1).cast("int")


def malformed_key(column: str | Column = "key", fields: int = 5,
                  delimiter: str = KEY_DELIMITER) -> Column:
    """True when a non-NULL key cannot be decoded cleanly.

    A clean key has exactly ``fields`` fields, none empty, none with leading
    or trailing white space, and a compartment (last field) without
    lower-case letters.  NULL keys give NULL, so a filter drops them.
    """
    c = _col(column)
    d = re.escape(delimiter)
    field = rf"[^\s{d}]([^{d}]*[^\s{d}])?"
    # (?U): white space includes no-break and other Unicode spaces.
    pattern = r"(?U)\A" + d.join([field] * fields) + r"\z"
    last = split_part(c, delimiter, fields)
    return (~c.rlike(pattern)) | last.rlike(r"\p{Ll}")


def any_null(columns: Iterable[str | Column]) -> Column:
    """True when any of the columns is NULL."""
    cols = [_col(c).isNull() for c in columns]
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def all_present(columns: Sequence[str | Column] = MATCH_KEY) -> Column:
    """True when none of the columns is NULL, i.e. the row can match."""
    return ~any_null(columns)


def case_fallback(preferred: str | Column, fallback: str | Column) -> Column:
    """The preferred value unless it is NULL, else the fallback ('' is a value).

    The same as ``CASE WHEN preferred IS NOT NULL THEN preferred ELSE fallback
    END``.
    """
    return F.coalesce(_col(preferred), _col(fallback))
