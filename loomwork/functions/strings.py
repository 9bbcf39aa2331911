"""String column expressions shared by the line parsers.

All of them compile to built-in Spark SQL expressions (no Python UDFs), so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java's String.trim() removes: every code point up to U+0020.
_CONTROL_OR_SPACE = "".join(map(chr, range(0x21)))
# Java's \s: space, tab, LF, VT, FF, CR.
JAVA_WHITESPACE = r"[ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c) -> Column:
    """Strip every character up to U+0020 (U+0001 included) from both ends."""
    return F.btrim(_col(c), F.lit(_CONTROL_OR_SPACE))


def remove_whitespace(c) -> Column:
    """Remove every space, tab, LF, VT, FF and CR anywhere in the text."""
    return F.regexp_replace(_col(c), JAVA_WHITESPACE, "")


def split_dropping_trailing(c, sep: str) -> Column:
    """Split on the single character ``sep``, discarding trailing empty fields.

    Spark's ``split`` keeps trailing empty fields; the classic line-splitting
    semantics used by these feeds drop them, so ``a,b,,`` has two fields.
    """
    return F.split(F.rtrim(_col(c), F.lit(sep)), re.escape(sep), -1)


def once(c: Column) -> Column:
    """The same value for ``select``, worked out once for each row.

    Spark repeats an ordinary column's expression in every later condition on it, but not a generator's output.
    """
    return F.explode(F.array(c))


def split_at_most(c, sep: str, n: int) -> Column:
    """Split on the literal ``sep`` into at most ``n`` fields; the last keeps the rest."""
    return F.split(_col(c), re.escape(sep), n)


def is_base10_int(c) -> Column:
    """True when the text is an optionally signed run of ASCII digits that fits 32 bits."""
    c = _col(c)
    return c.rlike(r"\A[+-]?[0-9]+\z") & c.try_cast("int").isNotNull()


def strict_int(c, what: str) -> Column:
    """Cast to int, failing the job with a clear message when the text is not a base-10 integer."""
    c = _col(c)
    return F.when(is_base10_int(c), c.try_cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"not a base-10 integer in {what}: "), F.coalesce(c, F.lit("NULL"))))
    ).cast("int")


def md5_bucket(text: Column, modulo: int = 10_000) -> Column:
    """Integer value of the first 8 hex digits of md5(UTF-8 text), modulo ``modulo``.

    A deterministic, partitioning-independent bucket used for keyed splits.
    """
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(modulo)


def decimal_or_null(c) -> Column:
    """Parse text as a decimal number (surrounding blanks allowed); anything else becomes NULL."""
    c = _col(c)
    t = F.trim(c)
    return F.when(t.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), t.try_cast("double"))
