"""Column expressions that read words from whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    ``lower`` is faster but also changes letters outside ASCII, so it serves pure ASCII texts only.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def alphanumeric_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters outside ASCII; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def spaced_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` where ``value`` is computed once, also if ``use`` reads it for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)
