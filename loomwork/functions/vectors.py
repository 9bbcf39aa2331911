"""Helpers between Spark ML vectors and plain SQL collection columns.

Dense feature vectors travel as ``array<double>`` so row-local transforms stay
plain SQL expressions; sparse model inputs and outputs travel as ML vectors and
are exposed to users as ``map<int,double>`` (slot -> value, zeros absent).
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_to_map(c) -> Column:
    """ML vector -> ``map<int,double>`` of its non-zero slots, without densifying sparse vectors."""
    stored = F.unwrap_udt(_col(c))
    slots = F.coalesce(stored["indices"], F.transform(stored["values"], lambda _, i: i))  # a dense vector has no indices
    entries = F.filter(F.arrays_zip(slots.alias("k"), stored["values"].alias("v")), lambda e: e["v"] != 0.0)
    return F.map_from_entries(entries)


def to_vector(c) -> Column:
    """``array<double>`` -> dense ML vector, for estimators."""
    return array_to_vector(_col(c))


def to_array(c) -> Column:
    """ML vector -> ``array<double>``."""
    return vector_to_array(_col(c))


def literal_array(values) -> Column:
    """A constant ``array<double>`` built from driver-side model state of bounded size."""
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def clear_negative_zero(c) -> Column:
    """Turn -0.0 slots into 0.0 (adding 0.0 does exactly that in IEEE arithmetic)."""
    return F.transform(_col(c), lambda x: x + F.lit(0.0))
