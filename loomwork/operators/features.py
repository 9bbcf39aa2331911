"""Feature transforms over dense vectors stored as ``array<double>``.

Row-local transforms (normalizing, products, expansions, DCT, binarizing,
bucketing, slicing) are plain SQL expressions, so they compile into the
scan's whole-stage-codegen span and never shuffle. Fitted scalers compute all
per-slot statistics in one aggregation (map-side partial, one row per slot
reaches the driver), then apply them as constant arrays.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.functions.vectors import literal_array


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_width(df: DataFrame, col: str) -> int:
    """Largest number of slots in ``col``."""
    w = df.agg(F.max(F.size(col))).first()[0]
    if w is None:
        raise ValueError("an empty table has no vector width")
    return int(w)


def slot_stats(df: DataFrame, col: str, width: int | None = None) -> list[dict]:
    """Per-slot ``lo, hi, max_abs, std`` (sample) and ``mean`` in one aggregation pass, ordered by slot.

    Every slot gets its own partial aggregates, so the pass neither explodes
    rows nor shuffles more than one partial row per task.
    """
    width = width if width is not None else vector_width(df, col)
    v = F.col(col)
    aggs = []
    for k in range(width):
        x = F.get(v, k)
        aggs += [F.min(x), F.max(x), F.max(F.abs(x)), F.stddev_samp(x), F.avg(x)]
    row = df.agg(*aggs).first()
    return [
        dict(zip(("slot", "lo", "hi", "max_abs", "std", "mean"), (k, *row[5 * k : 5 * k + 5])))
        for k in range(width)
    ]


def min_max_scale(df: DataFrame, col: str, out: str, lo: float = 0.0, hi: float = 1.0, width: int | None = None) -> DataFrame:
    """Rescale each slot to ``[lo, hi]``; a constant slot becomes the midpoint."""
    st = slot_stats(df, col, width)
    mins = literal_array([r["lo"] for r in st])
    rng = literal_array([r["hi"] - r["lo"] for r in st])
    expr = F.transform(
        col,
        lambda x, i: F.when(rng[i] != 0, (x - mins[i]) / rng[i] * (hi - lo) + lo).otherwise(0.5 * (hi + lo)),
    )
    return df.withColumn(out, expr)


def max_abs_scale(df: DataFrame, col: str, out: str, width: int | None = None) -> DataFrame:
    """Divide each slot by its largest absolute value (an all-zero slot stays 0)."""
    st = slot_stats(df, col, width)
    m = literal_array([r["max_abs"] for r in st])
    return df.withColumn(out, F.transform(col, lambda x, i: F.when(m[i] != 0, x / m[i]).otherwise(0.0)))


def standard_scale(df: DataFrame, col: str, out: str, width: int | None = None) -> DataFrame:
    """Divide each slot by its sample standard deviation, without centring (constant slot -> 0)."""
    st = slot_stats(df, col, width)
    s = literal_array([r["std"] if r["std"] is not None and not math.isnan(r["std"]) else 0.0 for r in st])
    return df.withColumn(out, F.transform(col, lambda x, i: F.when(s[i] != 0, x / s[i]).otherwise(0.0)))


def standardize(df: DataFrame, col: str, out: str, width: int | None = None) -> DataFrame:
    """Subtract each slot's mean and divide by its sample standard deviation (constant slot -> 0)."""
    st = slot_stats(df, col, width)
    m = literal_array([r["mean"] if r["mean"] is not None else 0.0 for r in st])
    s = literal_array([r["std"] if r["std"] is not None and not math.isnan(r["std"]) else 0.0 for r in st])
    return df.withColumn(out, F.transform(col, lambda x, i: F.when(s[i] != 0, (x - m[i]) / s[i]).otherwise(0.0)))


def inverse_dct(c, width: int) -> Column:
    """The ``width``-slot vector whose orthonormal DCT-II is the given one."""
    scale = [math.sqrt((1.0 if k == 0 else 2.0) / width) for k in range(width)]
    basis = [[scale[k] * math.cos(math.pi * (n + 0.5) * k / width) for k in range(width)] for n in range(width)]
    dot = lambda row: F.aggregate(F.zip_with(_col(c), literal_array(row), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    return F.array(*map(dot, basis))


def normalize(c, p: float) -> Column:
    """Scale the vector to unit Lp norm (p = 1, 2 or inf); a zero vector is unchanged."""
    v = _col(c)
    if math.isinf(p):
        norm = F.aggregate(v, F.lit(0.0), lambda acc, x: F.greatest(acc, F.abs(x)))
    elif p == 1:
        norm = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    elif p == 2:
        norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))
    else:
        norm = F.pow(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x), p)), 1.0 / p)
    return F.when(norm != 0, F.transform(v, lambda x: x / norm)).otherwise(v)


def elementwise_product(c, weights) -> Column:
    """Multiply slot k by ``weights[k]``."""
    w = literal_array(weights)
    return F.transform(_col(c), lambda x, i: x * w[i])


def polynomial_exponents(n_vars: int, degree: int) -> list[tuple]:
    """Exponent tuples (e1..en) with 1 <= sum <= degree, ordered by (en, ..., e1) ascending."""
    tuples = [e for e in itertools.product(range(degree + 1), repeat=n_vars) if 1 <= sum(e) <= degree]
    return sorted(tuples, key=lambda e: tuple(reversed(e)))


def polynomial_expand(c, slots: list[int], degree: int) -> Column:
    """All monomials of degree 1..``degree`` of the given slots."""
    v = _col(c)
    terms = []
    for e in polynomial_exponents(len(slots), degree):
        prod = None
        for s, k in zip(slots, e):
            for _ in range(k):
                prod = v[s] if prod is None else prod * v[s]
        terms.append(prod)
    return F.array(*terms)


def interact(scalars: list[Column], groups: list[list[Column]]) -> Column:
    """Every product of the scalars with one element of each group; the last group varies fastest."""
    out = []
    for combo in itertools.product(*groups):
        prod = None
        for x in [*scalars, *combo]:
            prod = x if prod is None else prod * x
        out.append(prod)
    return F.array(*out)


def dct(c, width: int) -> Column:
    """Orthonormal DCT-II of a ``width``-slot vector."""
    v = _col(c)
    out = []
    for k in range(width):
        s = math.sqrt(1.0 / width) if k == 0 else math.sqrt(2.0 / width)
        acc = None
        for n in range(width):
            t = v[n] * F.lit(s * math.cos(math.pi * (n + 0.5) * k / width))
            acc = t if acc is None else acc + t
        out.append(acc)
    return F.array(*out)


def binarize(c, threshold: float = 0.5) -> Column:
    """1.0 where a slot is strictly above ``threshold``, else 0.0."""
    return F.transform(_col(c), lambda x: F.when(x > threshold, 1.0).otherwise(0.0))


def bucketize(c, splits: list[float]) -> Column:
    """Bucket index over ``[s_i, s_{i+1})`` ranges; the last bucket includes its upper bound."""
    x = _col(c)
    expr = None
    last = len(splits) - 2
    for i in range(len(splits) - 1):
        lo, hi = splits[i], splits[i + 1]
        cond = (x >= lo) & ((x < hi) if i < last else (x <= hi))
        expr = F.when(cond, float(i)) if expr is None else expr.when(cond, float(i))
    return expr.cast("double")


def slot_names(width: int, prefix: str = "f") -> list[str]:
    """Default slot names ``f1``, ``f2``, ... (1-based)."""
    return [f"{prefix}{k + 1}" for k in range(width)]


def slice_vector(c, indices: list[int], names: list[str], names_of_slots: list[str]) -> Column:
    """Slots picked by position, then by name."""
    v = _col(c)
    picked = list(indices) + [names_of_slots.index(n) for n in names]
    return F.array(*[v[i] for i in picked])
