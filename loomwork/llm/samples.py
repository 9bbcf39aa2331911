"""Training and held-out rows for models that are fitted here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 30


def bounded_sample(rows: DataFrame, limit: int, key: Column) -> DataFrame:
    """About ``limit`` rows at most, spread evenly over ``key`` by its hash; all rows if there are fewer.

    The choice depends on the key alone, so every run takes the same rows.
    """
    total = rows.count()
    if total <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_SLOTS)) < int(_SLOTS * limit / total))


def balanced_sample(rows: DataFrame, limit: int, key: Column, group: str) -> DataFrame:
    """Like :func:`bounded_sample`, but each value of ``group`` gives about the same number of rows, or all it has.

    The values are few, as labels are. Rows without one are left out.
    """
    sizes = rows.where(F.col(group).isNotNull()).groupBy(group).count().collect()
    slots = {r[0]: min(_SLOTS, _SLOTS * max(1, limit // len(sizes)) // r[1]) for r in sizes}
    if not slots:
        return rows.limit(0)
    taken = F.create_map(*(F.lit(x) for item in slots.items() for x in item))
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_SLOTS)) < F.try_element_at(taken, F.col(group)))


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id as text falls in the given one of ``folds``; an id that is null does not."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))
