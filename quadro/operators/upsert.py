"""Deduplication by key and key-based upsert (insert new keys, replace matches, delete nothing).

The upsert is written as ``source ∪ (target ⟕anti source)``, which equals a
``MERGE`` with update-all / insert-all when both sides are unique on their
keys.  Spark plans it as one shuffle of each side on the key; no side is
broadcast unless Spark itself finds it small enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.schemas import LOAD_MONTH, LOAD_TIME

SortSpec = Sequence[Column | str]


def latest_first_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """A total order that puts the newest load month first, then the newest load
    time, then every other column ascending with NULL first, so the pick is repeatable."""
    order: list[Column] = []
    if LOAD_MONTH in df.columns:
        order.append(F.col(LOAD_MONTH).desc_nulls_last())
    if LOAD_TIME in df.columns:
        order.append(F.col(LOAD_TIME).desc_nulls_last())
    rest = [c for c in df.columns if c not in keys and c not in (LOAD_MONTH, LOAD_TIME)]
    order.extend(F.col(c).asc_nulls_first() for c in rest)
    return order


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: SortSpec | None = None) -> DataFrame:
    """One row per key, NULL keys equal to each other.

    Without an order any row of a key may survive (``dropDuplicates``).  With an
    order the first row in it survives; Spark cuts each input partition down to
    its top row per key before the shuffle, so a hot key costs no more than a
    cold one after the exchange.
    """
    keys = list(keys)
    if order is None:
        return df.dropDuplicates(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_cols)
    rn = "__quadro_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def key_condition(left_alias: str, right_alias: str, keys: Sequence[str], null_safe: bool) -> Column:
    """Equality of ``keys`` between two aliased sides, ``<=>`` when ``null_safe``."""
    parts = []
    for k in keys:
        lc, rc = F.col(f"{left_alias}.{k}"), F.col(f"{right_alias}.{k}")
        parts.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    return reduce(lambda a, b: a & b, parts)


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Replace target rows whose key matches a source row, insert the other source rows, keep the rest.

    With ``null_safe=False`` keys compare with ``=``, so a NULL key matches
    nothing and a NULL-key source row is inserted beside any NULL-key target
    row.  With ``null_safe=True`` NULL matches NULL, which makes a rerun of
    the same source add no rows.  Both sides must be unique on ``keys``.
    """
    src = source.select(*target.columns)
    t, s = target.alias("t"), src.alias("s")
    kept = t.join(s, key_condition("t", "s", keys, null_safe), "left_anti")
    return src.unionByName(kept.select(*target.columns))


def upsert_newest(target: DataFrame, source: DataFrame, keys: Sequence[str], month: str = LOAD_MONTH) -> DataFrame:
    """Null-safe upsert in which the newest month wins: a source row replaces a target row
    only when its month is not older, so loading an old month late changes nothing newer.

    Both sides go through one shuffle on the key (NULL keys equal), and per key
    the row of the greatest month survives, the source's on a tie.  Nothing is
    deleted.  Both sides must be unique on ``keys``.
    """
    tag = "__from_source"
    both = target.withColumn(tag, F.lit(0)).unionByName(source.select(*target.columns).withColumn(tag, F.lit(1)))
    order = [F.col(month).desc_nulls_last(), F.col(tag).desc()]
    return dedup_by_key(both, keys, order).drop(tag)
