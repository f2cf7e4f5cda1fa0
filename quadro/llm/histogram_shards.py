"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a key: a hash of the text, then a hash of the id.
Candidate boundaries are refined over a few counting passes: each pass counts
exactly how many bytes lie below every probe, and the next probes fall into the
gap that must hold the boundary.  Only the counts reach the driver.  The texts
move once, straight to their final place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.llm.tables import written

#: How far a boundary may lie from its ideal place, as a share of a piece.
TOLERANCE = 0.01
PROBES = 16
_FIRST, _END = -(2**63), 2**63
#: Keys of one text differ only in their lower half.
_TEXT = 2**32


def _count(batches: Iterator[pa.RecordBatch], probes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows and bytes between neighbouring probes, per task."""
    rows, size = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for batch in batches:
        at = np.searchsorted(probes, batch["key"].to_numpy(), "right")
        rows += np.bincount(at, minlength=len(rows))
        np.add.at(size, at, batch["size"].to_numpy())
    there = np.flatnonzero(rows)
    yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(rows[there]), pa.array(size[there])], ["gap", "n", "bytes"])


def counts_below(keyed: DataFrame, probes: list[int]) -> dict[int, tuple[int, int]]:
    """For each ascending probe, the rows and the bytes with a smaller key."""
    counted = keyed.mapInArrow(partial(_count, probes=np.array(probes, np.int64)), "gap long, n long, bytes long")
    gaps = np.zeros((len(probes) + 1, 2), np.int64)
    for gap, n, size in counted.groupBy("gap").agg(F.sum("n"), F.sum("bytes")).collect():
        gaps[gap] = n, size
    below = gaps.cumsum(0)
    return {p: (int(below[k, 0]), int(below[k, 1])) for k, p in enumerate(probes)}


def _probes(low: int, high: int) -> list[int]:
    """Evenly spaced keys strictly between two others; first keys of a text where there is more than one text between."""
    step = _TEXT if high - low > _TEXT else 1
    return sorted({k for i in range(1, PROBES + 1) if low < (k := (low + (high - low) * i // (PROBES + 1)) // step * step) < high})


def find_boundaries(keyed: DataFrame, pieces: int, tolerance: float = TOLERANCE) -> tuple[list[int], list[int]]:
    """Cut ``keyed(key, size)`` into ``pieces`` of nearly equal bytes.

    Returns the first key of each piece but the first, and the number of rows
    below each.  Equal texts stay together unless that would move a boundary
    by more than ``tolerance`` of a piece.
    """
    total_rows, total = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    known = {_FIRST: (0, 0), _END: (total_rows, total)}
    targets = [total * i / pieces for i in range(1, pieces)]
    gaps = {t: (_FIRST, _END) for t in targets}
    found: dict[float, int] = {}
    while len(found) < len(gaps):
        for target, (low, high) in gaps.items():
            nearest = min((low, high), key=lambda k: abs(known[k][1] - target))
            near = abs(known[nearest][1] - target) <= tolerance * total / pieces
            if near or known[high][0] - known[low][0] <= 1 or not _probes(low, high):
                found[target] = nearest
        probes = sorted({p for t, gap in gaps.items() if t not in found for p in _probes(*gap)})
        if probes:
            known |= counts_below(keyed, probes)
            ends = sorted(known)
            place = np.searchsorted([known[k][1] for k in ends], targets, "right")
            gaps = {t: gaps[t] if t in found else (ends[p - 1], ends[min(p, len(ends) - 1)]) for t, p in zip(targets, place, strict=True)}
    chosen = [found[t] for t in targets]
    return [min(k, _END - 1) for k in chosen], [known[k][0] for k in chosen]


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` with its ``size`` (UTF-8 bytes plus one), ``shard`` and ``slot``.

    Slots number the rows of a shard from 0 without gaps.  A null text has size
    1 and counts as equal to the empty one.  Rows that repeat both id and text
    share a key and stay in one shard.  Each shard is made of several pieces
    that different tasks sort, so no task holds a whole shard.
    """
    text_part = F.expr("shiftleft(shiftright(xxhash64(coalesce(text, '')), 32), 32)")
    key = text_part + F.expr("xxhash64(doc_id) & 4294967295")
    sized = docs.select("doc_id", "text", key.alias("key"), F.coalesce(F.octet_length("text") + 1, F.lit(1)).cast("long").alias("size"))
    per_shard = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    first_keys, below = find_boundaries(written(sized.select("key", "size"), "shard-keys"), shards * per_shard)
    boundaries, rows_below = np.array(first_keys, np.int64), np.array([0, *below])

    @F.pandas_udf("piece int, before long")
    def place(keys: pd.Series) -> pd.DataFrame:
        piece = np.searchsorted(boundaries, keys.to_numpy(), "right")
        return pd.DataFrame({"piece": piece.astype(np.int32), "before": rows_below[piece] - rows_below[piece // per_shard * per_shard]})

    placed = sized.withColumn("place", place("key")).select("*", "place.piece", "place.before")
    number = F.row_number().over(Window.partitionBy("piece").orderBy("key", "doc_id"))
    slot = F.col("before") + number - 1
    return placed.select("doc_id", "text", "size", F.floor(F.col("piece") / per_shard).cast("int").alias("shard"), slot.alias("slot"))
