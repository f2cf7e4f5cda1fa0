"""Tables kept by a stream: each batch adds one part, and parts are merged eight at a time.

A part is a folder named by the batches whose rows it holds.  After every
eighth batch the newest eight parts are merged into one, after every
sixty-fourth the newest eight of those, and so on.  So a batch writes only its own
rows, a row is written again once per level, and readers meet few files.

A part counts once it is written whole.  A batch replayed after a stop writes its
part again; readers take one of the two.  Merged parts stay for readers that began before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quadro import session as S
from quadro.sources.storage import COMMIT_MARKER

MERGED_PARTS = 8


@dataclass(frozen=True)
class BatchParts:
    """The table under ``root``; ``newest`` reduces rows of several parts to those that count."""

    root: str
    newest: Callable[[DataFrame], DataFrame]

    def _current(self, spark: SparkSession) -> list[tuple[int, str]]:
        """First batch and folder of every part that no wider part replaces, newest first."""
        found = []
        for name, is_dir in S.list_children(spark, self.root):
            if is_dir and name.startswith("batches-"):
                first, last = map(int, name.split("-")[1:3])
                found.append((-last, first, f"{self.root}/{name}"))
        parts: list[tuple[int, str]] = []
        for last, first, path in sorted(found):
            if (not parts or -last < parts[-1][0]) and S.path_exists(spark, f"{path}/{COMMIT_MARKER}"):
                parts.append((first, path))
        return parts

    def rows(self, spark: SparkSession, since: int = 0) -> DataFrame | None:
        """All rows of the parts that begin at batch ``since`` or later, replaced ones included; None before the first part."""
        paths = [path for first, path in self._current(spark) if first >= since]
        return spark.read.parquet(*paths) if paths else None

    def read(self, spark: SparkSession, since: int = 0) -> DataFrame | None:
        """The same, reduced to the rows that count."""
        rows = self.rows(spark, since)
        return None if rows is None else self.newest(rows)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        rows.write.parquet(f"{self.root}/batches-{first}-{last}-{uuid.uuid4().hex[:8]}")

    def add(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of a batch."""
        self._write(rows, batch, batch)

    def merge(self, spark: SparkSession, batch: int) -> None:
        """Merge the newest parts if ``batch``, whose rows are stored, ends a group of batches."""
        width = 1
        while (batch + 1) % (width * MERGED_PARTS) == 0:
            width *= MERGED_PARTS
        if width > 1:
            self._write(self.read(spark, batch + 1 - width), batch + 1 - width, batch)
