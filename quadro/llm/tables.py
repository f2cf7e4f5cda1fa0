"""Small helpers shared by the corpus operators: written intermediate tables, groups of linked rows, hash folds."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.session import new_run_dir, write_once

#: Folders that ``written`` has made inside a ``passing_tables`` block, oldest first.
_made: ContextVar[list[str] | None] = ContextVar("_made", default=None)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so a lost executor never recomputes its lineage."""
    path = new_run_dir(df.sparkSession, label)
    write_once(df, path)
    if (made := _made.get()) is not None:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """For jobs of several steps, each ending in a written table that is all the next step reads.

    Gives a function to call after each step: it removes every table that
    ``written`` has made inside the block, except the newest.  So the shared
    folder holds one step's tables at a time; after a failure, those of the
    failed step and the result before it are still there.  A block inside
    another leaves what it kept to the outer one.
    """
    made: list[str] = []

    def remove_older() -> None:
        while len(made) > 1:
            path = spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    outer = _made.set(made)
    try:
        yield remove_older
    finally:
        _made.reset(outer)
        if (tables := _made.get()) is not None:
            tables += made


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until ``docs`` has no column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Number the rows of a table, so that repeated or null ids still tell rows apart.

    Returns the table and the name of its new column.
    The numbers are stored with the rows: how Spark splits files may change from
    one scan to the next, and a result keyed by the numbers must still fit the
    table when it is joined to it.
    """
    row = free_name(docs, "row")
    return written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows"), row


#: A key is common if more than this share of the labelled rows have it, so there are few such keys.
COMMON_SHARE = 1 / 1000


def with_labels(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` to ``labels``, which holds one row per ``key`` and, in ``members``, how many rows have it.

    The labels of common keys, under a thousand, go to every task, so their
    rows stay where they are; all other rows meet their label by a shuffle.
    ``labels`` is read several times: pass a written table.
    """
    common_from = (labels.agg(F.sum("members")).first()[0] or 0) * COMMON_SHARE
    common = F.broadcast(labels.where(F.col("members") > common_from).drop("members"))
    rare = labels.where(F.col("members") <= common_from).drop("members")
    others = rows.join(common.select(key), key, "left_anti").join(rare, key, "left")
    return rows.join(common, key).unionByName(others)


def fold_of(doc_id: Column, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds`` (a null id is in fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def linked_groups(edges: DataFrame, label: str) -> DataFrame:
    """Connected groups of the undirected graph ``edges(a, b)``: one row ``(node, root)`` per node with a link.

    ``root`` is the smallest node of the group.  Each round links every node's
    larger neighbours to its smallest one, then every node to its smallest
    neighbour ("large star, small star"), which keeps the number of edges
    within the number of nodes and settles in a few rounds, however large the
    group.  Every round is written to the shared folder.
    """
    edges = written(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), label)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(lower, "a")
        linked = small.select("a", F.col("root").alias("b")).union(small.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")))
        updated = written(linked.where("a <> b").distinct(), label)
        # Settled when every edge leads to a node that is the smallest of its group and has no edge of its own.
        if updated.join(updated.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and updated.groupBy("a").count().where("count > 1").isEmpty():
            break
        edges = updated
    roots = updated.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return updated.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
