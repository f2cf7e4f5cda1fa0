"""Table storage: reads, appends, replacements and exports.

Two kinds of tables live under a path:

* **Append tables** (Bronze) are plain Parquet folders partitioned by load
  month.  Appends add files and never touch existing ones.
* **Replaced tables** (Silver, Gold) are rewritten whole by each run.  Every
  write goes to a fresh version folder ``_v<NNNNNN>`` beside the older ones;
  the current version is the newest one whose write committed (Spark's job
  commit leaves ``_SUCCESS``).  A reader therefore never sees a mix of two
  versions, a failed write leaves the previous version current, and a job
  never overwrites a folder it is reading.  The folder names start with ``_``
  so that a plain Parquet scan of the table root does not merge versions.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadro import session as S

log = logging.getLogger(__name__)

VERSION_PREFIX = "_v"
COMMIT_MARKER = "_SUCCESS"
# Where a stream that writes to a folder keeps its list of files; Spark then reads only those.
STREAM_LOG = "_spark_metadata"


class SchemaMismatch(ValueError):
    """An append whose columns or types differ from the stored table's."""


class EmptyInput(ValueError):
    """A load that found no input file."""


# ---------------------------------------------------------------- reading


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One or several Parquet paths read as one table."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def read_delimited(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType | None = None,
    sep: str = ";",
    encoding: str = "utf-8",
    **options: str,
) -> DataFrame:
    """Headerless delimited files as one DataFrame, fields bound by position, duplicates kept.

    All paths go to one reader, so Spark splits them into tasks together
    rather than planning one branch per file.  Without ``schema`` the columns
    are strings named ``_c0``, ``_c1``...  Reader defaults apply: extra fields
    are dropped, missing and empty ones are NULL, blank lines are skipped, and
    a backslash escapes.  An empty list of paths raises ``EmptyInput``.
    """
    paths = list(paths)
    if not paths:
        raise EmptyInput("no delimited file to read")
    reader = spark.read.options(header=False, sep=sep, encoding=encoding, unescapedQuoteHandling="STOP_AT_CLOSING_QUOTE").options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths)


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def input_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and name pattern of an input table's files, for streams: the table is one file or a folder of them."""
    folder, file = data_dir.rstrip("/"), f"{name}.parquet"
    return (f"{folder}/{file}", "*") if S.is_folder(spark, f"{folder}/{file}") else (folder, file)


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    out = []
    for name, is_dir in S.list_children(spark, root):
        if is_dir and name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            out.append((int(name[len(VERSION_PREFIX):]), name))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of a replaced table, or None if there is none."""
    root = root.rstrip("/")
    for _, name in reversed(_versions(spark, root)):
        if S.path_exists(spark, f"{root}/{name}/{COMMIT_MARKER}"):
            return f"{root}/{name}"
    return None


def table_exists(spark: SparkSession, root: str) -> bool:
    """Whether a replaced table has a committed version at ``root``."""
    return current_version(spark, root) is not None


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The current contents of a replaced table."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed table at {root}")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- replacing


def balanced_for(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows regrouped so that a partitioned write makes a few well-sized files per partition.

    Without this every task writes one file into every partition it holds
    rows of: hash-partitioned rows put every month in every task, which
    makes tasks × months small files.  The rebalance shuffle groups rows by
    the partition columns and lets adaptive execution split a large
    partition (the newest month, say) and merge small ones into files of
    the advisory size.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def _write(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    writer = balanced_for(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return that version's path."""
    spark = df.sparkSession
    root = root.rstrip("/")
    existing = _versions(spark, root)
    number = (existing[-1][0] + 1) if existing else 1
    path = f"{root}/{VERSION_PREFIX}{number:06d}"
    _write(df, path, partition_by)
    return path


def write_pending(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` beside the table at ``root`` without making it current; see ``publish_pending``."""
    path = f"{root.rstrip('/')}/_pending-{uuid.uuid4().hex[:12]}"
    _write(df, path, partition_by)
    return path


def publish_pending(spark: SparkSession, root: str, pending: str) -> str:
    """Make a completely written pending folder the table's next version (a folder rename)."""
    root = root.rstrip("/")
    existing = _versions(spark, root)
    number = (existing[-1][0] + 1) if existing else 1
    path = f"{root}/{VERSION_PREFIX}{number:06d}"
    if not S.rename(spark, pending, path):
        raise OSError(f"could not publish {pending} as {path}")
    return path


def table_overwrite(df: DataFrame, root: str) -> str:
    """Replace the whole contents of an unpartitioned table; returns the table's location."""
    write_version(df, root)
    return root.rstrip("/")


def initial_load(df: DataFrame, root: str, partition_by: str = "ano_mes") -> str:
    """Create a partitioned replaced table; refuses when a table already exists there."""
    spark = df.sparkSession
    if table_exists(spark, root):
        raise FileExistsError(f"a table already exists at {root}; upsert into it instead")
    return write_version(df, root, [partition_by])


# ---------------------------------------------------------------- appending


def _comparable(schema: T.StructType, ignore: Sequence[str] = ()) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields if f.name not in ignore}


def check_schema(incoming: T.StructType, stored: T.StructType) -> None:
    """Raise ``SchemaMismatch`` naming every column that is new, missing or retyped (order ignored)."""
    a, b = _comparable(incoming), _comparable(stored)
    problems = []
    for name in sorted(set(a) - set(b)):
        problems.append(f"unknown column '{name}' {a[name]}")
    for name in sorted(set(b) - set(a)):
        problems.append(f"missing column '{name}' {b[name]}")
    for name in sorted(set(a) & set(b)):
        if a[name] != b[name]:
            problems.append(f"column '{name}' is {a[name]}, table has {b[name]}")
    if problems:
        raise SchemaMismatch("append refused: " + "; ".join(problems))


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema of an append table, or None when nothing is stored there yet."""
    if not S.holds_data(spark, path):
        return None
    return spark.read.parquet(path).schema


def partitioned_append(df: DataFrame, path: str, partition_by: str = "ano_mes", check: bool = True, balance: bool = True) -> None:
    """Append rows to a table partitioned by ``partition_by``; creates missing partitions, rewrites nothing.

    With ``check`` the incoming schema must equal the stored one (names and
    types, order ignored); a refused batch writes nothing.  Without
    ``balance`` every task writes the rows it has, which suits one month's
    rows that are spread evenly already.  A folder that a stream writes to is
    refused, as readers would not see the appended rows.
    """
    spark = df.sparkSession
    if S.path_exists(spark, f"{path}/{STREAM_LOG}"):
        raise ValueError(f"a stream writes to {path}; append to another folder")
    if check:
        stored = stored_schema(spark, path)
        if stored is not None:
            check_schema(df.schema, stored)
    cols = [c for c in df.columns if c != partition_by] + [partition_by]
    rows = df.select(*cols)
    (balanced_for(rows, [partition_by]) if balance else rows).write.mode("append").partitionBy(partition_by).parquet(path)


def partition_path_append(df: DataFrame, table_root: str, month: str, partition_by: str = "ano_mes") -> str:
    """Append one month's rows straight into ``<root>/<col>=<month>``, as a partitioned append would lay them out.

    Every row must carry ``month``; otherwise the batch is refused and nothing
    of it is written.  Rows are checked as they are written, so the batch is
    read once; a refused row fails the job, whose files were not yet committed.
    The month stays in the path only, not in the files.
    """
    target = f"{table_root.rstrip('/')}/{partition_by}={month}"
    refusal = f"batch holds rows whose {partition_by} is not {month}; nothing written"
    own = F.when(F.col(partition_by).eqNullSafe(F.lit(month)), F.lit(True)).otherwise(F.raise_error(F.lit(refusal)).cast("boolean"))
    # The first commit protocol shows no file of a job before all its tasks are done; the second would.
    writer = df.where(own).drop(partition_by).write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "1")
    spark = df.sparkSession
    made = [folder for folder in (target, table_root) if not S.path_exists(spark, folder)]
    try:
        writer.parquet(target)
    except PySparkException as error:
        for folder in made:
            S.remove_empty_folder(spark, folder)
        if refusal in str(error):
            raise ValueError(refusal) from error
        raise
    return target


# ---------------------------------------------------------------- exports


def single_csv_sample(df: DataFrame, path: str, n: int = 500) -> str:
    """Write up to ``n`` rows as one CSV file with a header line; returns the file's path.

    The sample is cut to ``n`` rows before it reaches the single writing task,
    so that task never holds more than ``n`` rows.  NULL is written as an
    empty field; values with separators, quotes or line breaks are quoted.
    """
    (
        df.limit(n)
        .coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    spark = df.sparkSession
    parts = [p for p in S.list_files_recursive(spark, path) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file under {path}, found {len(parts)}")
    return parts[0]


def jdbc_export(
    df: DataFrame,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    num_partitions: int | None = None,
    batch_size: int = 10000,
) -> None:
    """Truncate and reload a database table, keeping its definition, grants and indexes.

    Spark's JDBC writer in overwrite mode with ``truncate`` empties an existing
    table instead of dropping it, and creates it when absent.  The load is not
    staged: readers can see a partly loaded table.  Errors are logged and
    raised to the caller.  ``num_partitions`` bounds the number of concurrent
    connections.
    """
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
    )
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            writer = writer.option(key, value)
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    try:
        writer.save()
        log.info("serving table %s reloaded", table)
    except Exception:
        log.exception("loading serving table %s failed", table)
        raise
