"""Session-level helpers: the shared work folder and Hadoop file-system access.

Jobs that must write intermediate or output tables (sinks, iterative graph
steps, versioned tables) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by every executor, so a lost
executor never takes a written table with it.  Only a local session without
that setting gets a private temporary folder, which is how tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where the folder chosen for a local session without a checkpoint folder is remembered.
LOCAL_WORK_CONF = "quadro.local.workDir"
# Whether a query's shuffle files are removed when it ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables, choosing one for a local session if needed.

    The folder is ``spark.checkpoint.dir`` when the session names one, else the
    context's checkpoint folder.  A local session with neither gets a private
    temporary folder, which also becomes its checkpoint folder; a cluster
    session with neither is refused, as a machine-local folder would not be
    seen by the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_WORK_CONF, None)
    context = spark.sparkContext
    if not root:
        jdir = context._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; jobs need a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="quadro-work-")
        spark.conf.set(LOCAL_WORK_CONF, root)
    if context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the work root for one run of a job."""
    return f"{work_root(spark)}/quadro-runs/{label}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, path: str) -> None:
    """Write an intermediate table to ``path``, which must not exist, and free the local disks of what that took.

    By default a job's shuffle files stay until the garbage collector finds
    them unused, so jobs of many steps would fill the disks with those of all steps.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_CONF, "false")
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, before)


def _jpath(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _jpath(spark, path).getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    return bool(_fs(spark, path).exists(_jpath(spark, path)))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs = _fs(spark, path)
    jp = _jpath(spark, path)
    return bool(fs.exists(jp) and fs.getFileStatus(jp).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names of the entries directly under ``path`` with an is-directory flag."""
    fs = _fs(spark, path)
    jp = _jpath(spark, path)
    if not fs.exists(jp):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(jp)]


def list_files_recursive(spark: SparkSession, path: str) -> list[str]:
    """Full paths of all files under ``path``."""
    fs = _fs(spark, path)
    jp = _jpath(spark, path)
    if not fs.exists(jp):
        return []
    it = fs.listFiles(jp, True)
    out = []
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return out


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds a data file: one outside files and folders starting with ``_`` or ``.``."""
    fs = _fs(spark, path)
    jp = _jpath(spark, path)
    if not fs.exists(jp):
        return False
    root = fs.makeQualified(jp).toString()
    files = fs.listFiles(jp, True)
    while files.hasNext():
        inside = files.next().getPath().toString()[len(root) :]
        if "/_" not in inside and "/." not in inside:
            return True
    return False


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and any missing parent folders."""
    _fs(spark, path).mkdirs(_jpath(spark, path))


def remove_empty_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made, if nothing is in it."""
    fs = _fs(spark, path)
    jp = _jpath(spark, path)
    if fs.exists(jp) and not len(fs.listStatus(jp)):
        fs.delete(jp, False)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``, creating the parent of ``dst`` if needed; True on success."""
    fs = _fs(spark, src)
    parent = _jpath(spark, dst).getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(_jpath(spark, src), _jpath(spark, dst)))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; it becomes visible whole, under its final name, at the end."""
    fs = _fs(spark, path)
    tmp = f"{path}.{uuid.uuid4().hex[:8]}.tmp"
    stream = fs.create(_jpath(spark, tmp), True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(_jpath(spark, tmp), _jpath(spark, path)):
        fs.delete(_jpath(spark, tmp), False)
        if not fs.exists(_jpath(spark, path)):
            raise OSError(f"could not publish marker {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or None when there is none."""
    fs = _fs(spark, path)
    jp = _jpath(spark, path)
    if not fs.exists(jp):
        return None
    stream = fs.open(jp)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
