"""Jobs of several steps don't fill the local disks with the shuffle files of finished steps."""

from __future__ import annotations

from quadro.llm.tables import written


def shuffle_files(spark) -> set[str]:
    """Names of the shuffle files that lie on the local disk."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
    names = set()
    while files.hasNext():
        names.add(files.next().getName())
    return {name for name in names if name.startswith("shuffle_")}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    written(spark.range(1000).repartition(4, "id"), "test-shuffle-files")
    assert shuffle_files(spark) <= before
