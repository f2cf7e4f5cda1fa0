"""Row numbers stay with their rows, however a later scan splits the files."""

from __future__ import annotations

from pyspark.sql import functions as F

from quadro.llm.tables import numbered


def test_row_numbers_do_not_depend_on_how_files_are_split(spark, tmp_path):
    spark.range(4000).withColumn("row", F.lit("x")).repartition(8).write.parquet(str(tmp_path / "t"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows, row = numbered(spark.read.parquet(str(tmp_path / "t")))
    first = {r.id: r[row] for r in rows.select("id", row).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        again = {r.id: r[row] for r in rows.select("id", row).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert again == first and len(set(first.values())) == 4000
