"""Near-duplicates that are close to one of many similar documents only."""

from __future__ import annotations

from quadro.llm.shingle_join import near_duplicate_classes


def test_a_copy_of_the_original_only_is_linked_across_batches(spark, tmp_path):
    original = [f"word{k}" for k in range(204)]
    # Each edited copy lacks another stretch; the last document adds so much that only the original is close enough.
    copies = [original[: 12 * k] + original[12 * k + 6 :] for k in range(1, 13)]
    longer = original + [f"more{k}" for k in range(45)]
    texts = [" ".join(words) for words in [original, *copies, longer]]
    for part, own in enumerate((range(13), range(13, 14))):
        spark.createDataFrame([(k, texts[k]) for k in own], "doc_id long, text string").coalesce(1).write.mode("append").parquet(str(tmp_path / f"t/part={part}"))
    docs = spark.read.parquet(str(tmp_path / "t/part=0")).union(spark.read.parquet(str(tmp_path / "t/part=1")))
    assert {(r.doc_id, r.component_id) for r in near_duplicate_classes(docs).collect()} == {(k, 0) for k in range(14)}
