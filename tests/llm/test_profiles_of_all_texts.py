"""Language profiles count every labelled text, however many a language has."""

from __future__ import annotations

from pyspark.sql import functions as F

from quadro.llm.rank_language import learn_profiles


def test_one_text_among_thousands_decides_a_rank(spark):
    rows = spark.range(8 * 5001).select((F.col("id") % 8).alias("k"), F.floor(F.col("id") / 8).alias("n"), F.col("id").alias("doc_id"))
    # In every language, one more text says "b" than "a".
    docs = rows.select("doc_id", F.when(F.col("n") % 2 == 0, "b").otherwise("a").alias("text"), F.concat(F.lit("l"), "k").alias("lang"))
    profiles = learn_profiles(docs)
    a, b = (int(profiles.grams.searchsorted(ord(letter))) for letter in "ab")
    assert len(profiles.languages) == 8
    assert (profiles.ranks[b] < profiles.ranks[a]).all()
