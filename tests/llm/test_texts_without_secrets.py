"""Texts in which no secret can be stay where they are while those of others are masked."""

from __future__ import annotations

import random

from quadro.llm.secret_scan import redact_secrets


def _shuffled_bytes(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
    total = 0
    while files.hasNext():
        file = files.next()
        total += file.length() if file.getName().startswith("shuffle_") else 0
    return total


def test_texts_without_a_match_are_not_shuffled(spark):
    # Texts of random numbers and a password, made up for the test.
    draw = random.Random(5)
    texts = [" ".join(str(draw.getrandbits(40)) for _ in range(400)) for _ in range(200)]
    rows = [(k, text) for k, text in enumerate(texts)] + [(7, "password = hunter22 and more"), (7, "password = x"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = [spark.conf.get(name, None) for name in names]
    for name in names:
        spark.conf.set(name, "-1")
    try:
        masked, start = redact_secrets(docs), _shuffled_bytes(spark)
        found = [(r.doc_id, r.text) for r in masked.collect()]
        assert _shuffled_bytes(spark) - start < sum(map(len, texts)) / 10
    finally:
        for name, value in zip(names, before, strict=True):
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    expected = [*rows[:-3], (7, "[secret] and more"), *rows[-2:]]
    assert sorted(found, key=str) == sorted(expected, key=str)
