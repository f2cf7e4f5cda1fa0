"""Random keys with padding, and as the value after a name."""

from __future__ import annotations

import base64
import random

from quadro.llm.secret_scan import KINDS, find_secrets, redact_secrets


def test_padded_keys_and_values_after_a_name_are_found(spark, tmp_path):
    # All keys are made up for this test.
    rng = random.Random(5)
    padded_64 = [base64.b64encode(rng.randbytes(32)).decode() for _ in range(6)]
    padded_32 = [base64.b32encode(rng.randbytes(26)).decode() for _ in range(6)]
    plain = "kD93hfKq02LmzPqR7sTuVw8xYz"
    keys = [*padded_64, *padded_32, plain, plain, "Zk3vQ9xT1mBw7RpLc5=="]
    before = [""] * 12 + ["auth=", "https://example.org/a?sig=", "see "]
    texts = [f"{name}{key} end" for name, key in zip(before, keys, strict=True)] + ["a=b", "thisIsOnlyAVeryLongName=value", "some-words_and/more-words-here="]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    found = {r.doc_id: [(KINDS[s.kind], texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in find_secrets(table).collect()}
    assert found == {k: [("random", keys[k])] if k < len(keys) else [] for k in range(len(texts))}
    masked = {r.doc_id: r.text for r in redact_secrets(table).collect()}
    assert masked[0] == "[secret] end" and masked[12] == "auth=[secret] end"
