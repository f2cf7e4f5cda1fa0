"""Copies of one text do not move the fertility bands."""

from __future__ import annotations

import random

from quadro.llm.fertility_rules import judge_documents
from quadro.llm.queries import tokenizer_file


def test_many_copies_of_a_bad_text_are_still_rejected(spark):
    rng = random.Random(3)
    common = "the of and to in is that for it was with as on be at by this have from or one had not but what all were when we there".split()
    good = [" ".join(rng.choices(common, k=300)) for _ in range(80)]
    # Deliberately bad text, made up for the test: characters that the vocabulary takes apart into bytes.
    bad = " ".join("".join(chr(rng.randrange(0x12000, 0x12300)) for _ in range(4)) for _ in range(300))
    rows = [(k, text, "en") for k, text in enumerate(good + [bad] * 40)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer_file("piece_bpe_32k.model")).collect()
    assert not any(r.base_failed for r in judged)
    assert not any(r.kept for r in judged if r.doc_id >= 80)
    assert sum(r.kept for r in judged) >= 76
