"""Fingerprints tell texts apart that hold the same words in different amounts."""

from __future__ import annotations

from collections import Counter

import numpy as np

from quadro.llm.weighted_fingerprints import fingerprint_edits, with_terms


def test_terms_weigh_all_their_occurrences(spark):
    texts = ["b aa b ccc aa b", "", "é " * 5 + "x" * 20]
    found = with_terms(spark.createDataFrame([(t,) for t in texts], "version string")).collect()
    assert [sorted(t.weight for t in r.terms) for r in found] == [[3.0, 3.0, 4.0], [], [4.0, 5.0, 16.0]]


def test_likeness_follows_the_amounts_of_words(spark):
    texts = []
    for k in range(40):
        words = [f"w{k}x{i:02}" for i in range(30)]
        texts += [" ".join(words), " ".join(words + words[:10] * 6)]
    found = {r.doc_id: r for r in fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    one, other = (Counter({w: n * len(w) for w, n in Counter(t.split()).items()}) for t in texts[:2])
    expected = (one & other).total() / (one | other).total()
    assert abs(np.mean([found[k].near_next for k in range(0, 80, 2)]) - expected) < 0.08
