"""Ranked search against plain Python that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quadro.llm import ranked_search
from quadro.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({c: c + 32 for c in range(65, 91)})
DOCS, ITEMS = "doc_id long, text string, query string, score string", "item_id long, text string, rank string"


def terms(text: str | None) -> Counter:
    return Counter(t.translate(SMALL) for t in TERM.findall(text or ""))


def scored(docs, items, best):
    """Each item's best documents, from the scores of all."""
    counts = [(doc_id, found) for doc_id, text, *_ in docs if (found := terms(text))]
    holders = Counter(t for _, found in counts for t in found)
    total, n = sum(found.total() for _, found in counts), len(counts)
    for item_id, text, *_ in set(items):
        scores = []
        for doc_id, found in counts:
            m = 50 + 50 * found.total() * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in terms(text) if t in found}
            scores.append((-sum(w * (10**9 * found[t] // (1000 * found[t] + 20 * m)) for t, w in weight.items()), doc_id))
        yield from ((item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:best]))


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)] + ["Über", "日本", "a_b", "X-Y"]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(k, " ".join(rng.choices(words, weights, k=rng.randint(1, 80))), "x", "x") for k in range(900)]
    docs += [(1000 + k, "w3 w7 w11 W200", "x", "x") for k in range(300)]  # ties
    docs += [(2000, None, "x", "x"), (2001, "", "x", "x"), (2002, "!? -", "x", "x"), (2003, "w1 " * 40_000, "x", "x"), (5, "w200 twice", "x", "x"), (None, "w200", "x", "x")]
    items = [(k, " ".join(rng.choices(words, weights, k=rng.randint(1, 30))), "x") for k in range(30)]
    return docs, [*items, (50, None, "x"), (51, "?", "x"), (52, "notThere", "x"), (53, "w200 w3", "x"), (53, "w200 w3", "x")]


@pytest.mark.parametrize("pool", [ranked_search.POOL_POSTINGS, 500])
def test_best_documents_equal_full_scoring(spark, monkeypatch, pool):
    docs, items = made_up_rows()
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 20)
    found = rank_documents(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(items, ITEMS), 10).collect()
    assert sorted(map(tuple, found)) == sorted(scored(docs, items, 10))


def test_no_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a", "", "")], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert rank_documents(docs.where("false"), items).count() == 0
    assert rank_documents(docs, items.where("false")).count() == 0


def test_accumulators_stop_at_the_bound():
    """With one rare term, a common one creates no accumulator and yet the scores are exact."""
    import pyarrow as pa

    rows = [{"doc_id": k, "n_terms": 2, "terms": [0, 1] if k < 3 else [1], "times": [1, 1] if k < 3 else [1]} for k in range(100)]
    schema = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])
    search = ranked_search.Search([np.array([0, 1])], np.array([4000, 10]), 100, 200, 2)
    pool = ranked_search.Pool([pa.RecordBatch.from_pylist(rows, schema)], search)
    ids, scores = pool.search(search.queries[0], 2, 1)
    assert ids.tolist() == [0, 1, 2] and len(set(scores.tolist())) == 1 and scores[0] == 4010 * (10**9 // 3000)
