"""Counting n-grams holds the counts of a few texts at a time, not those of a whole batch."""

import random
import tracemalloc

import pyarrow as pa

from quadro.llm.rank_language import _count_batches, ngram_counts


def test_a_batch_of_many_texts():
    draw = random.Random(2)
    # Random letters, made up for this test: their texts share few n-grams.
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=1500)) for _ in range(3000)]
    size = sum(sum(part.nbytes for part in ngram_counts(text)) for text in texts)
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * len(texts)})
    tracemalloc.start()
    counted = list(_count_batches(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < size / 3
    assert sum(sum(part["times"].to_pylist()) for part in counted) == sum(int(ngram_counts(text)[1].sum()) for text in texts)
