"""The language model's choices between words: they add up to one, and follow the words before."""

import numpy as np
import pytest

from quadro.llm.maxent_model import CLASSES, WordTree, score_documents, train_model

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("words", [0, 1, 2, 500])
def test_places_of_all_words_share_one_probability(words):
    random = np.random.default_rng(3)
    numbers = np.unique(random.integers(-(1 << 60), 1 << 60, words))
    times = random.zipf(1.3, len(numbers)).clip(1, 10**9)
    rare = np.arange(1, CLASSES + 1)
    tree = WordTree(numbers, times, rare)
    token, node, way = tree.choices(np.arange(len(numbers) + CLASSES))
    probability = np.exp(np.bincount(token, tree.priors[node, way]))
    weight = np.append(times, rare)
    assert np.allclose(probability, weight / weight.sum(), rtol=1e-3)
    places, found = tree.find(numbers)
    assert found.all() and (places == np.arange(len(numbers))).all()


def test_context_decides_between_words_with_the_same_ending(spark):
    # Made-up texts: "red" is always followed by "stone", "blue" by "phone", equally often.
    texts = [(k, "red stone " * 20 if k % 2 else "blue phone " * 20) for k in range(200)]
    model = train_model(spark.createDataFrame(texts, SCHEMA))
    odd = [(0, "red stone"), (1, "red phone"), (2, "blue phone"), (3, "blue stone"), (4, None), (5, ""), (6, "unseen words"), (6, "unseen words")]
    found = score_documents(spark.createDataFrame(odd, SCHEMA), model).collect()
    score = {r.doc_id: r.score for r in found}
    assert len(found) == len(odd) and all(r.score < 0 for r in found)
    assert score[0] > score[1] + 0.5 and score[2] > score[3] + 0.5
    assert score[4] == score[5]


def test_without_training_texts_every_word_is_unseen(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = train_model(empty)
    row = score_documents(spark.createDataFrame([(1, "some words")], SCHEMA), model).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and np.isfinite(row.score)
    assert score_documents(empty, model).count() == 0
