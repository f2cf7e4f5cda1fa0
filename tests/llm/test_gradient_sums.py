"""A training step sums the gradients of all uses of a row of weights, however often it is used."""

from __future__ import annotations

import numpy as np

from quadro.llm.maxent_model import FEW_USES, RATE, WAYS, gradient_step, way_odds


def test_rows_used_once_a_few_times_and_often():
    draw = np.random.RandomState(3)
    # Row k is used k times, by one kind of feature.
    rows = draw.permutation(np.repeat(np.arange(2 * FEW_USES), np.arange(2 * FEW_USES)))[None]
    way = draw.randint(0, WAYS, rows.shape[1])
    weights, priors = (draw.normal(size=(n, WAYS)).astype(np.float32) for n in (2 * FEW_USES, rows.shape[1]))
    _, odds, total = way_odds(weights, priors, rows)
    gradient = np.zeros((len(weights), WAYS))
    np.add.at(gradient, rows[0], np.eye(WAYS)[way] - odds / total[:, None])
    squared = (gradient**2).sum(1)
    expected = weights + gradient * (RATE / np.sqrt(squared + 1))[:, None]
    squares, uses = np.zeros(len(weights), np.float32), np.zeros(len(weights), np.int64)
    gradient_step(weights, squares, uses, priors, rows, way)
    assert uses.tolist() == list(range(2 * FEW_USES))
    assert np.allclose(weights, expected, atol=1e-5) and np.allclose(squares, squared, rtol=1e-4)
