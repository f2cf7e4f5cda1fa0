"""Every training task sends all weights it changed, so each must have enough to learn from."""

from quadro.llm.maxent_model import ROUNDS, TASK_TOKENS, training_tasks


def test_tasks_of_a_round_share_only_its_own_documents():
    assert training_tasks(0) == 1
    for tokens in (10 * TASK_TOKENS, 999 * TASK_TOKENS + 1):
        assert training_tasks(tokens) - 1 == tokens // ROUNDS // TASK_TOKENS
