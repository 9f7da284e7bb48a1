"""Tests of operations on large row blocks against directly computed results."""

from __future__ import annotations

import numpy as np
import pytest

from starsieve.ml import boosting
from starsieve.ml.codes import Block

N_ROWS = 70_001


@pytest.fixture(scope="module")
def block() -> Block:
    rng = np.random.default_rng(0)
    return Block(
        codes=rng.integers(255, size=(3, N_ROWS), dtype=np.uint8),
        label=rng.random(N_ROWS) < 0.3,
        key=rng.integers(1 << 64, size=N_ROWS, dtype=np.uint64),
        members=np.full((1, N_ROWS), 0x80, np.uint8),
        prior=np.empty((0, N_ROWS)),
    )


def test_boosting_state_retains_leaf_assignments_until_leaf_values_are_applied(block):
    def make_stump(column):
        return boosting._Router(
            np.uint8([[0]]), np.uint16([[column]]), np.uint8([[99]])
        )

    state = boosting._init_state(np.array([0.5]), [], block, None)
    state = boosting._advance_state(None, make_stump(0), block, state)
    state = boosting._advance_state(
        np.array([[-1.0, 2.0]]), make_stump(1), block, state
    )
    assert np.array_equal(state.margins[0], np.where(block.codes[0] > 99, 2.5, -0.5))
    assert np.array_equal(state.leaves[0], block.codes[1] > 99)
