"""Memory that the language model needs for a long run of text."""

import tracemalloc

import numpy as np

from wardflow.llm import language_model as lm


def _model(symbols: int) -> lm.Model:
    draw = np.random.default_rng(1)
    parents = lm._parents(np.full(symbols, 1 / symbols), np.arange(symbols) % lm.ENDINGS)
    none = np.zeros(0, np.int64)
    return lm.Model(1, 1, 1, none, none, none, none, none, parents, draw.normal(0, 0.1, (symbols + 1, lm.SIZE)).astype(np.float32),
                    np.full((2, lm.SIZE), 0.5, np.float32), draw.normal(0, 0.1, (len(parents), lm.SIZE + 1)).astype(np.float32))


def test_scores_of_long_texts_need_little_memory():
    model, draw = _model(500), np.random.default_rng(2)
    symbol, before = draw.integers(0, 500, 1_000_000), draw.integers(-1, 500, (1_000_000, 2))
    tracemalloc.start()
    found = model.log_probability(before, symbol)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20
    some = slice(lm.ROWS - 50, lm.ROWS + 50)
    assert np.allclose(found[some], model.log_probability(before[some], symbol[some]), atol=1e-4)
