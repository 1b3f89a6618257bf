"""The most likely speakers against all possible ones."""

import itertools

import numpy as np

from ordermart.llm.transcripts import STATES, SYMBOLS, SpeakerModel


def test_viterbi_finds_the_best_of_all_paths():
    draw = np.random.default_rng(4)
    for length in (1, 2, 3, 5):
        model = SpeakerModel(*[np.log(draw.dirichlet(np.ones(n), len(STATES) if rows else None)) for n, rows in (
            (len(STATES), False), (len(STATES), True), (SYMBOLS, True))])
        seen = draw.integers(0, SYMBOLS, length)

        def score(path):
            return (model.start[path[0]] + sum(model.change[a, b] for a, b in zip(path, path[1:]))
                    + sum(model.shown[s, x] for s, x in zip(path, seen)))
        best = max(itertools.product(range(len(STATES)), repeat=length), key=score)
        assert tuple(model.states(seen)) == best
