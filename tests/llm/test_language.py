"""Word languages against all label paths of short chains and one walk through long texts."""

import itertools

import numpy as np
import pytest

from tidemark.llm import language


def test_marginals_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    votes, moves = rng.normal(size=(5, 1, 3)), rng.normal(size=(3, 3))
    wanted, total = np.zeros((5, 3)), 0.0
    for path in itertools.product(range(3), repeat=5):
        weight = np.exp(sum(votes[t, 0, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in itertools.pairwise(path)))
        total += weight
        wanted[range(5), path] += weight
    marginals, _, log_total = language.forward_backward(votes, moves, np.array([5]))
    assert marginals[:, 0] == pytest.approx(wanted / total) and log_total == pytest.approx(np.log(total))


def test_a_text_of_any_length_is_one_chain():
    """Made-up words; texts of no word, one, exact blocks and many blocks."""
    rng = np.random.default_rng(2)
    weights, moves = rng.normal(size=(language.BUCKETS, 3)) / 9, 3 * np.eye(3)
    tagger = language.WordTagger(["a", "b", "c"], weights, moves, frozenset())
    sizes = [200, 0, 1, 64, 65, 128, 1000, 63]
    texts = [" ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n)) for n in sizes]
    for text, found in zip([*texts, None], tagger.tag([*texts, None]), strict=True):
        words = (text or "").split()
        assert len(found) == len(words)
        if words:
            votes = np.array([weights[language.features(w, frozenset())].sum(axis=0) for w in words])[:, None]
            whole = language.forward_backward(votes, moves, np.array([len(words)]))[0][:, 0]
            assert found == pytest.approx(whole, abs=1e-4)


def test_every_letter_of_a_word_counts():
    first, second = (language.features("x" * 60 + middle + "y" * 9, frozenset()) for middle in "ab")
    assert first != second
