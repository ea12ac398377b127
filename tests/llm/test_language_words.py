"""Words scored together get the sum over all their segmentations, each on its own."""

import numpy as np

from fleetlake.llm import language_id


def test_words_scored_together_match_sums_over_segmentations():
    place, probability = {"a": 0, "b": 1, "ab": 2}, np.array([[0.5], [0.25], [0.125], [0.0]])
    found = language_id.forward(["ab", "a", "abz"], place, probability, longest=2)
    ab = 0.5 * 0.25 + 0.125
    assert np.allclose(np.exp(found[:, 0]), [ab, 0.5, ab * language_id.UNCOVERED], rtol=1e-9)
