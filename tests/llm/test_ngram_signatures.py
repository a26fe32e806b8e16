"""Similar sets of n-grams always have a signature in common."""

from __future__ import annotations

import numpy as np
import pytest

from ticketlens.llm import ngram_join


@pytest.mark.parametrize("threshold", [80, 85])
@pytest.mark.parametrize("share_common", [0.0, 0.4, 1.0])
def test_sets_at_the_threshold_share_a_signature(threshold, share_common):
    rng = np.random.default_rng(7)
    for size in [*range(1, 40), 75, 150, 400, 1500]:
        for _ in range(12):
            grams = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
            # The most that two sets can differ: all on one side, or on both.
            differ = size * (100 - threshold) // 100
            left = differ if rng.random() < 0.5 else int(rng.integers(0, differ + 1))
            a, b = np.sort(grams[left:size]), np.sort(grams[: size - (differ - left)])
            both, either = len(np.intersect1d(a, b)), len(np.union1d(a, b))
            assert 100 * both >= threshold * either
            common = np.sort(grams[rng.random(len(grams)) < share_common])
            signatures = [np.concatenate(list(ngram_join._signatures(s, common, threshold))) for s in (a, b)]
            assert len(np.intersect1d(*signatures)), (size, differ, left)


def test_a_common_passage_alone_makes_no_candidates():
    rng = np.random.default_rng(8)
    passage = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    own = rng.integers(0, 1 << 63, (2, 350), dtype=np.uint64)
    sets = [np.sort(np.concatenate([passage, text])) for text in own]
    found = {
        name: len(np.intersect1d(*(np.concatenate(list(ngram_join._signatures(s, common, 80))) for s in sets)))
        for name, common in {"unknown": passage[:0], "common": np.sort(passage)}.items()
    }
    assert found["unknown"] > 0 and found["common"] == 0
