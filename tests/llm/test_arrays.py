"""Hashes of byte ranges."""

from __future__ import annotations

import numpy as np

from routeseq.llm.arrays import range_hashes


def test_long_regular_words_keep_hashes_of_their_own():
    # Made up for the test: two words of a Thue-Morse pattern, which polynomials modulo a power of two confuse.
    for size in (512, 1024, 2048, 4096):
        turn = np.array([bin(i).count("1") & 1 for i in range(size)], dtype=np.uint8)
        data = np.concatenate([turn, 1 - turn, turn]) + np.uint8(ord("a"))
        starts = np.arange(3) * size
        one, two, again = range_hashes(data, starts, starts + size)
        assert one == again != two
