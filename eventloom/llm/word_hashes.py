"""Words and their stable 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One hash per word, as unsigned integers."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def words_between_spaces(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()
