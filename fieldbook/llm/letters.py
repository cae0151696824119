"""Texts as arrays of letters, for character n-grams."""

from __future__ import annotations

import functools

import numpy as np

SPACE = 32


@functools.cache
def _plain(kept: str) -> np.ndarray:
    """For each character of the basic plane: its lower case if ``str.<kept>`` holds, or a space."""
    chars = map(chr, range(1 << 16))
    return np.array([ord(c.lower()[0]) if getattr(c, kept)() else SPACE for c in chars], np.uint32)


def letter_codes(text: str, kept: str = "isalpha") -> tuple[np.ndarray, np.ndarray]:
    """Code points of ``text`` in lower case with each run of other characters as one space,
    and the position in ``text`` of each. ``kept`` names the ``str`` method that tells which
    characters stay. Characters beyond the basic plane are kept if they are letters too."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    plain = _plain(kept)[np.minimum(codes, 0xFFFF)]
    for at in np.flatnonzero(codes > 0xFFFF):
        plain[at] = codes[at] if getattr(chr(codes[at]), kept)() else SPACE
    stays = np.ones(len(plain), bool)
    stays[1:] = (plain[1:] != SPACE) | (plain[:-1] != SPACE)
    at = np.flatnonzero(stays)
    return plain[at], at
