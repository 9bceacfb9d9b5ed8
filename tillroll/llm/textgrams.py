"""Hashed words and character n-grams of many texts at once, as numpy arrays.

Texts are laid end to end in blocks of bounded size, so memory does not depend
on how many texts an Arrow batch holds or how long one of them is; a longer
text is cut at white space. The hash of any stretch comes from running sums of
``code * B**position``, divided by ``B**start`` (B is odd, so it has an inverse
modulo 2**64), which makes it the same wherever the stretch stands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Code points and texts in one block.
BLOCK_CHARS = 1 << 19
BLOCK_TEXTS = 256

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
SPACE = 32


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    up, down = np.full(size, BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The first ``bits`` bits of well-mixed hashes."""
    x = (hashes ^ (hashes >> np.uint64(31))) * MIX
    return (x >> np.uint64(64 - bits)).astype(np.int64)


class Block:
    """Some texts laid end to end, each between spaces; ``row`` says whose each position is."""

    def __init__(self, rows: list[int], texts: list[str]):
        joined = " " + " ".join(texts) + " "
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        lengths = np.array([len(t) + 1 for t in texts])
        lengths[-1] += 1
        self.row = np.repeat(np.array(rows), lengths)
        self.space = (self.codes == SPACE) | ((self.codes >= 9) & (self.codes <= 13)) | (
            self.codes == 0xA0)
        self.codes[self.space] = SPACE
        size = 1 << int(len(self.codes)).bit_length()
        up, self.down = _powers(max(size, BLOCK_CHARS * 2))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes * up[:len(self.codes)])])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, hash and start of every run without white space."""
        edge = np.diff(self.space.astype(np.int8))
        starts, ends = np.flatnonzero(edge == -1) + 1, np.flatnonzero(edge == 1) + 1
        return self.row[starts], (self.sums[ends] - self.sums[starts]) * self.down[starts], starts

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and hash of every ``n`` characters that hold white space at their ends only."""
        hashes = (self.sums[n:] - self.sums[:-n]) * self.down[:max(0, len(self.codes) - n + 1)]
        keep = ~(self.space[:len(hashes)] & self.space[min(n, 2) - 1:][:len(hashes)])
        for inner in range(1, n - 1):
            keep &= ~self.space[inner:inner + len(hashes)]
        return self.row[:len(hashes)][keep], hashes[keep] + np.uint64(n)

    def stretches(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` characters from each position on, and whether they lie in one text."""
        hashes = (self.sums[n:] - self.sums[:-n]) * self.down[:max(0, len(self.codes) - n + 1)]
        return hashes, self.row[:len(hashes)] == self.row[n - 1:]


def _cut(text: str, size: int) -> Iterator[str]:
    at = 0
    while len(text) - at > size:
        stop = max(text.rfind(" ", at, at + size), text.rfind("\n", at, at + size)) + 1
        stop = stop if stop > at else at + size
        yield text[at:stop]
        at = stop
    yield text[at:]


def blocks(texts: Iterable[str | None], size: int = BLOCK_CHARS,
           most: int = BLOCK_TEXTS, whole: bool = False) -> Iterator[Block]:
    """Blocks of at most ``most`` texts and about ``size`` characters; null counts as empty.

    With ``whole``, a text longer than ``size`` is a block of its own instead of several pieces.
    """
    rows, held, chars = [], [], 0
    for row, text in enumerate(texts):
        for piece in [text or ""] if whole else _cut(text or "", size):
            if held and (chars + len(piece) > size or len(held) >= most):
                yield Block(rows, held)
                rows, held, chars = [], [], 0
            rows.append(row)
            held.append(piece)
            chars += len(piece) + 1
    if held:
        yield Block(rows, held)
