"""Split texts into the pieces that byte-level BPE tokenizers merge separately."""

from __future__ import annotations

import functools
import re
import sys
import unicodedata
from collections.abc import Callable

import regex

# The split pattern of the byte-level vocabularies, as their libraries state it.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split pattern of the lower-case vocabulary with word ends.
WORD_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""

# The same splits for the standard library, which is over twice as fast. It has no \p{L}
# and \p{N}; its own classes agree with them except on the characters of _unusual().
_QUICK = {
    BYTE_LEVEL: r" ?[^\W\d_]+| ?\d+|'(?:s|t|re|ve|m|ll|d)| ?(?:[^\s\w]++|_++)++|\s+(?!\S)|\s+",
    WORD_LEVEL: r"[^\W\d_]+|\d|'(?:s|t|re|ve|m|ll|d)|(?:[^\s\w]++|_++)++",
}


@functools.cache
def _unusual() -> frozenset[str]:
    """Numbers that are no decimal digits, and control characters that only Python calls spaces."""
    numbers = (c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No"))
    return frozenset(numbers) | frozenset("\x1c\x1d\x1e\x1f")


@functools.cache
def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that lists the matches of one of the two patterns in a text."""
    exact, quick, unusual = regex.compile(pattern), re.compile(_QUICK[pattern]), _unusual()
    return lambda text: (quick if unusual.isdisjoint(text) else exact).findall(text)


class Memo(dict):
    """Remembers a function's results for short strings, and forgets those not asked for of late.

    Words repeat, so most look-ups cost one dictionary access. The size is bounded, because
    the distinct words of a corpus are not: when ``size`` results are held, they are set aside,
    and those set aside before are dropped. A result that is asked for again comes back.
    """

    def __init__(self, compute: Callable, size: int = 250_000, longest: int = 40):
        super().__init__()
        self.compute, self.size, self.longest, self.aside = compute, size, longest, {}

    def __missing__(self, key):
        value = self.aside.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.size:
                self.aside = self.copy()
                self.clear()
            self[key] = value
        return value
