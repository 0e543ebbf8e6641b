"""Texts as stretches that a tokenizer encodes one by one, each distinct one once.

A text is cut at every space that follows a character other than white space,
unless the text ends with it.  The tokenizers used here never merge across such
a place, so the tokens of a text are those of its stretches end to end.  Words repeat, and so most
stretches of a corpus are looked up instead of encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

CUT = re.compile(r"(?<=\S) (?!\Z)")

MOST_REMEMBERED = 10_000_000
"""Characters of stretches that a worker remembers before it starts afresh."""


class Remembered:
    """What ``encode`` makes of stretches: it gets a list of new ones and returns a value for each."""

    def __init__(self, encode: Callable[[list[str]], Iterable]):
        self.encode, self.size, self.known = encode, 0, {}

    def __call__(self, stretches: Sequence[str]) -> dict:
        """A dictionary that holds at least the given stretches."""
        if self.size > MOST_REMEMBERED:
            self.size, self.known = 0, {}
        new = list(set(stretches).difference(self.known))
        if new:
            self.known.update(zip(new, self.encode(new)))
            self.size += sum(map(len, new))
        return self.known
