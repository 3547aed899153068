"""Texts as the words of a lower-case BPE vocabulary with word ends, of the tokenizers library."""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from adlens.llm.pretokens import WORD_LEVEL, Memo, splitter

ASCII_STRANGE = re.compile("[\x1c-\x1f]")


class _Strange(dict):
    """Whether Python's tables may class a character unlike the library's: odd numbers, controls and new letters."""

    def __missing__(self, character: str) -> bool:
        self[character] = unicodedata.category(character) in ("Nl", "No", "Cn") or character in "\x1c\x1d\x1e\x1f"
        return self[character]


class WordBpe:
    """Splits texts as the library does and encodes each distinct word once, with a given function.

    The function gets a word in the vocabulary's spelling, without its word end, and returns ids. They are
    remembered as packed 32-bit numbers, so that a text costs a step per word and not per id.
    Texts with characters that Python may class otherwise are split by the library itself.
    """

    def __init__(self, tokenizer_json: str, encode_word: Callable[[str], Iterable[int]]):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = {t["content"]: array("I", [t["id"]]).tobytes() for t in json.loads(tokenizer_json)["added_tokens"]}
        self.at_special = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self.words, self.strange = splitter(WORD_LEVEL), _Strange()
        self.encode_word = lambda word: array("I", encode_word(word)).tobytes()
        self.known = Memo(self._encode_unspaced)

    def _encode_unspaced(self, text: str) -> bytes:
        """The ids of a text without white space. No word goes across white space, so such texts are remembered whole."""
        words = self.words(text)
        if words == [text]:
            # Printable ASCII is spelt as it is.
            plain = text.isascii() and text.isprintable()
            return self.encode_word(text if plain else self.spelling.pre_tokenize_str(text)[0][0])
        return b"".join(map(self.known.__getitem__, words))

    def _encode_part(self, part: str) -> bytes:
        plain = part.isascii() and not ASCII_STRANGE.search(part)
        if not plain and any(map(self.strange.__getitem__, set(part))):
            pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
            return b"".join(self.encode_word(piece) for piece, _ in pieces)
        # The vocabulary lowers one letter at a time, so a sigma at a word's end is like any other.
        lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        return b"".join(map(self.known.__getitem__, lower.split()))

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text without begin and end; special tokens written out in it count as such."""
        parts = self.at_special.split(text)
        return np.frombuffer(b"".join(self.special.get(part) or self._encode_part(part) for part in parts), np.uint32)

    def encode(self, text: str) -> list[int]:
        """``ids`` as a list."""
        return self.ids(text).tolist()
