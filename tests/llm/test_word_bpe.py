"""The token automaton and the word splitter against the tokenizers library."""

import hashlib
import os
import random
import sys
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from adlens.llm import token_automaton, token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def coder():
    with open(PATH, encoding="utf-8") as file:
        return token_automaton.AutomatonBpe(file.read())


def test_small_automaton_accepts_what_merging_gives():
    """Every word over three letters, merged by hand in the order of the merges; two of them cross."""
    merges = [("a", "b"), ("b", "c"), ("a", "a"), ("ab", "c"), ("bc", "bc"), ("aa", "ab"), ("c", "c.")]
    texts = ["a", "b", "c", "a.", "b.", "c.", *(left + right for left, right in merges)]
    vocabulary = {text: k for k, text in enumerate(texts)}
    automaton = token_automaton.TokenAutomaton(vocabulary, merges, ".")

    def merged(word):
        parts = [*word[:-1], word[-1] + "."]
        for left, right in merges:
            k = 0
            while k < len(parts) - 1:
                if (parts[k], parts[k + 1]) == (left, right):
                    parts[k : k + 2] = [left + right]
                k += 1
        return tuple(vocabulary[p] for p in parts)

    for n in range(1, 8):
        for k in range(3**n):
            word = "".join("abc"[k // 3**i % 3] for i in range(n))
            assert automaton.encode(word) == merged(word)


def test_words_equal_the_library(coder, library):
    rnd = random.Random(3)
    letters = [t for t in library.get_vocab() if len(t) == 1]
    words = [t.removesuffix("</w>") for t in library.get_vocab() if not t.startswith("<|")][::5]
    words += ["".join(rnd.choices(letters if k % 2 else "etaoinsh", k=rnd.randint(1, 20))) for k in range(20_000)]
    words += ["a" * n for n in range(1, 300, 7)]
    for word in words:
        assert coder.automaton.encode(word) == tuple(t.id for t in library.model.tokenize(word)), word


def test_every_kind_of_character_is_split_as_in_the_library(coder, library):
    """Also letters that are newer than Python's own tables."""
    seen, texts = {}, []
    for character in map(chr, range(1, sys.maxunicode + 1)):
        kind = unicodedata.category(character)
        seen[kind] = seen.get(kind, 0) + 1
        if kind != "Cs" and (seen[kind] % 97 == 1 or kind == "Cn" and 0x1C00 < ord(character) < 0x17000):
            texts.append(f"x{character}Y {character}{character}'s 1{character}")
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert coder.encode(text) == expected.ids, text


def test_ids_of_known_words_are_kept_packed(library):
    """A text then costs a step per word, not one per id."""
    coder = token_files._word_bpe(library.to_str())
    text = "Unbelievably <|endoftext|> unbelievably éclair, 2024"
    assert coder.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(coder.known["unbelievably"]) == 4 * len(library.encode("unbelievably", add_special_tokens=False).ids)
    assert coder.ids("").tolist() == []


def test_round_trip_of_odd_rows(spark, library):
    texts = [None, "", " \n", "Same", "Same", "x <|endoftext|> Y<|startoftext|>z", "éΣ " * 3000, "a" * 20_000]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, n_tokens long")
    rows = token_automaton.round_trip(docs, PATH).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert token_automaton.round_trip(docs.limit(0), PATH).count() == 0
