"""BPE by an automaton over tokens that accepts exactly the sequences which merging gives.

The automaton starts with one state that every character leads back to. Each merge adds a gadget:
after the left token comes a new state that lacks the arc of the right one, and wherever the left
token may stand there is an arc of the merged token. So a word has one path, and its arcs are its
tokens. A new state differs from the one that it was split from in one arc, and in those of later
merges, which follow from the arc of their left token. It is therefore kept as that difference,
and arcs are looked up once and remembered.

Every beginning of a word has one path too. A word is read from left to right, and each place gets
the state that the path so far ends in.
"""

from __future__ import annotations

import functools
import hashlib
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.llm.documents import id_and_text, map_rows
from adlens.llm.pretokens import Memo
from adlens.llm.word_bpe import WordBpe

DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
START = 0


class TokenAutomaton:
    """The automaton of a list of merges. Tokens are their ids in ``vocabulary``."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.vocabulary, self.word_end = vocabulary, word_end
        size = max(vocabulary.values()) + 1
        self.left = [-1] * size  # the left part of a merged token
        self.made = [0] * size  # the number of its merge; 0 for characters
        self.leads_to = [START] * size  # the state after a token
        self.split_from, self.lacks, self.since = [START], [-1], [0]  # of each state
        for number, (left, right) in enumerate(merges, 1):
            self._add_merge(number, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.arcs = Memo(self._has_arc, size=500_000)
        made = {vocabulary[left + right] for left, right in merges}
        # What can be read from a place on: for each beginning of a token, the token that it is itself, if any.
        self.readable: dict[str, int] = {}
        for text, token in vocabulary.items():
            if token not in made or self.made[token]:
                whole = text.removesuffix(word_end)
                for n in range(1, len(whole)):
                    self.readable.setdefault(whole[:n], -1)
                self.readable[text] = token
                self.readable.setdefault(whole, -1)

    def _add_merge(self, number: int, left: int, right: int, merged: int) -> None:
        state = self.leads_to[left]
        if not self._has_arc((state, right)):
            return  # earlier merges keep the two apart, so the merged token never occurs
        self.left[merged], self.made[merged] = left, number
        self.leads_to[merged] = self.leads_to[right]
        self.leads_to[left] = len(self.since)
        self.split_from.append(state)
        self.lacks.append(right)
        self.since.append(number)

    def _has_arc(self, arc: tuple[int, int]) -> bool:
        state, token = arc
        while state != START:
            if token == self.lacks[state]:
                return False
            if self.made[token] < self.since[state]:
                state = self.split_from[state]
            else:
                token = self.left[token]
        return True

    def encode(self, word: str) -> tuple[int, ...]:
        """The tokens of a word, by the one path that spells it."""
        n, readable, leads_to, arcs = len(word), self.readable, self.leads_to, self.arcs
        states, arrived = [START] + [-1] * n, [(0, -1)] * (n + 1)
        for at in range(n):
            state = states[at]
            for end in range(at + 1, n + 1):
                text = word[at:end]
                token = readable.get(text)
                if token is None:
                    break
                if end == n:
                    token = readable.get(text + self.word_end, -1)
                if token >= 0 and states[end] < 0 and arcs[state, token]:
                    states[end], arrived[end] = leads_to[token], (at, token)
        tokens = []
        while n:
            n, token = arrived[n]
            tokens.append(token)
        return tuple(reversed(tokens))


class AutomatonBpe:
    """Encodes texts with the automaton of a tokenizers file, and decodes ids by the labels of their arcs."""

    def __init__(self, tokenizer_json: str):
        described = json.loads(tokenizer_json)
        model = described["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.labels = {token: text for text, token in model["vocab"].items()}
        self.labels |= {t["id"]: t["content"] for t in described["added_tokens"]}
        self.encode = WordBpe(tokenizer_json, self.automaton.encode).encode

    def decode(self, ids: list[int]) -> str:
        """The labels of the ids. The vocabulary names no decoder, so they are parted by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def _coder(tokenizer_json: str) -> AutomatonBpe:
    """Kept by each Python worker for its next tasks."""
    return AutomatonBpe(tokenizer_json)


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both for comparison.

    Per document: the number of tokens, the SHA-256 of the ids as little-endian 32-bit numbers, and
    the SHA-256 of the decoded text. ``tokenizer_path`` names a BPE file with word ends of the
    tokenizers library. Null and empty texts have no tokens. Repeated rows are encoded each; other
    columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # as large as the vocabulary

    def start():
        coder = _coder(shared.value)

        def each(doc_id, text):
            ids = coder.encode(text)
            written, decoded = np.array(ids, "<u4").tobytes(), coder.decode(ids).encode()
            return doc_id, len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(decoded).hexdigest()

        return each

    return map_rows(id_and_text(docs), start, DIGESTS)
