"""Byte-level BPE in linear time: longest matches first, backing out of those that merging would not give.

A sequence of tokens is what the merges produce exactly if every two neighbours are what they
produce for the two tokens' bytes. So the encoder takes the longest token at each place, checks
it against the token before it, and tries the next shorter one if the two cannot stand together.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.llm.documents import id_and_text, map_rows
from adlens.llm.pretokens import BYTE_LEVEL, Memo, splitter

DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
TOKENS = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.list_(pa.int32()))])


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (one base64 token and its rank per line)."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class ByteBpe:
    """Encodes texts to token ids and back."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.words = splitter(BYTE_LEVEL)
        self.known = Memo(self._encode_piece, size=150_000)
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.shorter = {rank: self._next_shorter(rank) for rank in self.tokens}
        self.compatible = Memo(self._can_follow, size=100_000)
        # The automaton takes strings; Latin-1 gives each byte a character of its own.
        self.matches = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.known.__getitem__, self.words(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def merge(self, piece: bytes) -> list[int]:
        """The defining procedure: merge the neighbours of lowest rank until none is left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            i = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[i] == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _can_follow(self, pair: tuple[int, int]) -> bool:
        return self.merge(self.tokens[pair[0]] + self.tokens[pair[1]]) == [*pair]

    def _next_shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of this one, or -1."""
        whole = self.tokens[token]
        return next((self.ranks[whole[:n]] for n in range(len(whole) - 1, 0, -1) if whole[:n] in self.ranks), -1)

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if data in self.ranks:
            return (self.ranks[data],)
        longest = [0] * len(data)
        for end, (token, size) in self.matches.iter(data.decode("latin-1")):
            longest[end - size + 1] = token  # matches come by their end, so the longest is last
        longest.append(0)
        sizes, compatible, shorter = self.sizes, self.compatible, self.shorter
        found: list[int] = []
        stuck = bytearray(len(data) + 1)  # places from which the rest cannot be encoded
        at, token, before = 0, longest[0], -1
        while at < len(data):
            end = at + sizes[token]
            if not stuck[end] and (before < 0 or compatible[before, token]):
                found.append(token)
                at, token, before = end, longest[end], token
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                stuck[at] = 1
                token = found.pop()
                at -= sizes[token]
                before = found[-1] if found else -1
        return tuple(found)


@functools.lru_cache(maxsize=1)
def _coder(ranks: tuple[tuple[bytes, int], ...]) -> ByteBpe:
    """Kept by each Python worker for its next tasks."""
    return ByteBpe(dict(ranks))


def _shared_ranks(docs: DataFrame, rank_file: str):
    """The vocabulary for every task; its size does not depend on the documents."""
    return docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(rank_file).items()))


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: its token ids. A null or empty text has none; repeated rows are encoded each."""
    ranks = _shared_ranks(docs, rank_file)

    def start():
        coder = _coder(ranks.value)
        return lambda doc_id, text: (doc_id, coder.encode(text))

    return map_rows(id_and_text(docs), start, TOKENS)


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both for comparison.

    Per document: the number of tokens, the SHA-256 of the decimal ids joined by commas, and
    the SHA-256 of the decoded bytes. A null text is an empty one; repeated rows are encoded each.
    """
    ranks = _shared_ranks(docs, rank_file)

    def start():
        coder = _coder(ranks.value)
        decimal = {rank: str(rank) for rank in coder.tokens}

        def each(doc_id, text):
            ids = coder.encode(text)
            written = ",".join(map(decimal.__getitem__, ids)).encode()
            return doc_id, len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()

        return each

    return map_rows(id_and_text(docs), start, DIGESTS)
