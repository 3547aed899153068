"""Count the tokens of texts with a table of strings that are known to be one token each.

Most words of ordinary text are whole entries of the vocabulary. Which entries the merges
really reach is proved once, before the job; a word in that table then counts as one token
without merging, and only the remaining words go through the merges.
"""

from __future__ import annotations

import functools
import json

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from adlens.llm.documents import id_and_text, map_rows
from adlens.llm.pretokens import BYTE_LEVEL, Memo, splitter

COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_())])


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """The vocabulary entries, in the vocabulary's own spelling, that the merges return as one token."""
    model = Tokenizer.from_str(tokenizer_json).model
    return frozenset(t for t in json.loads(tokenizer_json)["model"]["vocab"] if len(model.tokenize(t)) == 1)


@functools.lru_cache(maxsize=2)
def _counter(tokenizer_json: str, whole: frozenset[str]):
    """A function that counts the tokens of a text; kept by each Python worker for its next tasks."""
    model = Tokenizer.from_str(tokenizer_json).model
    spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    special = sorted((t["content"] for t in json.loads(tokenizer_json)["added_tokens"]), key=len, reverse=True)

    def count_piece(piece: str) -> int:
        spelled = spelling.pre_tokenize_str(piece)[0][0]
        return 1 if spelled in whole else len(model.tokenize(spelled))

    pieces, counts = splitter(BYTE_LEVEL), Memo(count_piece)

    def count(text: str) -> int:
        parts, n = [text], 0
        for token in special:
            cut = [part.split(token) for part in parts]
            n += sum(len(c) - 1 for c in cut)
            parts = [p for c in cut for p in c]
        return n + sum(sum(map(counts.__getitem__, pieces(p))) for p in parts)

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    ``tokenizer_path`` names a byte-level BPE file of the tokenizers library. Special tokens
    written out in a text count as one token, as in that library. A null or empty text has
    no tokens. Repeated rows are counted each; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    # Both are as large as the vocabulary, whatever the documents.
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))

    def start():
        count = _counter(*shared.value)

        def each(doc_id, text):
            n = count(text)
            return doc_id, len(text.encode()), n, n > limit

        return each

    return map_rows(id_and_text(docs), start, COUNTS)
