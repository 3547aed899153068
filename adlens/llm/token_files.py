"""Store the token ids of a corpus in files that pack each id into as few bits as the vocabulary needs.

A file holds consecutive documents: their ids in packed blocks of equal length, then the byte
offset of each block, the document ids and where each document starts. Any stretch of ids can be
read by unpacking the blocks that it touches.
"""

from __future__ import annotations

import functools
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from adlens.llm.documents import id_and_text
from adlens.llm.word_bpe import WordBpe

BLOCK = 8192  # ids in a block; a multiple of 8, so that every block ends on a whole byte
TAIL = struct.Struct("<8sIIQQQ")  # name of the format, bits of an id, ids in a block, blocks, documents, those without id
NAME = b"TOKBITS2"

FILES = pa.schema([("part", pa.int64()), ("path", pa.string()), ("n_tokens", pa.int64())])
CONTENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of each id, highest first, one after another."""
    whole = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return whole[:, 4 - bits // 8 :].tobytes()
    each = np.unpackbits(whole, axis=1)
    return np.packbits(each[:, 32 - bits :]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits % 8 == 0:
        padded = np.zeros((count, 4), np.uint8)
        padded[:, 4 - bits // 8 :] = np.frombuffer(data, np.uint8).reshape(count, -1)
        return padded.view(">u4").ravel().astype("<u4")
    each = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, 32 - bits :] = each
    return np.packbits(whole, axis=1).view(">u4").ravel().astype("<u4")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; Hadoop writes local ones with a single slash."""
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", path))


def write_file(path: str, documents: Iterator[tuple[int | None, np.ndarray]], bits: int) -> int:
    """Write documents' token ids and return their number. The file appears under its name when complete.

    Documents without an id of their own come first.
    """
    system, place = _open(path)
    unfinished = f"{place}.{uuid.uuid4().hex}"
    doc_ids, unnamed, starts, offsets, waiting, held = [], 0, [0], [0], [], 0
    with system.open_output_stream(unfinished) as out:
        for doc_id, ids in documents:
            unnamed += doc_id is None
            doc_ids.append(doc_id or 0)
            starts.append(starts[-1] + len(ids))
            waiting.append(ids)
            held += len(ids)
            if held >= BLOCK:
                ids = np.concatenate(waiting)
                for at in range(0, held - held % BLOCK, BLOCK):
                    offsets.append(offsets[-1] + out.write(pack(ids[at : at + BLOCK], bits)))
                waiting, held = [ids[held - held % BLOCK :]], held % BLOCK
        if held:
            offsets.append(offsets[-1] + out.write(pack(np.concatenate(waiting), bits)))
        for numbers in (offsets, doc_ids, starts):
            out.write(np.array(numbers, "<i8").tobytes())
        out.write(TAIL.pack(NAME, bits, BLOCK, len(offsets) - 1, len(doc_ids), unnamed))
    system.move(unfinished, place)
    return starts[-1]


class TokenFile:
    """Reads a file of packed ids; only the stretches that are asked for are fetched."""

    def __init__(self, path: str):
        system, place = _open(path)
        self.file = system.open_input_file(place)
        end = self.file.size() - TAIL.size
        name, self.bits, self.block, blocks, n, self.unnamed = TAIL.unpack(self.file.read_at(TAIL.size, end))
        if name != NAME:
            raise ValueError(f"{path} is no file of packed token ids")
        size = 8 * (blocks + 1 + n + n + 1)
        index = np.frombuffer(self.file.read_at(size, end - size), "<i8")
        self.offsets, self.doc_ids, self.starts = np.split(index, [blocks + 1, blocks + 1 + n])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, counted over the whole file."""
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = start // self.block, (stop - 1) // self.block
        data = self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        count = min(int(self.starts[-1]), (last + 1) * self.block) - first * self.block
        return unpack(data, self.bits, count)[start - first * self.block : stop - first * self.block]

    def documents(self, together: int = 500) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, start and token ids, fetched for several documents at once."""
        for k in range(0, len(self.doc_ids), together):
            starts = self.starts[k : k + together + 1].tolist()
            ids = self.ids(starts[0], starts[-1])
            for at, start, stop in zip(range(k, k + together), starts, starts[1:]):
                doc_id = int(self.doc_ids[at]) if at >= self.unnamed else None
                yield doc_id, start, ids[start - starts[0] : stop - starts[0]]


@functools.lru_cache(maxsize=1)
def _word_bpe(tokenizer_json: str) -> WordBpe:
    """Kept by each Python worker for its next tasks. The library merges each distinct word once."""
    model = Tokenizer.from_str(tokenizer_json).model
    return WordBpe(tokenizer_json, lambda word: [t.id for t in model.tokenize(word)])


def write_corpus(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> list[tuple[str, int]]:
    """Encode all documents in ascending ``doc_id`` order into files of ``folder``.

    Each task writes one file of a range of ids, so the corpus never passes through one machine.
    Every document ends with ``end_id``. Returns each file's path and the number of ids before it.
    A task that runs twice writes the same file again. Rows with the same id are ordered by text;
    those without an id come first. Null and empty texts are the end alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    bits = (Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1).bit_length()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # as large as the vocabulary
    _open(folder)[0].create_dir(_open(folder)[1])

    def write(batches):
        coder, part = _word_bpe(shared.value), TaskContext.get().partitionId()
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        first = next(rows, None)
        if first is not None:
            encoded = ((d, np.append(coder.ids(text), np.uint32(end_id))) for d, text in chain([first], rows))
            path = f"{folder}/part-{part:06d}.tokens"
            n = write_file(path, encoded, bits)
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_tokens": n}], schema=FILES)

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = sorted(ordered.mapInArrow(write, "part long, path string, n_tokens long").collect())  # a row per file
    starts = accumulate((f.n_tokens for f in files), initial=0)
    return [(f.path, start) for f, start in zip(files, starts)]


def read_corpus(spark, files: list[tuple[str, int]]) -> DataFrame:
    """Per document of the files: where it starts in the corpus, its number of ids, and their CRC-32."""
    table = spark.createDataFrame(files, "path string, before long").repartition(max(1, len(files)))

    def read(batches):
        for batch in batches:
            for path, before in zip(*(c.to_pylist() for c in batch.columns)):
                rows = [(d, before + start, len(ids), zlib.crc32(ids.tobytes())) for d, start, ids in TokenFile(path).documents()]
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), CONTENTS)]
                yield pa.RecordBatch.from_arrays(columns, schema=CONTENTS)

    return table.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
