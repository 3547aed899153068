"""Find documents that hold passages of benchmark items, also edited ones.

Word sequences of the items serve as seeds, the rarest of each stretch: a document that holds one is
aligned with that item around the place where the seed lies. The Smith-Waterman alignment allows
for words that were changed, left out or put in.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adlens.llm.documents import blocks, id_and_text

SEED_WORDS = 4
RARE = 3  # items up to which a sequence that they share is a seed anyway
STRETCH = 6  # neighbouring sequences of which the rarest is a seed, however many items share it
SIMILAR = 0.8  # share of an item's words that the alignment must find
LONG_WORDS = 13  # matched words that make a close passage count whatever share of the item they are
SHORT_WORDS = 8  # as many are enough of a short item, if they are a share of CLOSE
CLOSE = 0.6  # share of a close passage's words that match
MATCH, MISMATCH, GAP = 2, -1, -1

PASSAGES = pa.schema(
    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]
)
_DROPPED = string.punctuation.encode()


def words_of(text: str) -> list[bytes]:
    """The words in lower case and without ASCII punctuation."""
    return text.lower().encode().translate(None, _DROPPED).split()


def _sequences(words: list[bytes], size: int):
    return zip(*(words[k:] for k in range(size)))


def item_sequences(words: list[bytes]) -> list[tuple]:
    """The sequences of an item that may be seeds; one that is shorter than a seed is a single sequence."""
    return list(_sequences(words, min(SEED_WORDS, len(words)))) if words else []


def choose_seeds(items: dict[int, list[bytes]], crowded: dict[tuple, int]) -> dict[tuple, list[tuple[int, int]]]:
    """Map each seed to the items that hold it and its places there.

    ``crowded`` says how many items share a sequence, where they are more than ``RARE``. Such
    sequences, common instructions for example, are seeds only where no rarer one is near, so a
    passage that many items share still has some.
    """
    seeds = defaultdict(list)
    for item, words in items.items():
        sequences = item_sequences(words)
        sharing = [crowded.get(sequence, 0) for sequence in sequences]
        chosen = {at for at, n in enumerate(sharing) if not n}
        for start in range(max(1, len(sharing) - STRETCH + 1)):
            chosen.add(min(range(start, min(start + STRETCH, len(sharing))), key=sharing.__getitem__, default=-1))
        for at in sorted(chosen - {-1}):
            seeds[sequences[at]].append((item, at))
    return dict(seeds)


def align(item: list[bytes], passage: list[bytes]) -> tuple[int, int, int]:
    """The best local alignment: how many of the item's words it matches, and its first and last word."""
    codes = {word: k for k, word in enumerate(dict.fromkeys(item))}
    text = np.array([codes.get(word, -1) for word in passage])
    n = len(text) + 1
    steps = GAP * np.arange(n)
    score, matched, first = np.zeros(n, int), np.zeros(n, int), np.arange(n)
    best = (0, 0, 0, 0)
    for word in item:
        same = text == codes[word]
        diagonal = score[:-1] + np.where(same, MATCH, MISMATCH)
        above = score[1:] + GAP
        now, hits, begin = np.zeros(n, int), np.zeros(n, int), np.arange(n)
        take = diagonal >= above
        now[1:] = np.maximum(np.where(take, diagonal, above), 0)
        kept = now[1:] > 0
        hits[1:] = np.where(kept, np.where(take, matched[:-1] + same, matched[1:]), 0)
        begin[1:] = np.where(kept, np.where(take, first[:-1], first[1:]), begin[1:])
        # Words put into the passage: each cell may also continue the best one to its left.
        reach = np.maximum.accumulate(now - steps)
        source = np.maximum.accumulate(np.where(now - steps == reach, np.arange(n), 0))
        better = reach + steps > now
        now = np.where(better, reach + steps, now)
        hits, begin = np.where(better, hits[source], hits), np.where(better, begin[source], begin)
        score, matched, first = now, hits, begin
        end = int(score.argmax())
        best = max(best, (int(score[end]), int(matched[end]), int(first[end]), end - 1))
    return best[1:]


class ItemIndex:
    """A block of benchmark items and the seeds that lead to them."""

    def __init__(self, items: list[tuple[int, str]], crowded: dict[tuple, int]):
        self.ids = [item_id for item_id, _ in items]
        self.words = {k: words_of(text) for k, (_, text) in enumerate(items)}
        self.counts = {k: Counter(words) for k, words in self.words.items()}
        self.seeds = choose_seeds(self.words, crowded)
        self.by_size = defaultdict(set)
        for seed in self.seeds:
            self.by_size[len(seed)].add(seed)

    def passages(self, text: str, similar: float) -> dict[int, tuple[float, int, int]]:
        """For each item that the text holds, or a long part of: the share of its words found, the first and the last word."""
        words = words_of(text)
        found: dict[int, tuple[float, int, int]] = {}
        for size, seeds in self.by_size.items():
            if seeds.isdisjoint(_sequences(words, size)):
                continue
            done: dict[int, int] = {}
            for at, sequence in enumerate(_sequences(words, size)):
                for item, place in self.seeds.get(sequence, ()) if sequence in seeds else ():
                    if at < done.get(item, 0):
                        continue  # inside a stretch that was already aligned with this item
                    wanted = self.words[item]
                    slack = len(wanted) // 4 + 1
                    start = max(0, at - place - slack)
                    stop = at - place + len(wanted) + slack
                    enough = min(LONG_WORDS, max(SHORT_WORDS, CLOSE * len(wanted)))
                    there = (self.counts[item] & Counter(words[start:stop])).total()
                    if there < min(enough, similar * len(wanted)):
                        continue  # the alignment cannot match more words than both have
                    hits, first, last = align(wanted, words[start:stop])
                    done[item] = max(at + 1, start + last + 1)
                    share = hits / len(wanted)
                    long = hits >= enough and hits >= CLOSE * (last - first + 1)
                    if (share >= similar or long) and share > found.get(self.ids[item], (0,))[0]:
                        found[self.ids[item]] = (share, start + first, start + last)
        return found


def crowded_sequences(items: DataFrame) -> DataFrame:
    """The items (``item_id``, ``text``), each with the sequences that more than ``RARE`` items share and their number."""

    def deal(batches):
        for batch in batches:
            for item_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = [b" ".join(sequence) for sequence in set(item_sequences(words_of(text)))]
                yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(found), pa.int64()), pa.array(found, pa.binary())], ["item_id", "sequence"])

    dealt = items.mapInArrow(deal, "item_id long, sequence binary").distinct()
    crowded = dealt.groupBy("sequence").count().where(F.col("count") > RARE)
    mine = dealt.join(crowded, "sequence").groupBy("item_id").agg(F.collect_list(F.struct("sequence", "count")).alias("crowded"))
    return items.join(mine.withColumnRenamed("item_id", "of"), F.col("item_id").eqNullSafe(F.col("of")), "left").select("item_id", "text", "crowded")


def _indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The items in blocks of bounded size, each sent to every task. How they are cut changes no result."""
    texts = benchmark.where("text is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
    # Rows with the same id are told apart by a line break of their own, which no word crosses.
    items = texts.agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
    for block in blocks(crowded_sequences(items)):
        crowded = {tuple(bytes(c["sequence"]).split()): c["count"] for _, _, found in block for c in found or ()}
        index = ItemIndex([(item_id, text) for item_id, text, _ in block], crowded)
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def find_passages(docs: DataFrame, benchmark: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """One row per document and benchmark item of which it holds a copy or a long part, edited or not.

    The document has at least ``similar`` of the item's words, or a passage with few other words
    between that matches ``LONG_WORDS`` of them; of a short item, a share of ``CLOSE`` and
    ``SHORT_WORDS`` are enough. ``similarity`` is the share of the item's words found.
    ``first_word`` and ``last_word`` count the document's words from 0. Items and documents
    without words match nothing; a null text has none. Different texts with the same ``item_id`` are
    one item. Repeated documents are reported each.
    """
    texts = id_and_text(docs)
    found = (texts.mapInArrow(partial(_search, index, similar), from_arrow_schema(PASSAGES)) for index in _indexes(benchmark))
    return reduce(DataFrame.union, found)


def _search(index: Broadcast, similar: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (doc_id, item_id, *passage)
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
            for item_id, passage in index.value.passages(text, similar).items()
        ]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PASSAGES)], schema=PASSAGES)


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of documents that hold no benchmark item and no long part of one, columns unchanged.

    Each row is judged by its own text, also where ``doc_id`` is null or repeated.
    """

    def clean(index: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([not index.value.passages(text or "", SIMILAR) for text in texts], pa.bool_()))

    return reduce(lambda kept, index: kept.mapInArrow(partial(clean, index), docs.schema), _indexes(benchmark), docs)
