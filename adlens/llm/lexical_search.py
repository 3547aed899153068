"""Find the documents that fit given items best by their words, with one pass over the documents.

The search is turned around: the index is built over the items, which are few, and sent to every
task. Each document's term counts then stream through it and add to the scores of the items that
hold those terms. A task keeps the best documents of each item in a heap of bounded size, and the
heaps are merged at the end. So documents are neither indexed nor shuffled.
"""

from __future__ import annotations

import heapq
import math
import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.documents import blocks, id_and_text

COUNTS = pa.schema([("term", pa.int32()), ("documents", pa.int64()), ("terms", pa.int64())])
BEST = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])
ANY = -1  # stands for all terms in the counts

_KEPT = (string.ascii_letters + string.digits).encode()
_TERMS = bytes(c + 32 * (65 <= c <= 90) if c in _KEPT or c > 127 else 32 for c in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A to Z in lower case."""
    return text.encode().translate(_TERMS).split()


class ItemIndex:
    """For each term of the items, the items that hold it and how often."""

    def __init__(self, texts: list[str]):
        self.size = len(texts)
        counts = [Counter(terms_of(text)) for text in texts]
        self.terms = {term: k for k, term in enumerate(dict.fromkeys(term for c in counts for term in c))}
        found = [(self.terms[term], item, n) for item, c in enumerate(counts) for term, n in c.items()]
        term, self.item, self.times = np.array(sorted(found), np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(term, np.arange(len(self.terms) + 1))

    def weigh(self, n_documents: int, holding: dict[int, int]) -> None:
        """Give each term its weight, greater for rare ones; ``holding`` counts the documents that hold it."""
        ratio = (2 * n_documents + 2) / (2 * np.array([holding.get(k, 0) for k in range(len(self.terms))]) + 1)
        self.weights = np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64)

    def counts(self, terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Which terms of the items are among these, and how often."""
        known = self.terms
        return np.unique([known[term] for term in terms if term in known], return_counts=True)

    def scores(self, terms: list[bytes], length: int) -> np.ndarray:
        """The score of a document for each item; ``length`` is its relative length in percent, partly levelled."""
        scores = np.zeros(self.size, np.int64)
        term, times = self.counts(terms)
        if len(term):
            parts = self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length))
            starts, sizes = self.starts[term], self.starts[term + 1] - self.starts[term]
            places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            np.add.at(scores, self.item[places], np.repeat(parts, sizes) * self.times[places])
        return scores


class BestDocuments:
    """The documents with the highest scores of each item; of equal ones the least id, and those without id last."""

    def __init__(self, items: int, most: int):
        self.heaps: list[list[tuple[int, bool, int]]] = [[] for _ in range(items)]
        self.most, self.least = most, np.ones(items, np.int64)

    def add(self, doc_id: int | None, scores: np.ndarray) -> None:
        for item in np.flatnonzero(scores >= self.least).tolist():
            heap, entry = self.heaps[item], (int(scores[item]), doc_id is not None, -(doc_id or 0))
            if len(heap) < self.most:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.most:
                self.least[item] = heap[0][0]

    def rows(self) -> Iterator[tuple[int, int | None, int]]:
        for item, heap in enumerate(self.heaps):
            yield from ((item, -key if named else None, score) for score, named, key in heap)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _count_terms(texts: DataFrame, index: Broadcast) -> dict[int, tuple[int, int]]:
    """Documents that hold each term of the items; for ``ANY``, documents with terms and the number of all terms."""

    def count(batches):
        held, documents, total = np.zeros(len(index.value.terms), np.int64), 0, 0
        for batch in batches:
            for text in batch.column(1).to_pylist():
                terms = terms_of(text)
                held[index.value.counts(terms)[0].astype(np.int64)] += 1
                documents, total = documents + bool(terms), total + len(terms)
        yield _batch([(ANY, documents, total), *((k, int(held[k]), 0) for k in np.flatnonzero(held))], COUNTS)

    parts = texts.mapInArrow(count, "term int, documents long, terms long")
    rows = parts.groupBy("term").agg(F.sum("documents"), F.sum("terms")).collect()  # at most a row per term of the items
    return {term: (documents, total) for term, documents, total in rows}


def _search_block(texts: DataFrame, items: list[tuple[int | None, str]], most: int) -> DataFrame:
    """The best documents of a block of items."""
    spark = texts.sparkSession
    index = ItemIndex([text for _, text in items])
    counted = _count_terms(texts, spark.sparkContext.broadcast(index))
    n_documents, n_terms = counted.get(ANY, (0, 0))
    index.weigh(n_documents, {term: documents for term, (documents, _) in counted.items()})
    weighed = spark.sparkContext.broadcast(index)

    def search(batches):
        best = BestDocuments(weighed.value.size, most)
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = terms_of(text)
                if terms:
                    best.add(doc_id, weighed.value.scores(terms, 25 + 75 * len(terms) * n_documents // n_terms))
        rows = list(best.rows())
        if rows:
            yield _batch(rows, BEST)

    names = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(items)], "item int, item_id long")
    found = texts.mapInArrow(search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """For each item (``item_id``, ``text``), the ``most`` documents that fit it best, with rank and score.

    A term counts more the fewer documents hold it, and less for each further time that a document
    repeats it; long documents need more of it. Documents that share no term with an item are not
    returned for it. Equal scores are ranked by ``doc_id``, null last. Repeated documents are ranked
    each. Repeated items count once; different texts of one ``item_id`` are searched as one text. The
    items are handled in blocks of bounded size, and each block reads the documents twice.
    """
    merged = items.where("text is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text")
    )
    texts = id_and_text(docs)
    return reduce(DataFrame.union, (_search_block(texts, block, most) for block in blocks(merged)))
