"""Find near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are sorted by their rank in the binary Gray code, where neighbours tend to share
long patterns of bits. An index over that order keeps, for each group of neighbours, the bits
that all of them share. Two groups whose shared bits already differ in too many places hold no
near pair, so they are passed over without looking at their members.

The topmost patterns deal the work out to tasks: of six blocks of bits, two fingerprints that
differ in at most four bits share at least two whole blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.components import connected_components
from adlens.llm.documents import id_and_text, map_rows, whole_groups
from adlens.session import stored

SHINGLE = 4
MAX_BITS = 4
SEED = 42
LEAF = 64  # fingerprints in a group at the bottom of the index
FAN = 8  # groups in the group above
HOT = 50_000  # fingerprints of one topmost pattern that one task compares with as many others

FINGERPRINTS = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64()), ("content", pa.int64())])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The bits that over half of the text's hashed word shingles have set, as a signed long.

    Words are parted by ASCII white space, with A to Z in lower case. A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()  # bytes: other letters and spaces stay as they are
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    # Sums of up to 255 rows fit in a byte, which numpy adds many at a time.
    counts = sum(bits[k : k + 255].sum(axis=0, dtype=np.uint8).astype(np.int64) for k in range(0, len(bits), 255))
    return int(np.packbits(2 * counts > len(bits), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint and a hash of its whole text."""

    def start():
        return lambda doc_id, text, content: (doc_id, fingerprint(text), content)

    return map_rows(id_and_text(docs).withColumn("content", content_hash()), start, FINGERPRINTS)


def content_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each pattern in the binary Gray code."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Groups of neighbours in Gray order, each with the bits that are set in all and in any member."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits[np.argsort(gray_rank(bits), kind="stable")]
        self.component = np.arange(len(bits))
        self.levels = []
        size = LEAF
        while True:
            starts = np.arange(0, len(bits), size)
            self.levels.append((size, np.bitwise_and.reduceat(self.bits, starts), np.bitwise_or.reduceat(self.bits, starts)))
            if len(starts) == 1:
                break
            size *= FAN

    def _members(self, level: int, group: int) -> slice:
        size = self.levels[level][0]
        return slice(group * size, min((group + 1) * size, len(self.bits)))

    def _join_members(self, left: slice, right: slice, most: int) -> None:
        near = np.bitwise_count(self.bits[left, None] ^ self.bits[None, right]) <= most
        i, j = np.nonzero(near)
        a, b = self.component[left][i], self.component[right][j]
        apart = a != b
        a, b = a[apart], b[apart]
        while len(a):
            # Give every component the least one that it touches, until the links join nothing new.
            least = np.arange(len(self.bits))
            np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
            while (least[least] != least).any():
                least = least[least]
            self.component = least[self.component]
            a, b = least[a], least[b]
            apart = a != b
            a, b = a[apart], b[apart]

    def join(self, most: int) -> None:
        """Put fingerprints that differ in at most ``most`` bits, directly or by steps, in one component."""
        todo = [(len(self.levels) - 1, 0, 0)]
        while todo:
            level, left, right = todo.pop()
            mine, theirs = self._members(level, left), self._members(level, right)
            one = self.component[mine.start]
            if (self.component[mine] == one).all() and (self.component[theirs] == one).all():
                continue  # all joined already: another link between them adds nothing
            if level == 0:
                self._join_members(mine, theirs, most)
                continue
            _, every, some = self.levels[level - 1]
            below = range(left * FAN, min((left + 1) * FAN, len(every)))
            across = range(right * FAN, min((right + 1) * FAN, len(every)))
            pairs = np.array([(i, j) for i in below for j in across if i <= j])
            i, j = pairs.T
            differing = np.bitwise_count((every[i] & ~some[j]) | (every[j] & ~some[i]))
            # Near groups come last on the list and so first in turn; they join most of the rest.
            pairs = pairs[differing <= most]
            pairs = pairs[np.argsort(pairs[:, 0] - pairs[:, 1], kind="stable")]
            todo += [(level - 1, int(a), int(b)) for a, b in pairs]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """One link from each fingerprint to the first of its component: enough to join them all."""
        other = np.flatnonzero(self.component != np.arange(len(self.bits)))
        return self.bits[other], self.bits[self.component[other]]


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of each topmost pattern that has several; rows come sorted by pattern."""
    for rows in whole_groups(batches):
        keys, bits = (c.to_numpy() for c in rows.columns)
        edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        for group in np.flatnonzero(np.diff(edges) > 1):
            yield bits[edges[group] : edges[group + 1]]


def near_links(distinct: DataFrame, most: int = MAX_BITS, hot: int = HOT) -> DataFrame:
    """Links that join all fingerprints (column ``bits``, without repeats) within ``most`` differing bits."""
    edges = np.linspace(0, 64, most + 3).round().astype(int)
    blocks = [sum(1 << int(b) for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]
    patterns = F.array(*(F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)))
    dealt = distinct.select("bits", F.explode(patterns).alias("pattern"))
    # A pattern with very many fingerprints is cut into parts, and each pair of parts gets a task.
    crowded = dealt.groupBy("pattern").count().where(F.col("count") > hot)
    crowded = crowded.select("pattern", F.ceil(F.col("count") / hot).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("bits"), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.xxhash64("pattern", F.least(part, k), F.greatest(part, k))
    )
    dealt = dealt.join(crowded, "pattern", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("pattern")).otherwise(pairs)).alias("task"), "bits"
    )

    def link(batches):
        for bits in _patterns(batches):
            index = GrayIndex(bits.view(np.uint64))
            index.join(most)
            a, b = index.links()
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], schema=LINKS)

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(link, "a long, b long")


def _grouped(docs: DataFrame) -> DataFrame:
    """Per document: fingerprint, content, and ``first``, the least id and content of its group."""
    printed = stored(fingerprints(docs), "fingerprints")
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "content")))
    distinct = printed.groupBy("bits").agg(first.alias("first"))
    joined = connected_components(near_links(distinct.select("bits")))
    rooted = distinct.join(joined, distinct.bits == joined.node, "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("root")
    )
    named = rooted.select("bits", "root").join(rooted.groupBy("root").agg(F.min("first").alias("first")), "root")
    return printed.join(named, "bits").select("doc_id", "bits", "content", "first")


def groups(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint in hexadecimal digits and the least ``doc_id`` that it is linked to.

    Documents whose fingerprints differ in at most four bits are linked, and so are those linked
    to a common one. Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows are returned each, with the same group.
    """
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return _grouped(docs).select("doc_id", digits.alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of each group, of the document with the least ``doc_id``; columns unchanged.

    A row that is repeated with its ``doc_id`` stays once. Different texts that share a ``doc_id``
    are judged each by its own group. Rows without ``doc_id`` all stay.
    """
    key = ["doc_id", "content"]
    counted = _grouped(docs).where("doc_id is not null").groupBy(*key).agg(F.count("*").alias("n"), F.first("first").alias("first"))
    kept = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("content") == F.col("first.content"))
    special = stored(counted.where(~kept | (F.col("n") > 1)).select(*key, kept.alias("kept")), "copies")

    def matching(rows: DataFrame) -> Column:
        return (docs.doc_id == rows.doc_id) & (F.xxhash64(F.coalesce(docs.text, F.lit(""))) == rows.content)

    once = docs.join(special.where("kept"), matching(special), "left_semi")
    once = once.withColumn("_content", content_hash()).dropDuplicates(["doc_id", "_content"])
    return docs.join(special, matching(special), "left_anti").select(docs.columns).union(once.select(docs.columns))
