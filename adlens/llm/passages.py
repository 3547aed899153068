"""Find passages that repeat across documents, also where a few words differ.

Texts are cut into paragraphs at places that depend on the words around them only, so that a
passage copied into the middle of another text is cut there as it is at home. Paragraphs are
hashed into bands by their shingles; those that meet in a band are compared by Jaccard similarity,
and similar ones form components, of which one copy stays.

The bands come from one random order of all shingles that puts common ones last. A paragraph's
bands are its first few shingles in that order, as many as it takes for two paragraphs of the
wanted similarity to share one for certain. Rare shingles come first, so a band stays small even
if a phrase occurs in a third of all documents.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adlens.llm.components import connected_components
from adlens.llm.documents import id_and_text, whole_groups
from adlens.session import scratch_path, stored

SHINGLE = 5
SIMILAR = 0.8
APART = 5  # a cut has the least hash of this many shingles on either side
LEAST_WORDS = 16  # of neighbouring repeated paragraphs; shorter phrases repeat by chance
BUCKETS = 1 << 16  # counters of shingles, for their order

PARAGRAPHS = pa.schema([("content", pa.int64()), ("doc_id", pa.int64()), ("first_word", pa.int32()), ("last_word", pa.int32())])
BANDS = pa.schema([("band", pa.int64()), ("content", pa.int64()), ("shingles", pa.binary())])
COUNTS = pa.schema([("bucket", pa.int32()), ("n", pa.int64())])
AROUND = 64  # words on either side of a short repeated passage that are compared
RESYNC = 3  # equal words in a row after which an edit has ended
SKIPS = sorted(((i, j) for i in range(4) for j in range(4) if i or j), key=sum)  # words that one edit may change

WINDOWS = pa.schema(
    [("doc_id", pa.int64()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("before", pa.binary()), ("after", pa.binary())]
)
EXTENDED = pa.schema([(c, pa.int64()) for c in ("doc_id", "kept_in", "first_word", "last_word", "kept_first", "kept_last")])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
MIX = np.uint64(0x9E3779B97F4A7C15)
NONE = np.iinfo(np.uint64).max
GAP = [""] * (APART - SHINGLE + 1)  # words put after each text


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    return (values ^ (values >> np.uint64(31))) * MIX


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingles_of(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of the five words from each word of all texts on; where each text starts, and how many shingles it has.

    Case does not matter. ``NONE`` stands where a text has no five words left, and parts two texts by at least ``APART`` places.
    """
    split = [[*text.lower().split(), *GAP] for text in texts]
    sizes = np.array([*map(len, split)])
    n, firsts, counts = int(sizes.sum()), np.cumsum(sizes) - sizes, np.maximum(sizes - len(GAP) - SHINGLE + 1, 0)
    words = np.zeros(n + SHINGLE - 1, np.uint64)
    words[:n] = word_hashes([*chain.from_iterable(split)])
    hashed = words[:n]
    for k in range(1, SHINGLE):
        hashed = hashed * MIX + words[k : k + n]
    hashed = _mixed(hashed)
    hashed[np.arange(n) >= np.repeat(firsts + counts, sizes)] = NONE
    return hashed, firsts, counts


def cut(shingles: np.ndarray) -> np.ndarray:
    """Whether a paragraph starts at each place, not counting the starts of texts."""
    n = len(shingles)
    padded = np.full(n + 2 * APART, NONE)
    padded[APART : APART + n] = shingles
    nearby = functools.reduce(np.minimum, (padded[k : k + n + APART + 1] for k in range(APART)))
    return (shingles < nearby[:n]) & (shingles <= nearby[APART + 1 :])


def paragraphs(*texts: str) -> tuple[np.ndarray, ...]:
    """Shingles, and of each paragraph with at least one: its first and past-last shingle, a hash of its content, its text, and where that starts.

    Texts are cut together, since most are so short that each call would cost more than its work.
    """
    shingles, firsts, counts = shingles_of(texts)
    begins = cut(shingles)
    begins[firsts[counts > 0]] = True
    starts = np.flatnonzero(begins)
    text = np.searchsorted(firsts, starts, "right") - 1
    following = np.append(starts[1:], len(shingles)) - (SHINGLE - 1)
    ends = np.minimum(following, (firsts + counts)[text])  # shingles that lie wholly inside
    full = ends > starts
    starts, ends, text = starts[full], ends[full], text[full]
    total = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(shingles * (np.uint64(2) * shingles + np.uint64(1))))])
    return shingles, starts, ends, _mixed(total[ends] - total[starts] + (ends - starts).astype(np.uint64)), text, firsts[text]


def _slices(batches: Iterator[pa.RecordBatch], size: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, size) for batch in batches for k in range(0, len(batch), size))


def count_shingles(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each bucket occur in all documents; each task adds up its own first."""

    def count(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in _slices(batches):
            shingles = shingles_of(batch.column(1).to_pylist())[0]
            shingles = shingles[shingles != NONE]
            counts += np.bincount((shingles % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(counts)], schema=COUNTS)

    parts = id_and_text(docs).mapInArrow(count, "bucket int, n long")
    total = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # a row per bucket
    counts = np.zeros(BUCKETS, np.int64)
    counts[total.column("bucket").to_numpy()] = total.column("n").to_numpy()
    return counts


def bands(texts: list[str], counts: np.ndarray, similar: float) -> pa.Table:
    """A row per band of each distinct paragraph: the band, the paragraph, and its shingles in 32 bits each."""
    all_shingles, starts, ends, content, *_ = paragraphs(*texts)
    if not len(content):
        return BANDS.empty_table()
    sizes = ends - starts
    # Copies within the texts at hand are sent once.
    content, first = np.unique(content, return_index=True)
    sizes, starts = sizes[first], starts[first]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
    shingles = all_shingles[place]
    # Rare ones first, by order of magnitude; among those about as common the hash decides.
    common = np.log2(counts[(shingles % np.uint64(BUCKETS)).astype(np.int64)] + 1).astype(int)
    order = np.lexsort((shingles, owner * 64 + common))
    shingles, owner = shingles[order], owner[order]
    new = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])])
    shingles, owner = shingles[new], owner[new]
    sizes = np.bincount(owner, minlength=len(content))
    ends = np.cumsum(sizes)
    # Of n shingles, a similar paragraph has at least similar * n; so it has one of any n - that + 1.
    enough = sizes - np.ceil(similar * sizes - 1e-9).astype(int) + 1
    chosen = np.arange(len(owner)) - (ends - sizes)[owner] < enough[owner]
    offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32))
    held = pa.Array.from_buffers(pa.binary(), len(content), [None, offsets, pa.py_buffer(shingles.astype(np.uint32))])
    owner = owner[chosen]
    columns = [shingles[chosen].view(np.int64), content[owner].view(np.int64)]
    return pa.Table.from_arrays([*map(pa.array, columns), held.take(pa.array(owner))], schema=BANDS)


def compare(members: dict[int, bytes], similar: float) -> Iterator[tuple[int, int]]:
    """Links that join the paragraphs of a band that have at least this Jaccard similarity."""
    sets = sorted(((c, set(np.frombuffer(s, np.uint32).tolist())) for c, s in members.items()), key=lambda s: len(s[1]))
    joined = {content: content for content in members}

    def root(content: int) -> int:
        while joined[content] != content:
            content = joined[content]
        return content

    for i, (a, mine) in enumerate(sets):
        for b, theirs in sets[i + 1 :]:
            if len(mine) < similar * len(theirs):
                break  # the others are larger still
            both = len(mine & theirs)
            if both >= similar * (len(mine) + len(theirs) - both) and root(a) != root(b):
                joined[root(b)] = root(a)
                yield a, b


def similar_paragraphs(docs: DataFrame, similar: float) -> DataFrame:
    """Links between different paragraphs, by the hashes of their contents."""
    counts = docs.sparkSession.sparkContext.broadcast(count_shingles(docs))

    def deal(batches):
        for batch in _slices(batches):
            yield from bands(batch.column(1).to_pylist(), counts.value, similar).to_batches()

    def link(batches):
        for rows in whole_groups(batches):
            band, content = (rows.column(k).to_numpy() for k in (0, 1))
            edges = np.concatenate([[0], np.flatnonzero(band[1:] != band[:-1]) + 1, [len(band)]])
            found = []
            for k in np.flatnonzero(content[edges[:-1]] != content[edges[1:] - 1]):
                group = rows.slice(edges[k], edges[k + 1] - edges[k])
                found += compare(dict(zip(*(group.column(c).to_pylist() for c in (1, 2)))), similar)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=LINKS)

    dealt = id_and_text(docs).mapInArrow(deal, "band long, content long, shingles binary")
    return dealt.repartition("band").sortWithinPartitions("band", "content").mapInArrow(link, "a long, b long")


def locate(docs: DataFrame) -> DataFrame:
    """Every paragraph of every document: the hash of its content, and its first and last word."""

    def place(batches):
        for batch in _slices(batches):
            _, starts, ends, content, text, first = paragraphs(*batch.column(1).to_pylist())
            columns = [content.view(np.int64), batch.column(0).to_numpy()[text], starts - first, ends - first + SHINGLE - 2]
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, PARAGRAPHS)], schema=PARAGRAPHS)

    return id_and_text(docs).where("doc_id is not null").mapInArrow(place, "content long, doc_id long, first_word int, last_word int")


def follow(mine: np.ndarray, theirs: np.ndarray, similar: float) -> tuple[int, int, int]:
    """How many words of two texts go on alike from their start, and how many of those are equal.

    An edit may change, add or drop up to three words; at least the share ``similar`` must be equal.
    """
    mine, theirs = mine.tolist(), theirs.tolist()
    i = j = equal = 0
    best = (0, 0, 0)
    while i < len(mine) and j < len(theirs):
        if mine[i] == theirs[j]:
            i, j, equal = i + 1, j + 1, equal + 1
            if equal >= similar * max(i, j):
                best = (i, j, equal)
            continue
        for x, y in SKIPS:
            ahead = mine[i + x : i + x + RESYNC]
            if len(ahead) == RESYNC and ahead == theirs[j + y : j + y + RESYNC]:
                i, j = i + x, j + y
                break
        else:
            break
    return best


def _windows(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The hashed words around each span (``doc_id``, ``first_word``, ``last_word``), outward from it."""

    def look(batches):
        for batch in _slices(batches):
            rows = []
            for doc_id, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                words = word_hashes(text.lower().split()).astype(np.uint32)
                for span in wanted:
                    first, last = span["first_word"], span["last_word"]
                    before, after = words[max(0, first - AROUND) : first][::-1], words[last + 1 : last + 1 + AROUND]
                    rows.append((doc_id, first, last, before.tobytes(), after.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), WINDOWS)], schema=WINDOWS)

    wanted = spans.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "last_word")).alias("wanted"))
    texts = id_and_text(docs).join(wanted, "doc_id").select("doc_id", "text", "wanted")
    return texts.mapInArrow(look, from_arrow_schema(WINDOWS))


def extend(docs: DataFrame, short: DataFrame, similar: float, least_words: int) -> DataFrame:
    """Short repeated passages with the words around them that the document that keeps them has too, edited or not.

    Those that then have ``least_words`` equal words are returned, once for either document.
    """
    mine = short.select("doc_id", "first_word", "last_word")
    theirs = short.selectExpr("kept_in as doc_id", "kept_first as first_word", "kept_last as last_word")
    path = scratch_path(docs.sparkSession, "windows")
    _windows(docs, mine.union(theirs)).write.parquet(path)
    windows = docs.sparkSession.read.parquet(path)
    kept = windows.toDF("kept_in", "kept_first", "kept_last", "kept_before", "kept_after")
    pairs = short.join(windows, ["doc_id", "first_word", "last_word"]).join(kept, ["kept_in", "kept_first", "kept_last"])
    columns = [*EXTENDED.names, "before", "after", "kept_before", "kept_after"]

    def compare_around(batches):
        for batch in batches:
            found = []
            for doc_id, kept_in, first, last, kept_first, kept_last, *around in zip(*(c.to_pylist() for c in batch.columns)):
                before, after, kept_before, kept_after = (np.frombuffer(w, np.uint32) for w in around)
                i, j, equal = follow(before, kept_before, similar)
                k, m, more = follow(after, kept_after, similar)
                if min(last - first, kept_last - kept_first) + 1 + equal + more >= least_words:
                    whole, kept_whole = (first - i, last + k), (kept_first - j, kept_last + m)
                    found += [(doc_id, kept_in, *whole, *kept_whole), (kept_in, kept_in, *kept_whole, *kept_whole)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=EXTENDED)

    return pairs.select(columns).mapInArrow(compare_around, from_arrow_schema(EXTENDED)).distinct()


def merge(repeated: DataFrame, least_words: int) -> DataFrame:
    """Repeated paragraphs as passages: neighbours that the same document keeps are one.

    A stretch of neighbouring paragraphs counts as a whole, whichever documents keep its parts, and
    ``long`` says whether it has ``least_words`` words.
    """
    in_order = Window.partitionBy("doc_id").orderBy("first_word", "last_word", "kept_in")
    reached = F.max("last_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_word") > reached + 1, F.lit(True))
    marked = repeated.withColumn("apart", apart).withColumn("other", F.col("apart") | (F.col("kept_in") != F.lag("kept_in").over(in_order)))
    numbered = marked.select(
        *repeated.columns,
        F.sum(F.col("apart").cast("int")).over(in_order).alias("stretch"),
        F.sum(F.col("other").cast("int")).over(in_order).alias("passage"),
    )
    parts = numbered.groupBy("doc_id", "stretch", "passage", "kept_in").agg(
        *(f(c).alias(c) for c, f in {"first_word": F.min, "last_word": F.max, "kept_first": F.min, "kept_last": F.max}.items())
    )
    stretch = Window.partitionBy("doc_id", "stretch")
    words = F.max("last_word").over(stretch) - F.min("first_word").over(stretch) + 1
    return parts.withColumn("long", words >= least_words).drop("stretch", "passage")


def repeated_passages(docs: DataFrame, similar: float = SIMILAR, least_words: int = LEAST_WORDS) -> DataFrame:
    """The passages that a document shares with others: first and last word, and the document that keeps them.

    ``kept_in`` is the least ``doc_id`` of the component of similar paragraphs; ``removed`` is true
    in all other documents. Words are parted by white space and counted from 0. Neighbouring
    paragraphs kept in the same document are one passage. Stretches of neighbouring passages under
    ``least_words`` words are first extended by the words around them, which may be edited, as far as
    the document that keeps them goes on alike. Those still shorter are left alone, and so are texts of fewer than five words, null texts and
    repeats within one document. Rows without ``doc_id`` are ignored; rows that share one are one document.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "paragraphs")
    locate(docs).write.parquet(path)
    placed = spark.read.parquet(path)
    joined = connected_components(similar_paragraphs(docs, similar))
    # A paragraph's copies are counted first, so that a very common one is a single row from here on.
    place = F.min(F.struct("doc_id", "first_word", "last_word"))
    contents = placed.groupBy("content").agg(place.alias("least"), F.max("doc_id").alias("most"))
    rooted = contents.join(joined, contents.content == joined.node, "left").withColumn("root", F.coalesce("component", "content"))
    shared = rooted.groupBy("root").agg(F.min("least").alias("kept"), F.max("most").alias("most")).where("kept.doc_id < most")
    kept = rooted.join(shared, "root").selectExpr(
        "content", "kept.doc_id as kept_in", "kept.first_word as kept_first", "kept.last_word as kept_last"
    )
    merged = stored(merge(placed.join(kept, "content").drop("content").distinct(), least_words), "passages")
    short = merged.where("not long and doc_id != kept_in")
    whole = merged.where("long").select(EXTENDED.names).union(extend(docs, short, similar, least_words))
    return merge(whole, least_words).select(
        "doc_id", "first_word", "last_word", "kept_in", (F.col("doc_id") != F.col("kept_in")).alias("removed")
    )
