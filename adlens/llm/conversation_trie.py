"""The tree of beginnings that conversations share, one node for each distinct sequence of first turns.

Shared beginnings need to be computed only once, for example when a model reads many conversations
with the same system prompt. Distinct conversations are sorted by their turns and cut into blocks of
equal size, so a beginning that very many of them share is spread over many tasks. Each block builds
a z-fast trie: nodes without a fork are left out, and the others are found by a binary search over
the depths whose binary numbers end in most zeros. Only beginnings that reach across the edge of a
block are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adlens.llm.documents import map_rows, whole_groups
from adlens.operators.sequence import POSITION, global_positions
from adlens.session import stored

SYMBOL = 20  # bytes of a turn in a path: a digest of role and text, and the number of words
BLOCK = 5_000  # distinct conversations in one trie
LISTED = 50_000  # ids in one piece of a list

TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("symbol", pa.binary())])
LISTS = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ids", pa.string())])
PATHS = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = pa.schema(
    [("key", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS)]
    + [("ends_sha256", pa.string()), ("shared", pa.bool_()), ("parent_conv_id", pa.int64()), ("parent_key", pa.binary())]
)


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` whose binary form ends in most zeros."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class Node:
    """A fork or end. It stands for all depths from below its parent to its own, which have the same conversations."""

    def __init__(self, path: bytes, parent: Node | None):
        self.path, self.depth, self.parent, self.children = path, len(path) // SYMBOL, parent, 0
        self.conv_id, self.n_convs, self.ends, self.leaves, self.saved = None, 0, None, 0, 0
        self.seen = self.reach = -1  # depth down to which it also stands in the blocks before and after

    def words(self, depth: int) -> int:
        """In the last turn of the first ``depth``."""
        return int.from_bytes(self.path[SYMBOL * depth - 4 : SYMBOL * depth], "big")

    def upwards(self) -> Iterator[Node]:
        node = self
        while node:
            yield node
            node = node.parent


class ZFastTrie:
    """Nodes by their handles: the part of their path whose length is the two-fattest that is theirs alone."""

    def __init__(self):
        self.root = Node(b"", None)
        self.handles: dict[bytes, Node] = {}
        self.names: dict[bytes, Node] = {}  # by the shortest part of the path that is theirs alone
        self.nodes = [self.root]

    def _enter(self, node: Node) -> None:
        above = node.parent.depth
        self.handles[node.path[: SYMBOL * two_fattest(above, node.depth)]] = node
        self.names[node.path[: SYMBOL * (above + 1)]] = node

    def _leave(self, node: Node) -> None:
        above = node.parent.depth
        del self.handles[node.path[: SYMBOL * two_fattest(above, node.depth)]]
        del self.names[node.path[: SYMBOL * (above + 1)]]

    def exit_node(self, path: bytes) -> Node:
        """The node at or above which a path leaves the trie, in as many steps as the path's length has bits."""
        found, low, high = self.root, 0, len(path) // SYMBOL
        while low < high:
            depth = two_fattest(low, high)
            node = self.handles.get(path[: SYMBOL * depth])
            if node:
                found, low = node, node.depth
            else:
                high = depth - 1
        if path.startswith(found.path):
            return self.names.get(path[: SYMBOL * (found.depth + 1)], found) if len(path) > len(found.path) else found
        return found

    def _add(self, path: bytes, parent: Node) -> Node:
        node = Node(path, parent)
        parent.children += 1
        self.nodes.append(node)
        self._enter(node)
        return node

    def insert(self, path: bytes) -> Node:
        """The node where the path ends; it is made if there is none."""
        node = self.exit_node(path)
        depth = common_depth(path, node.path)
        if depth < node.depth:
            above = node.parent
            self._leave(node)
            fork = self._add(path[: SYMBOL * depth], above)
            above.children -= 1  # the fork takes the node's place
            node.parent, fork.children = fork, 1
            self._enter(node)
            node = fork
        return node if len(path) == len(node.path) else self._add(path, node)


def common_depth(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    low, high = 0, min(len(a), len(b)) // SYMBOL
    while low < high:
        middle = (low + high + 1) // 2
        if a[SYMBOL * low : SYMBOL * middle] == b[SYMBOL * low : SYMBOL * middle]:
            low = middle
        else:
            high = middle - 1
    return low


def block_nodes(rows: list[tuple], before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """Rows of ``NODES`` for a block, given as sorted rows of ``PATHS``; nodes without a fork are written out too.

    ``before`` and ``after`` are the neighbouring paths outside. Nodes that reach there are marked as
    shared, and the block counts only what it adds to them, so that sums over the blocks are right.
    """
    trie = ZFastTrie()
    for path, conv_id, n_convs, ends in rows:
        node = trie.insert(path)
        node.conv_id, node.n_convs, node.ends = conv_id, n_convs, ends
    first, last = trie.insert(rows[0][0]), trie.insert(rows[-1][0])
    if before is not None:
        for node in first.upwards():
            node.seen = common_depth(before, first.path)
    if after is not None:
        for node in last.upwards():
            node.reach = common_depth(last.path, after)
    nodes = sorted(trie.nodes, key=lambda node: node.depth)
    for node in reversed(nodes):
        above = node.parent
        node.leaves += not node.children and node.reach < node.depth
        node.depths = range(above.depth + 1 if above else 0, node.depth + 1)
        node.gains = [(node.n_convs - (depth > node.seen)) * node.words(depth) for depth in node.depths]
        node.saved += sum(node.gains)
        if above:
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
            above.n_convs, above.leaves, above.saved = above.n_convs + node.n_convs, above.leaves + node.leaves, above.saved + node.saved
    trie.root.key, trie.root.entry = hashlib.md5(), (None, None)
    for node in nodes:
        above = node.parent or node
        key, parent, saved = above.key.copy(), above.entry, node.saved
        for depth, gain in zip(node.depths, node.gains):
            key.update(node.path[SYMBOL * (depth - 1) : SYMBOL * depth] if depth else b"")
            here, at_end = key.digest(), depth == node.depth
            shared = depth <= max(node.seen, node.reach)
            children = (node.children if at_end else 1) - (depth < node.seen)
            counts = (node.n_convs, children, node.leaves, saved)
            yield here, depth, node.conv_id, *counts, node.ends if at_end else None, shared, *parent
            parent, saved = (node.conv_id, here if shared else None), saved - gain
        node.key, node.entry = key, parent


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def list_ids(rows: Iterator[tuple[bytes, int]]) -> Iterator[tuple]:
    """Rows of ``LISTS``: the ids of each path, joined by commas, in pieces of bounded length."""
    for path, found in groupby(rows, itemgetter(0)):
        ids: list[int] = []
        for _, conv_id in found:
            if len(ids) == LISTED:
                yield path, ids[0], len(ids), ",".join(map(str, ids))
                ids = []
            ids.append(conv_id)
        yield path, ids[0], len(ids), ",".join(map(str, ids))


def join_lists(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of ``PATHS``: pieces of a path's list, which come in order, as one digest."""
    for path, pieces in groupby(rows, itemgetter(0)):
        least, total, digest = None, 0, hashlib.sha256()
        for _, conv_id, n_convs, ids in pieces:
            digest.update(("," if total else "").encode() + ids.encode())
            least, total = conv_id if least is None else least, total + n_convs
        yield path, least, total, digest.hexdigest()


def distinct_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of turns with the least id, the number and a digest of the conversations that have it."""

    def start():
        def each(conv_id, turn, role, text):
            content = hashlib.md5(f"{len(role)} {role}{text}".encode()).digest()
            return conv_id, turn, content + len(text.encode().split()).to_bytes(4, "big")

        return each

    filled = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    read = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)
    said = map_rows(read, start, TURNS)
    if conversations is not None:
        empty = conversations.where("conv_id is not null")
        said = said.union(empty.select(F.col("conv_id").cast("long"), F.lit(None).cast("long"), F.lit(None).cast("binary")))
    # Each task has a range of ids, so that it lists the conversations with the same turns in one row.
    ranged = stored(said, "turns").repartitionByRange("conv_id")
    in_order = F.sort_array(F.collect_list(F.when(F.col("symbol").isNotNull(), F.struct("turn", F.hex("symbol").alias("symbol")))))
    paths = ranged.groupBy("conv_id").agg(F.unhex(F.array_join(in_order.symbol, "")).alias("path")).select("path", "conv_id")
    lists = paths.sortWithinPartitions("path", "conv_id").mapInArrow(lambda b: _batches(list_ids(_rows(b)), LISTS), from_arrow_schema(LISTS))
    dealt = lists.repartition("path").sortWithinPartitions("path", "conv_id")
    return dealt.mapInArrow(lambda b: _batches(join_lists(_rows(b)), PATHS), from_arrow_schema(PATHS))


def _blocks(paths: DataFrame, size: int) -> DataFrame:
    """Sorted paths in blocks of ``size``; each block also gets its neighbours, with ``side`` -1 and 1."""
    placed, total = global_positions(paths, ["path"])
    at, last = F.col(POSITION), max(total - 1, 0) // size
    block = F.floor(at / size).cast("long")
    places = F.array(
        F.struct(block.alias("block"), F.lit(0).alias("side")),
        F.when((F.pmod(at, F.lit(size)) == size - 1) & (block < last), F.struct((block + 1).alias("block"), F.lit(-1).alias("side"))),
        F.when((F.pmod(at, F.lit(size)) == 0) & (block > 0), F.struct((block - 1).alias("block"), F.lit(1).alias("side"))),
    )
    dealt = placed.select(F.explode(F.array_compact(places)).alias("place"), POSITION, *PATHS.names)
    return dealt.select("place.block", POSITION, "place.side", *PATHS.names).repartition("block").sortWithinPartitions("block", POSITION)


def nodes(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per distinct beginning of conversations: their first ``depth`` turns, each with role and text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name more ids, which
    count as conversations without turns if they have none. Columns: ``conv_id``, the least of the
    conversations that begin so; ``depth``; ``parent_conv_id`` of the beginning one turn shorter;
    ``n_convs``; ``n_children``, the different next turns; ``n_leaves``, the different conversations
    without continuation; ``saved_tokens``, the words that need not be read again if every shared turn
    from here on is read once; ``ends_sha256``, of the ids that end here, ascending and joined by commas.

    A null turn comes first; turns that share a number have a fixed order, and repeated ones count each.
    Null roles and texts are empty ones, and rows without ``conv_id`` are ignored. Without any
    conversation there are no rows.
    """

    def grow(batches):
        for rows in whole_groups(batches):
            _, sides, *columns = (rows.column(k).to_pylist() for k in (0, 2, 3, 4, 5, 6))
            for _, found in groupby(zip(rows.column(0).to_pylist(), sides, zip(*columns)), itemgetter(0)):
                parts = {-1: [], 0: [], 1: []}
                for _, side, path in found:
                    parts[side].append(path)
                before, after = (parts[side][0][0] if parts[side] else None for side in (-1, 1))
                yield from _batches(block_nodes(parts[0], before, after), NODES)

    grown = stored(_blocks(distinct_paths(turns, conversations), block).mapInArrow(grow, from_arrow_schema(NODES)), "nodes")
    sums = (F.sum(c).alias(c) for c in COUNTS)
    merged = grown.where("shared").groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent_key").alias("parent_key")
    )
    merged = stored(merged, "shared-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    inside = grown.where("not shared and parent_key is null").select(columns)
    below = grown.where("not shared and parent_key is not null").drop("shared", "parent_conv_id").unionByName(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    whole = inside.union(below.join(parents, "parent_key", "left").select(columns))
    return whole.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
