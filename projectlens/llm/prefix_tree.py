"""The tree of shared conversation openings, built from double-array tries.

Conversations with equal turns are counted once, sorted by their turns and cut
into shards of neighbouring ones, so that a popular opening is spread over
several shards. A shard packs its tree into two arrays over its own dense turn
numbers: from node ``s``, turn ``c`` leads to slot ``base[s] + c`` if ``check``
there says ``s``. Walking all conversations through it counts its nodes, and
following ``check`` upwards sums their subtrees.

Two neighbouring shards share the opening that the last conversation of one
and the first of the next have in common. Counts of these nodes are added up,
less what was counted on both sides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from projectlens.session import stored

SUMS = ("n_convs", "n_children", "n_leaves", "saved_size")
NODES = ("node string, parent string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_size long, shared boolean, turns array<string>, sizes array<long>, last_turns array<string>")
TRIES = 64


class DoubleArray:
    """A trie over turn numbers, which count from 1; node 0 is the root."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0] = 0
        self.low = self.top = 1

    def _reserve(self, slots: int) -> None:
        if slots > len(self.check):
            more = max(slots, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        span = count + TRIES
        while True:
            self._reserve(self.low + span)
            free = np.flatnonzero(self.check[self.low: self.low + span] < 0) + self.low
            if not len(free):
                self.low += span
            elif len(free) < count:
                span *= 2
            else:
                self.low = int(free[0])
                return free[:count]

    def _place(self, parents: np.ndarray, turns: np.ndarray, slots: np.ndarray) -> None:
        self.base[parents], self.check[slots] = slots - turns, parents
        self.top = max(self.top, int(slots.max()) + 1)

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add children; pairs are distinct, those of one parent stand together.

        Several children go where one of the first ``TRIES`` free slots lets
        all of them fit, else behind everything.
        """
        begins = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(begins, len(parents)))
        for begin, size in zip(begins[sizes > 1], sizes[sizes > 1]):
            apart = turns[begin: begin + size] - turns[begin: begin + size].min()
            free = self._free(TRIES)
            self._reserve(max(self.top, int(free[-1])) + int(apart.max()) + 1)
            fits = (self.check[free[:, None] + apart] < 0).all(axis=1)
            start = free[np.argmax(fits)] if fits.any() else self.top
            self._place(parents[begin: begin + size], turns[begin: begin + size], start + apart)
        single = begins[sizes == 1]
        if len(single):
            self._place(parents[single], turns[single], self._free(len(single)))

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node by its turn; -1 where there is none."""
        slots = self.base[nodes] + turns
        inside = (slots > 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == nodes), slots, -1)


def build(turns: np.ndarray, starts: np.ndarray) -> DoubleArray:
    """The trie of sorted conversations; conversation i has turns ``starts[i]`` to ``starts[i + 1]``."""
    trie, lengths = DoubleArray(), np.diff(starts)
    walking, nodes = np.flatnonzero(lengths), np.zeros(np.count_nonzero(lengths), np.int64)
    depth = 0
    while len(walking):
        said = turns[starts[walking] + depth]
        fresh = np.append(True, (nodes[1:] != nodes[:-1]) | (said[1:] != said[:-1]))
        trie.add(nodes[fresh], said[fresh])
        depth += 1
        further = lengths[walking] > depth
        nodes, walking = trie.step(nodes, said)[further], walking[further]
    return trie


def _shard_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard; its root also carries the first and last conversation."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    shard = pa.Table.from_batches(batches).combine_chunks()
    paths, sizes = shard.column("turns").combine_chunks(), shard.column("sizes").combine_chunks()
    starts = paths.offsets.to_numpy() - paths.offsets[0].as_py()
    keys, size = paths.flatten(), np.append(sizes.flatten().to_numpy(), 0)
    turns = keys.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    copies, first = shard.column("copies").to_numpy(), shard.column("conv_id").to_numpy()
    trie = build(turns, starts)

    slots = len(trie.check)
    convs, children, leaves, saved, depths = np.zeros((5, slots), np.int64)
    lowest, place = np.full(slots, np.iinfo(np.int64).max), np.full(slots, -1)
    at, lengths, depth, levels = np.zeros(len(starts) - 1, np.int64), np.diff(starts), 0, []
    walking = np.arange(len(at))
    while len(walking):
        np.add.at(convs, at, copies[walking])
        np.minimum.at(lowest, at, first[walking])
        nodes, firsts = np.unique(at, return_index=True)
        depths[nodes] = depth
        place[nodes] = starts[walking[firsts]] + depth - 1
        levels.append(nodes)
        further = lengths[walking] > depth
        walking = walking[further]
        at = trie.step(at[further], turns[starts[walking] + depth])
        depth += 1
    for nodes in reversed(levels):
        leaves[nodes[children[nodes] == 0]] = 1
        own = np.where(depths[nodes] > 0, size[place[nodes]], 0)
        saved[nodes] += (convs[nodes] - 1) * own
        below = nodes[nodes > 0]
        for total, part in ((children, 1), (leaves, leaves[below]), (saved, saved[below])):
            np.add.at(total, trie.check[below], part)

    names = np.full(slots, None, object)
    names[0] = sha256().hexdigest()
    spoken = keys.to_pylist()
    fresh = np.full(len(spoken), -1)
    used = np.concatenate(levels)
    fresh[place[used[1:]]] = used[1:]
    opened = [sha256()]
    conversation = np.searchsorted(starts, np.flatnonzero(fresh >= 0), "right") - 1
    for turn, begin in zip(np.flatnonzero(fresh >= 0).tolist(), starts[conversation].tolist()):
        del opened[turn - begin + 1:]
        opened.append(opened[-1].copy())
        opened[-1].update(spoken[turn].encode())
        names[fresh[turn]] = opened[-1].hexdigest()

    edge = np.zeros(slots, bool)
    for i in (0, len(starts) - 2):
        node = 0
        edge[0] = True
        for turn in turns[starts[i]: starts[i + 1]]:
            node = trie.step(np.array([node]), turn)[0]
            edge[node] = True
    above = trie.check[used]
    nothing = [None] * (len(used) - 1)
    yield pa.RecordBatch.from_arrays(
        [pa.array(names[used], pa.string()), pa.array(np.where(used > 0, names[above], None), pa.string()),
         *(pa.array(values) for values in (depths[used], lowest[used], lowest[above], convs[used], children[used],
                                           leaves[used], saved[used], edge[used])),
         pa.array([paths[0].as_py(), *nothing], pa.list_(pa.string())),
         pa.array([sizes[len(sizes) - 1].as_py(), *nothing], pa.list_(pa.int64())),
         pa.array([paths[len(paths) - 1].as_py(), *nothing], pa.list_(pa.string()))],
        names=["node", "parent", "depth", "conv_id", "parent_conv_id", *SUMS, "shared", "turns", "sizes", "last_turns"])


def _counted_twice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per boundary between shards, what to add to the sums of the nodes on both sides."""
    for batch in batches:
        rows = []
        for pair in batch.to_pylist():
            last, after = pair["last_turns"], pair["next_turns"]
            common = 0
            while common < min(len(last), len(after)) and last[common] == after[common]:
                common += 1
            saved = [*np.cumsum(pair["sizes"][:common][::-1], dtype=np.int64)[::-1].tolist(), 0]
            name = sha256()
            for depth in range(common + 1):
                if depth:
                    name.update(last[depth - 1].encode())
                rows.append({"node": name.hexdigest(), "n_convs": 0, "n_children": -(depth < common),
                             "n_leaves": -(common == len(last)), "saved_size": saved[max(depth - 1, 0)]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("node", pa.string()), *((s, pa.int64()) for s in SUMS)]))


def conversation_ends(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation (``conv_id``) with its ``turns`` (a digest each), their ``sizes`` in bytes and the ``node``
    it ends at.

    ``turns`` has conv_id, turn, role and text; conversations that have no
    turns appear if ``conversations`` names them. Turns are ordered by turn,
    null first, ties by their digest; null roles and texts are empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text).cast("binary"), 256), 1, 32)
    size = F.octet_length(text).cast("long")
    told = turns.select("conv_id", F.struct("turn", said.alias("said"), size.alias("size")).alias("line")).groupBy(
        "conv_id").agg(F.array_sort(F.collect_list("line")).alias("lines"))
    told = told.select("conv_id", F.col("lines.said").alias("turns"), F.col("lines.size").alias("sizes"))
    if conversations is not None:
        told = conversations.select("conv_id").distinct().join(told, "conv_id", "left").select(
            "conv_id", F.coalesce("turns", F.array().cast("array<string>")).alias("turns"),
            F.coalesce("sizes", F.array().cast("array<bigint>")).alias("sizes"))
    return told.withColumn("node", F.sha2(F.array_join("turns", "").cast("binary"), 256))


def prefix_tree(ends: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations that ``conversation_ends`` gives.

    Returns ``node`` (an id made from the turns), ``parent``, ``depth`` in
    turns, ``conv_id`` (the smallest that starts so), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (openings below that nothing
    continues, itself included) and ``saved_size``: summed over the subtree,
    what storing each shared turn once saves.

    Equal conversations count as often as they are there. A conversation
    without turns belongs to the root alone. No conversations give no rows. A
    conversation of very many turns is one row while the tree is built.
    """
    distinct = stored(ends.groupBy("node").agg(
        F.any_value("turns").alias("turns"), F.any_value("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("copies")).drop("node"), "tree-conversations")
    nodes = stored(distinct.repartitionByRange("turns").sortWithinPartitions("turns").mapInArrow(_shard_nodes, NODES),
                   "tree-nodes")
    shards = Window.orderBy("turns")  # one row per shard
    edges = (nodes.where("turns IS NOT NULL").select("turns", "sizes", "last_turns")
             .withColumn("next_turns", F.lead("turns").over(shards)).where("next_turns IS NOT NULL"))
    twice = edges.select("last_turns", "sizes", "next_turns").mapInArrow(
        _counted_twice, "node string, " + ", ".join(f"{name} long" for name in SUMS))
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", *SUMS]
    shared = nodes.where("shared").select(*columns).unionByName(twice, allowMissingColumns=True)
    merged = stored(shared.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(name).alias(name) for name in SUMS]), "tree-shared")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("first"))
    return (nodes.where("NOT shared").select(*columns).unionByName(merged).join(above, "parent", "left")
            .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("first", "parent_conv_id")))
            .select(*columns))
