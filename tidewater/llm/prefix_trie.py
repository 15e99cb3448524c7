"""Statistics of every conversation prefix, as nodes of one trie.

Conversations that begin alike share a prefix, and whatever is computed for it
(a cached attention state, say) is needed once. Each distinct sequence of first
turns is a node. Per node the job states who starts with it and what its subtree
saves.

Conversations are laid out in trie order and cut into shards of some thousand.
A shard holds its nodes in numpy arrays that a minimal perfect hash of the
prefix digests indexes. Subtree figures are sums, so each shard adds up its own
part from the deepest level to the root and Spark adds the parts. A prefix that
a third of all conversations share is thus one row per shard, never one group.

Rows without ``conv_id`` are left out; a null role or text reads as empty; turns
with equal numbers are ordered by role and text. A table without rows has no
nodes, not even a root. One conversation is handled as a unit of some bytes per
turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.flat_text import mix
from tidewater.llm.stored import stored
from tidewater.sources import read_table

NO_IDS = hashlib.sha256(b"").hexdigest()
SHARD_NODES = ("shard long, slot int, parent_slot int, node binary, depth int, chars long, "
               "members long, conv_id long, inner boolean, first_end long, ends string")


class SlotTable:
    """Gives each of ``keys`` (distinct rows of two 64-bit numbers) a slot from 0 to their number less one.

    A minimal perfect hash: keys that hash to a place of their own are done, the
    others try again in a further, smaller level. A key's slot is its place's rank
    among all taken places. Slots keep their key, and every lookup compares it.
    """

    def __init__(self, keys: np.ndarray, spread: float = 1.5):
        self.starts, self.levels, taken = [], [], 0
        left = keys
        while len(left):
            size = max(int(len(left) * spread), 8)
            places = self._place(left, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1, -1))
            self.starts.append(taken)
            taken += int(alone.sum())
            left = left[~alone[places]]
        self.keys = np.zeros_like(keys)
        self.keys[self._slots(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, dtype=np.int64)
        rows = np.arange(len(keys))
        for level, (start, ranks) in enumerate(zip(self.starts, self.levels)):
            found = ranks[self._place(keys[rows], level, len(ranks))]
            slots[rows[found >= 0]] = start + found[found >= 0]
            rows = rows[found < 0]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        if (slots < 0).any() or (self.keys[slots] != keys).any():
            raise KeyError("a prefix is not in its table")
        return slots


def prefix_digests(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For every turn, the digest of the conversation up to and with it."""
    out = np.empty_like(turns)
    state = np.zeros((len(starts), 2), dtype=np.uint64)
    rows = np.arange(len(starts))
    for depth in range(int(sizes.max(initial=0))):
        rows = rows[sizes[rows] > depth]
        at = starts[rows] + depth
        low = mix(state[rows, 0] * np.uint64(3) + turns[at, 0])
        state[rows] = np.stack([low, mix(state[rows, 1] * np.uint64(5) + turns[at, 1] ^ low)], axis=1)
        out[at] = state[rows]
    return out


def _shard(batch: pa.RecordBatch, number: int) -> pa.RecordBatch:
    """The nodes of one shard; ``batch`` holds conversations in trie order."""
    ids = batch["conv_id"].to_numpy()
    bounds = batch["turns"].offsets.to_numpy().astype(np.int64)
    turns = batch["turns"].flatten()
    digests = b"".join(turns.field("digest").to_pylist())
    digests = np.frombuffer(digests, dtype=np.uint64).reshape(-1, 2)
    chars = turns.field("chars").to_numpy()
    starts, sizes = bounds[:-1] - bounds[0], np.diff(bounds)
    owner = np.repeat(np.arange(len(ids)), sizes)
    depths = np.arange(len(turns)) - starts[owner] + 1
    prefixes = prefix_digests(digests, starts, sizes)
    before = np.zeros_like(prefixes)
    before[1:] = np.where(depths[1:, None] > 1, prefixes[:-1], np.uint64(0))

    root = np.zeros((1, 2), dtype=np.uint64)
    keys = np.concatenate([root, prefixes])
    order = np.lexsort(keys.T)
    first = np.append(True, (np.diff(keys[order], axis=0) != 0).any(axis=1))
    table = SlotTable(keys[order][first])
    slots, size = table.find(prefixes), len(table.keys)
    top = int(table.find(root)[0])

    def placed(fill: int, values: np.ndarray) -> np.ndarray:
        column = np.full(size, fill, dtype=np.int64)
        column[slots] = values
        return column

    parents = placed(-1, table.find(before))
    members = np.bincount(slots, minlength=size)
    members[top] = len(ids)
    least = np.full(size, ids.min())
    least[slots] = np.iinfo(np.int64).max
    np.minimum.at(least, slots, ids[owner])
    last = np.full(len(ids), top)
    last[sizes > 0] = slots[(starts + sizes - 1)[sizes > 0]]
    order = np.lexsort([ids, last])
    cuts = np.flatnonzero(np.diff(last[order], prepend=-1))
    first_end, ends = np.full(size, None, dtype=object), np.full(size, None, dtype=object)
    for start, end in zip(cuts, np.append(cuts[1:], len(order))):
        group = ids[order[start:end]]
        first_end[last[order[start]]] = int(group[0])
        ends[last[order[start]]] = ",".join(map(str, group.tolist()))
    inner = np.zeros(size, dtype=bool)
    inner[parents[parents >= 0]] = True
    return pa.RecordBatch.from_pydict({
        "shard": np.full(size, number), "slot": np.arange(size, dtype=np.int32), "parent_slot": parents.astype(np.int32),
        "node": pa.array([key.tobytes() for key in table.keys], pa.binary()),
        "depth": placed(0, depths).astype(np.int32), "chars": placed(0, chars), "members": members,
        "conv_id": least, "inner": inner, "first_end": pa.array(first_end, pa.int64()),
        "ends": pa.array(ends, pa.string())})


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        if len(batch):
            yield _shard(batch, number)
            number += 1


SUBTREES = ("node binary, depth int, conv_id long, parent_conv_id long, members long, "
            "children long, leaves long, saved long")


def _add_up(shard: pa.Table) -> pa.Table:
    """A shard's part of all subtree figures, added from the deepest level to the root."""
    shard = shard.sort_by("slot")
    parents, depths, ids, own = (shard[c].to_numpy() for c in ("parent_slot", "depth", "conv_id", "own"))
    leaves = (own & ~shard["inner"].to_numpy()).astype(np.int64)
    saved = np.where(own, (shard["members"].to_numpy() - 1) * shard["chars"].to_numpy(), 0)
    below = parents >= 0
    children = np.bincount(parents[below], own[below], len(parents)).astype(np.int64)
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)
    for level in levels[:0:-1]:
        np.add.at(leaves, parents[level], leaves[level])
        np.add.at(saved, parents[level], saved[level])
    parent_ids = pa.array(np.where(below, ids[parents], 0), mask=~below)
    return pa.table({"node": shard["node"], "depth": shard["depth"], "conv_id": ids, "parent_conv_id": parent_ids,
                     "members": shard["members"], "children": children, "leaves": leaves, "saved": saved})


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its id lists, which arrive in order and are never held together."""
    node, state = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})

    for batch in batches:
        done = {"node": [], "ends_sha256": []}
        for key, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if key == node:
                state.update(b",")
            else:
                if node is not None:
                    done["node"].append(node)
                    done["ends_sha256"].append(state.hexdigest())
                node, state = key, hashlib.sha256()
            state.update(ends.encode())
        yield pa.RecordBatch.from_pydict(done, pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))
    if node is not None:
        yield row()


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order, as digest and number of characters."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # Flagged turn numbers sort after missing ones.
    turn = F.struct(F.col("turn").isNotNull(), "turn", role.alias("role"), text.alias("text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.char_length("turn.role"), "turn.role", "turn.text")))
    listed = (conversations.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("turn"))
              .select("conv_id", F.struct(*[F.col(f"turn.{c}").alias(c) for c in ("col1", "turn", "role", "text")],
                                          digest.alias("digest")).alias("turn"))
              .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(
        t["digest"].alias("digest"), F.char_length(t["text"]).cast("long").alias("chars"))).alias("turns"))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """The trie of ``(conv_id, turns)`` rows, as returned by ``conversation_turns``.

    One row per node: ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` of its subtree,
    ``saved_tokens`` (characters that its subtree's members repeat) and
    ``ends_sha256`` over the ids of the conversations that end there.
    """
    laid_out = conversations.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    shards = stored(laid_out.mapInArrow(_shards, SHARD_NODES), "trie_shards")
    same = Window.partitionBy("node")  # one row per shard that holds the node
    known = shards.drop("ends", "first_end").select(
        "shard", "slot", "parent_slot", "node", "depth", "chars", F.sum("members").over(same).alias("members"),
        F.min("conv_id").over(same).alias("conv_id"), F.max("inner").over(same).alias("inner"),
        (F.col("shard") == F.min("shard").over(same)).alias("own"))
    parts = known.groupBy("shard").applyInArrow(_add_up, SUBTREES)
    nodes = parts.groupBy("node", "depth", "conv_id", "parent_conv_id", "members").agg(
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = (shards.where(F.col("ends").isNotNull()).select("node", "first_end", "ends")
            .repartition("node").sortWithinPartitions("node", "first_end").drop("first_end")
            .mapInArrow(_hash_ends, "node binary, ends_sha256 string"))
    return nodes.join(ends, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", F.col("members").alias("n_convs"),
        "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))


def shared_openings(turns: DataFrame, group: int = 100, longest: int = 5) -> DataFrame:
    """Give conversations of a block of ``group`` ids the opening turns of the block's first.

    Conversation c takes up to ``longest`` of them, by a hash of its id, in place
    of as many of its own.
    """
    taken: Column = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)).cast("int")
    own = turns.select("conv_id", "turns", taken.alias("taken"), (F.col("conv_id") - F.col("conv_id") % group).alias("first"))
    openings = turns.where(F.col("conv_id") % group == 0).select(
        F.col("conv_id").alias("first"), F.slice("turns", 1, longest).alias("opening"))
    none = F.slice("turns", 1, 0)
    return own.join(openings, "first", "left").select("conv_id", F.concat(
        F.slice(F.coalesce("opening", none), F.lit(1), F.col("taken")),
        F.slice("turns", F.col("taken") + 1, F.size("turns"))).alias("turns"))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix statistics of all conversations once each block of a hundred shares its openings."""
    turns = conversation_turns(read_table(spark, folder, "conversations"))
    return prefix_nodes(stored(shared_openings(stored(turns, "conversation_turns")), "shared_openings"))
