"""The tree of all beginnings that conversations share, with counts for each node.

A turn is known by a hash of its role and text, so texts stay where they are read.
Conversations are sorted by their turns and cut into ranges: each range is a shard of
the tree, however many conversations begin alike. A shard numbers its turns densely
and packs its part of the tree into a double array: the child of a node for turn t
lies at BASE[node] + t, and CHECK there names the node. Conversations are traced
through BASE, and counts flow back to the root along CHECK.

Only nodes on the first or last path of a shard can lie in other shards too. They are
few, two paths for each shard, and are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caudal.llm.common import written
from caudal.workers import ship_package

#: Turns in a shard, about.
SHARD_TURNS = 1 << 20
KEY = 16
_NODE = ("shard int, path binary, parent binary, depth long, size long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
_PART = _NODE + ", shared boolean, under_shared boolean, ends string"
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def sequences(turns: DataFrame) -> DataFrame:
    """conv_id and its turns, in order, from rows of conv_id, turn, role and text.

    A turn becomes a struct of key (a hash of role and text) and size (characters of
    the text). Null roles and texts are empty. A null turn number comes first; equal
    ones are put in the order of their keys. Turns without a conv_id belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The length of the role keeps ("ab", "c") and ("a", "bc") apart.
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", key.alias("key"), F.length(text).alias("size")).alias("t"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size"))).alias("turns"))


class DoubleArray:
    """A trie of sequences of small numbers in two arrays.

    ``codes`` holds all sequences one after another, ``sizes`` their lengths. The
    root is slot 0. ``ends`` gives the slot in which each sequence ends, ``levels``
    the slots of each depth.
    """

    def __init__(self, codes: np.ndarray, sizes: np.ndarray):
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)
        self.check[0] = 0
        self.free_from = 1
        self.levels = [np.zeros(1, np.int64)]
        starts = np.cumsum(sizes) - sizes
        self.ends = np.zeros(len(sizes), np.int64)
        active, depth = np.flatnonzero(sizes > 0), 0
        while len(active):
            parents, turn = self.ends[active], codes[starts[active] + depth]
            order = np.lexsort((turn, parents))
            p, t = parents[order], turn[order]
            new = np.r_[True, (p[1:] != p[:-1]) | (t[1:] != t[:-1])]
            self._pack(p[new], t[new])
            self.ends[active] = self.base[parents] + turn
            self.levels.append(self.base[p[new]] + t[new])
            depth += 1
            active = active[sizes[active] > depth]

    def _grow(self, slots: int) -> None:
        if slots > len(self.check):
            more = max(slots, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        while True:
            free = self.free_from + np.flatnonzero(self.check[self.free_from:] < 0)
            if len(free) >= count:
                return free[:count]
            self._grow(len(self.check) + count)

    def _pack(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give the children (sorted by parent, then turn) of one level free slots, large families first."""
        first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        size = np.diff(np.r_[first, len(parents)])
        for f, n in sorted(zip(first[size > 1].tolist(), size[size > 1].tolist()), key=lambda x: -x[1]):
            family = turns[f:f + n]
            tries = max(1, min(1024, (1 << 20) // n))
            at = self._free(tries)
            self._grow(int(at[-1] + family[-1] - family[0]) + 1)
            fits = (self.check[(at - family[0])[:, None] + family] < 0).all(1)
            # Past the last used slot every family fits.
            start = at[fits.argmax()] if fits.any() else np.flatnonzero(self.check >= 0)[-1] + 1
            self._grow(int(start + family[-1] - family[0]) + 1)
            self.base[parents[f]] = start - family[0]
            self.check[start - family[0] + family] = parents[f]
        single = first[size == 1]
        if len(single):
            slots = self._free(len(single))
            self.base[parents[single]] = slots - turns[single]
            self.check[slots] = parents[single]
        used = self.check[self.free_from:] < 0
        self.free_from += int(used.argmax()) if used.any() else len(used)


def _shard(number: int, keys: bytes, lengths: np.ndarray, sizes: np.ndarray, conv_ids: np.ndarray) -> pa.RecordBatch:
    """The nodes of sorted conversations: ``keys`` and ``lengths`` of all their turns, ``sizes`` turns in each."""
    _, firsts, codes = np.unique(np.frombuffer(keys, "<u8,<u8"), return_index=True, return_inverse=True)
    trie = DoubleArray(codes.ravel().astype(np.int64), sizes)
    slots, n = np.concatenate(trie.levels), len(trie.check)
    depth = np.repeat(np.arange(len(trie.levels)), [len(level) for level in trie.levels])
    parent = trie.check[slots]
    length = np.zeros(n, np.int64)
    length[slots[1:]] = lengths[firsts][slots[1:] - trie.base[parent[1:]]] if len(slots) > 1 else 0
    shared = np.zeros(n, bool)
    for at in (trie.ends[0], trie.ends[-1]):
        while not shared[at]:
            shared[at] = True
            at = trie.check[at]
    count, least, children, leaves, saved = (np.zeros(n, np.int64) for _ in range(5))
    np.add.at(count, trie.ends, 1)
    least[:] = np.iinfo(np.int64).max
    np.minimum.at(least, trie.ends, conv_ids)
    for level in reversed(trie.levels[1:]):
        up = trie.check[level]
        np.add.at(count, up, count[level])
        np.minimum.at(least, up, least[level])
        # What a shared node adds to its parent is only known once all shards are merged.
        own = level[~shared[level]]
        leaves[own] += children[own] == 0
        saved[own] += (count[own] - 1) * length[own]
        up = trie.check[own]
        np.add.at(children, up, 1)
        np.add.at(leaves, up, leaves[own])
        np.add.at(saved, up, saved[own])
    path = {0: b"\0" * KEY}
    chosen = firsts[slots[1:] - trie.base[parent[1:]]] if len(slots) > 1 else []
    for slot, up, turn in zip(slots[1:].tolist(), parent[1:].tolist(), np.asarray(chosen).tolist()):
        path[slot] = hashlib.md5(path[up] + keys[KEY * turn:KEY * turn + KEY]).digest()
    ends = defaultdict(list)
    for slot, conv_id in zip(trie.ends.tolist(), conv_ids.tolist()):
        ends[slot].append(str(conv_id))
    listed = [",".join(ends[slot]) if slot in ends else "" for slot in slots.tolist()]
    is_shared = shared[slots]
    return pa.record_batch({
        "shard": pa.array(np.full(len(slots), number, np.int32)),
        "path": pa.array([path[s] for s in slots.tolist()], pa.binary()),
        "parent": pa.array([None, *[path[p] for p in parent[1:].tolist()]], pa.binary()),
        "depth": depth.astype(np.int64), "size": length[slots], "conv_id": least[slots],
        "parent_conv_id": pa.array(least[parent], mask=depth == 0), "n_convs": count[slots],
        "n_children": children[slots], "n_leaves": leaves[slots], "saved_tokens": saved[slots],
        "ends_sha256": pa.array([None if s else hashlib.sha256(e.encode()).hexdigest() for s, e in zip(is_shared, listed)],
                                pa.string()),
        "shared": is_shared, "under_shared": shared[parent] & (depth > 0) & ~is_shared,
        "ends": pa.array([e if s and e else None for s, e in zip(is_shared, listed)], pa.string())})


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on the edges of the shards, each once for every shard that has it, with their final counts."""
    parts = list(batches)
    if not parts:
        return
    rows = sorted((r for part in parts for r in part.to_pylist()), key=lambda r: (r["depth"], r["path"], r["shard"]))
    node: dict[bytes, dict] = {}
    for r in rows:
        known = node.setdefault(r["path"], r | {"n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0})
        known["conv_id"] = min(known["conv_id"], r["conv_id"])
        for column in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            known[column] += r[column]
    for r in sorted(node.values(), key=lambda r: -r["depth"]):
        r["n_leaves"] += r["n_children"] == 0
        r["saved_tokens"] += (r["n_convs"] - 1) * r["size"]
        if r["depth"]:
            up = node[r["parent"]]
            r["parent_conv_id"] = up["conv_id"]
            up["n_children"] += 1
            up["n_leaves"] += r["n_leaves"]
            up["saved_tokens"] += r["saved_tokens"]
    yield pa.RecordBatch.from_pylist([node[r["path"]] | {"shard": r["shard"]} for r in rows], parts[0].schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """path and digest of the comma-joined pieces of each path; rows come sorted by path and shard."""
    path, digest = None, hashlib.sha256()
    for batch in batches:
        for new, ends in zip(batch.column("path").to_pylist(), batch.column("ends").to_pylist()):
            if new != path:
                if path is not None:
                    yield pa.record_batch({"path": pa.array([path], pa.binary()), "digest": [digest.hexdigest()]})
                path, digest = new, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if path is not None:
        yield pa.record_batch({"path": pa.array([path], pa.binary()), "digest": [digest.hexdigest()]})


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``conversations`` has conv_id and turns, as :func:`sequences` gives them; an empty
    or null list is a conversation without turns. conv_id names the smallest member,
    that is conversation that begins so. depth counts the turns, n_children the
    different next turns, n_leaves the beginnings below that nothing continues.
    saved_tokens is the text, in characters, that the subtree stores once instead of
    once for each member. ends_sha256 is a digest of the members that end here.
    Repeated conversations count each time, those without an id not at all. Without
    conversations there are no nodes.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = written(conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, lambda t: t["size"]).alias("lengths"),
        F.unhex(F.array_join(F.transform(turns, lambda t: F.hex(t["key"])), "")).alias("keys")), "conversations")
    total = rows.agg(F.coalesce(F.sum(F.size("lengths") + 1), F.lit(0))).first()[0]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(list(batches))
        if table.num_rows:
            lengths = table.column("lengths").combine_chunks()
            yield _shard(TaskContext.get().partitionId(), b"".join(table.column("keys").to_pylist()),
                         lengths.flatten().to_numpy().astype(np.int64), lengths.value_lengths().to_numpy().astype(np.int64),
                         table.column("conv_id").to_numpy())

    ranges = rows.repartitionByRange(max(1, -(-total // SHARD_TURNS)), "keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    parts = written(ranges.select("conv_id", "lengths", "keys").mapInArrow(build, _PART), "tree")
    edges = parts.where("shared")
    # Two paths of each shard; the lists of members are joined to them afterwards.
    merged = written(edges.drop("shared", "under_shared", "ends").coalesce(1).mapInArrow(_merged, _NODE), "edges")
    digests = (edges.where("ends IS NOT NULL").select("path", "shard", "ends").repartition("path")
               .sortWithinPartitions("path", "shard").mapInArrow(_digests, "path binary, digest string"))
    tops = merged.join(merged.groupBy("path").agg(F.min("shard").alias("shard")), ["path", "shard"]).join(
        digests, "path", "left").withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)))
    upper = merged.select("shard", F.col("path").alias("parent"), F.col("conv_id").alias("above"))
    inner = parts.where("NOT shared")
    below = (inner.where("under_shared").join(upper, ["shard", "parent"]).withColumn("parent_conv_id", F.col("above")))
    return (tops.select(*_COLUMNS).unionAll(inner.where("NOT under_shared").select(*_COLUMNS))
            .unionAll(below.select(*_COLUMNS)))
