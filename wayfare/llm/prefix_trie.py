"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

A turn is known by a 128-bit id, and a conversation by the sequence of its
turns' ids.  Conversations with the same sequence are one row.  These rows are
dealt out by ranges of their order, so that each shard holds a stretch of the
trie's leaves from left to right.  A task fills a padded matrix with its turn
ids, sorts it, and marks where columns change: there nodes start, and sums over
the rows between two marks give the nodes of each depth.  Only nodes on a
shard's edge can go on in the next one.  Their parts carry the same key and are
summed up afterwards; every figure is a sum or a minimum, so this needs no
particular order and no single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.sizes import join_small
from wayfare.session import materialize

#: Conversations whose ids are listed together, and turns in a shard, on average.
CONVERSATIONS_PER_BLOCK = 100_000
TURNS_PER_SHARD = 1_000_000
#: Turns that the padded matrix holds of each conversation at once.
COLUMNS = 32
#: Stands in the matrix where a conversation has ended; no turn has this id.
PAD = -(1 << 63)
NO_ENDS = hashlib.sha256().hexdigest()


def _sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``ids`` (two numbers a turn) and ``sizes`` (bytes of text) of every conversation."""

    def filled(turn: F.Column, name: str) -> F.Column:
        return F.coalesce(turn[name], F.lit(""))

    def half(turn: F.Column, seed: int) -> F.Column:
        return F.greatest(F.xxhash64(F.lit(seed), filled(turn, "role"), filled(turn, "text")), F.lit(PAD + 1))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    return conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.flatten(F.transform(turns, lambda t: F.array(half(t, 0), half(t, 1)))).alias("ids"),
        F.transform(turns, lambda t: F.octet_length(filled(t, "text"))).alias("sizes"),
    )


def _distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence, from rows sorted by sequence and block.

    The ids of a sequence's conversations are hashed as they come; a common
    sequence has a row per block, never one list of all its ids.
    """
    names = ["ids", "sizes", "n_convs", "conv_id", "ends_sha256"]
    held = None
    for batch in batches:
        ids = batch.column("ids")
        edges, raw = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten().to_numpy()
        n, first, listed = (batch.column(c).to_pylist() for c in ("n_convs", "conv_id", "listed"))
        out = []
        for i in range(batch.num_rows):
            key = raw[edges[i] : edges[i + 1]].tobytes()
            if held is not None and held[0] == key:
                held[3] += n[i]
                held[4] = min(held[4], first[i])
                held[5].update(b"," + listed[i].encode())
                continue
            if held is not None:
                out.append(held)
            held = [key, ids[i], batch.column("sizes")[i], n[i], first[i], hashlib.sha256(listed[i].encode())]
        if out:
            yield _rows(out, names)
    if held is not None:
        yield _rows([held], names)


def _rows(found: list[list], names: list[str]) -> pa.RecordBatch:
    columns = [
        pa.array([r[1].as_py() for r in found], pa.list_(pa.int64())),
        pa.array([r[2].as_py() for r in found], pa.list_(pa.int32())),
        pa.array([r[3] for r in found], pa.int64()),
        pa.array([r[4] for r in found], pa.int64()),
        pa.array([r[5].hexdigest() for r in found]),
    ]
    return pa.RecordBatch.from_arrays(columns, names=names)


def sorted_with_shared(ids: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of distinct sequences and, in that order, how many turns each shares with the one before it.

    ``ids`` holds two numbers a turn, and sequence i has ``length[i]`` turns from
    turn ``first[i]`` on.  The padded matrix takes ``COLUMNS`` turns at a time;
    only sequences that go on are sorted further, within the rows they share a
    beginning with.  So one long conversation doesn't widen the matrix of all.
    """
    order, shared, group = np.argsort(length > 0, kind="stable"), np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    for start in range(0, int(length.max(initial=0)), COLUMNS):
        places = np.flatnonzero(length[order] > start)
        rows = order[places]
        turn = start + np.arange(min(COLUMNS, int(length[rows].max()) - start))
        real = turn < length[rows, None]
        at = np.where(real, first[rows, None] + turn, 0)
        matrix = np.where(np.repeat(real, 2, axis=1), np.stack((ids[2 * at], ids[2 * at + 1]), axis=2).reshape(len(rows), -1), PAD)
        # Of equal rows, the one that ends here comes before those that go on.
        inner = np.lexsort((length[rows] > turn[-1] + 1, *matrix.T[::-1], group[rows]))
        rows, matrix, real = rows[inner], matrix[inner], real[inner]
        order[places] = rows
        changed = np.ones((len(rows), len(turn)), bool)
        changed[1:] = (matrix[1:] != matrix[:-1]).reshape(len(rows) - 1, len(turn), 2).any(axis=2)
        changed[1:, 0] |= group[rows[1:]] != group[rows[:-1]]
        # A node starts in a column if this one or any before it changes.
        changed = np.logical_or.accumulate(changed, axis=1)
        shared[places] += (~changed & real).sum(axis=1)
        group[rows] = np.cumsum(changed[:, -1])
    return order, shared


def _keys(ids: np.ndarray, depths: int) -> list[str]:
    """Names for the first nodes on the way of one sequence, from the root on."""
    digest, out = hashlib.md5(usedforsecurity=False), []
    for depth in range(depths):
        if depth:
            digest.update(ids[2 * depth - 2 : 2 * depth].tobytes())
        out.append(f"{depth}:{digest.copy().hexdigest()}")
    return out


def _shard_nodes(table: pa.Table) -> pa.Table:
    """All nodes that the sequences of a shard lie on.

    ``before`` and ``after`` say how many turns its first and last sequence
    share with the neighbouring shards (-1 without a neighbour).  Nodes up to
    there get a ``node_key``; what another shard has counted is left out.
    """
    table = table.combine_chunks()
    lists = table.column("ids").combine_chunks()
    ids = lists.flatten().to_numpy()
    length = np.diff(lists.offsets.to_numpy()).astype(np.int64) // 2
    first = np.cumsum(length) - length
    order, shared = sorted_with_shared(ids, first, length)
    before, after = table.column("before")[0].as_py(), table.column("after")[0].as_py()
    sizes = np.concatenate(([0], np.cumsum(table.column("sizes").combine_chunks().flatten().to_numpy(), dtype=np.int64)))
    length, first = length[order], first[order]
    n, conv = (table.column(c).to_numpy()[order] for c in ("n_convs", "conv_id"))
    ends = table.column("ends_sha256").to_numpy(zero_copy_only=False)[order]
    total = sizes[first + length]
    # Bytes of the nodes that a sequence is the first to reach, in any shard.
    reached = shared.copy()
    reached[0] = max(0, before)
    fresh = total - sizes[first + reached]
    # A sequence is a leaf unless the next one goes on from its end.
    leaf = np.append(shared[1:], after) != length
    left, right = _keys(ids[2 * first[0] :], before + 1), _keys(ids[2 * first[-1] :], after + 1)
    out, live, above = {c: [] for c in ("conv_id", "depth", "parent", "n_convs", "n_leaves", "saved", "ends", "key", "parent_key")}, np.arange(len(length)), None
    children = []
    for depth in range(int(length.max()) + 1):
        live = live[length[live] >= depth]
        starts = np.flatnonzero(shared[live] < depth) if depth else np.zeros(1, np.int64)
        left_bytes = total[live] - sizes[first[live] + max(0, depth - 1)]
        saved = np.add.reduceat(n[live] * left_bytes - np.minimum(fresh[live], left_bytes), starts)
        top = live[starts]
        smallest = np.minimum.reduceat(conv[live], starts)
        key = np.full(len(starts), None, object)
        if live[0] == 0 and depth < len(left):
            key[0] = left[depth]
        if live[-1] == len(length) - 1 and depth < len(right):
            key[-1] = right[depth]
        count = np.zeros(len(starts), np.int64)
        if above is None:
            out["parent"].append(np.full(1, None, object))
            out["parent_key"].append(np.full(1, None, object))
        else:
            rows, convs, keys, counted = above
            parent = np.searchsorted(rows, top, "right") - 1
            new = np.ones(len(starts), bool)
            new[0] = not (live[0] == 0 and depth <= before)
            counted += np.bincount(parent[new], minlength=len(rows))
            out["parent"].append(convs[parent].astype(object))
            out["parent_key"].append(keys[parent])
        children.append(count)
        above = top, smallest, key, count
        out["conv_id"].append(smallest)
        out["depth"].append(np.full(len(starts), depth))
        out["n_convs"].append(np.add.reduceat(n[live], starts))
        out["n_leaves"].append(np.add.reduceat(leaf[live].astype(np.int64), starts))
        out["saved"].append(saved)
        out["ends"].append(np.where(length[top] == depth, ends[top], None))
        out["key"].append(key)
    flat = {c: np.concatenate(x) for c, x in out.items()}
    kinds = {"parent": pa.int64(), "ends": pa.string(), "key": pa.string(), "parent_key": pa.string()}
    arrays = {c: pa.array(x, kinds.get(c, pa.int64())) for c, x in flat.items()}
    return pa.table(
        {
            "conv_id": arrays["conv_id"],
            "depth": arrays["depth"],
            "parent_conv_id": arrays["parent"],
            "n_convs": arrays["n_convs"],
            "n_children": pa.array(np.concatenate(children)),
            "n_leaves": arrays["n_leaves"],
            "saved_tokens": arrays["saved"],
            "ends_sha256": arrays["ends"],
            "node_key": arrays["key"],
            "parent_key": arrays["parent_key"],
        }
    )


NODE_SCHEMA = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, node_key string, parent_key string"
)


def _common_turns(a: str, b: str) -> F.Column:
    """Turns at the beginning that two arrays of ids share; -1 if one is null."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), F.lit(False))
    numbers = F.when(differs > 0, differs - 1).otherwise(F.size(a))
    return F.coalesce(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.floor(numbers / 2)), F.lit(-1)).cast("bigint")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations(conv_id, turns array<struct<role, text>>)``.

    A node is a distinct beginning of ``depth`` turns, from the root (no turns)
    on; its members are the conversations that begin so.  Returns ``conv_id``
    (smallest member, whose first ``depth`` turns the node stands for), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes below, or the node itself),
    ``saved_tokens`` (bytes of text that members need not repeat, from this node
    on) and ``ends_sha256`` (hex digest of the ids, ascending and joined by
    commas, of the members that end here).

    Null turns count as none, and null roles and texts as empty.  Rows without
    ``conv_id`` name no member and are left out; repeated rows each count.
    Without conversations there are no nodes.  Other columns are ignored.
    """
    spark = conversations.sparkSession
    rows = materialize(_sequences(conversations), "turn-ids")
    blocks = rows.count() // CONVERSATIONS_PER_BLOCK + 1
    # Blocks follow the order of the ids, so their lists can be joined one after the other.
    ranged = rows.repartitionByRange(blocks, "conv_id").withColumn("block", F.spark_partition_id())
    listed = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    grouped = ranged.groupBy("ids", "block").agg(
        F.first("sizes").alias("sizes"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), listed.alias("listed")
    )
    grouped = materialize(grouped, "listed-conversations")
    turns = grouped.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = grouped.repartitionByRange(turns // TURNS_PER_SHARD + 1, "ids").sortWithinPartitions("ids", "block")
    distinct = "ids array<bigint>, sizes array<int>, n_convs bigint, conv_id bigint, ends_sha256 string"
    sequences = materialize(shards.mapInArrow(_distinct, distinct).withColumn("shard", F.spark_partition_id()), "sequences")

    # One row per shard.
    edges = sequences.groupBy("shard").agg(F.min("ids").alias("low"), F.max("ids").alias("high"))
    beside = Window.orderBy("shard")
    edges = edges.withColumns({"previous": F.lag("high").over(beside), "next": F.lead("low").over(beside)})
    edges = edges.select("shard", _common_turns("low", "previous").alias("before"), _common_turns("high", "next").alias("after"))
    nodes = join_small(sequences, edges, "shard").groupBy("shard").applyInArrow(_shard_nodes, NODE_SCHEMA)
    nodes = materialize(nodes, "trie-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    firsts = [F.max("ends_sha256").alias("ends_sha256"), F.max("parent_key").alias("parent_key")]
    split = nodes.filter("node_key is not null").groupBy("node_key", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, *firsts)
    split = materialize(split, "split-nodes")
    whole = nodes.filter("node_key is null").drop("node_key").unionByName(split.drop("node_key"), allowMissingColumns=True)
    parents = split.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    return join_small(whole, parents, "parent_key", "left").select(
        "conv_id",
        "depth",
        F.coalesce("_parent", "parent_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
