"""The tree of shared beginnings over many conversations.

Conversations that start with the same turns pass through the same nodes, so
the tree shows how much text a training run or a prompt cache would repeat.
Conversations are sorted by their turns into range shards. Within a shard, one
turn id a column, they form matrices in which a row that differs from the one
before, in this column or an earlier one, starts a node. Only the nodes on a
shard's first and last conversation can go on in other shards; those few are
put together afterwards. Each shard is a task of its own, however many
conversations share a beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import stored
from salesmart.operators.sizing import broadcast_if_small

SHARD_TURNS = 500_000  # 24 bytes each, and some copies of them
WIDTH = 16  # turns a matrix holds; longer conversations go on in the next one

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
_EDGE = "shard int, key string, parent_key string, side int, size long, ends string"


def turn_ids(turns: DataFrame) -> DataFrame:
    """conv_id, turn, a 128-bit id of role and text (``a`` and ``b``) and the text's UTF-8 ``size``.

    A null role or text counts as empty. Turns without a conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("turn"), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("size"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``, as ``turn_ids`` gives them.

    Turns go by ``turn``, null first; equal ones by their ids, copies included.
    ``conversations`` may list further conv_ids, which have no turns. A row
    for each node: the smallest conv_id that starts so; depth (0 is the root);
    the parent's conv_id; n_convs; n_children; n_leaves and saved_tokens (the
    bytes of repeated last turns) of the node and all below it; and the SHA-256
    of the ascending conv_ids that end there. No conversations: no rows. A
    conversation's turns must fit into a task's memory.
    """
    turn = F.struct("turn", "a", "b", "size")
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size"))).alias("turns"))
    if conversations is not None:
        rows = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct().join(rows, "conv_id", "left").select(
            "conv_id", F.coalesce("turns", F.array().cast(rows.schema["turns"].dataType)).alias("turns"))
    rows = stored(rows, "conversation-turns")
    width = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(width, (rows.agg(F.sum(F.size("turns"))).first()[0] or 0) // SHARD_TURNS + 1)
    nodes = stored(rows.repartitionByRange(shards, "turns", "conv_id").mapInArrow(_shard_nodes, f"{_NODE}, {_EDGE}"), "tree-nodes")
    edges = _joined_edges(nodes.where(F.col("key").isNotNull()))
    parents = broadcast_if_small(edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("edge_parent")))
    columns = [name for name in nodes.columns if name in _NODE.replace(",", "").split()]
    inner = nodes.where(F.col("key").isNull()).select(*columns, "parent_key")
    return inner.unionByName(edges.select(*columns, "parent_key")).join(parents, "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "edge_parent")).select(*columns)


def _joined_edges(parts: DataFrame) -> DataFrame:
    """Whole nodes from the parts that several shards have of them."""
    whole = parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"), F.first("size").alias("size"),
        F.min("shard").alias("home"))
    below = whole.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("edge_children"))
    whole = stored(whole.join(below, "key", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("edge_children", F.lit(0))).drop("edge_children"), "tree-edges")
    # What a node itself adds counts in one shard only, and from there in all nodes above it.
    own = whole.select("key", "home", (F.col("n_children") == 0).cast("long").alias("own_leaf"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("own_saved"))
    at_home = F.col("shard") == F.col("home")
    known = parts.join(own, "key").select(
        "key", "shard", "side", "depth", (F.col("n_leaves") + F.when(at_home, F.col("own_leaf")).otherwise(0)).alias("leaves"),
        (F.col("saved_tokens") + F.when(at_home, F.col("own_saved")).otherwise(0)).alias("saved"))
    deeper = Window.orderBy(F.col("depth").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    one, both = deeper.partitionBy("shard", "side"), deeper.partitionBy("shard")
    under = lambda value: F.when(F.col("side") == 3, F.sum(value).over(both)).otherwise(F.sum(value).over(one))
    sums = known.select("key", under("leaves").alias("leaves"), under("saved").alias("saved")).groupBy("key").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = parts.where("ends <> ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions(
        "key", "shard").mapInArrow(_digests, "key string, ends_sha256 string")
    return stored(whole.join(sums, "key").join(ends, "key", "left").select(
        "key", "parent_key", "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")), "tree-edges")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's pieces, comma-joined in order, without ever holding them together."""
    key, digest = None, hashlib.sha256()
    row = lambda: pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for next_key, piece in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if next_key == key:
                digest.update(b",")
            else:
                if key is not None:
                    yield row()
                key, digest = next_key, hashlib.sha256()
            digest.update(piece.encode())
    if key is not None:
        yield row()


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard; those that other shards may share come with a ``key``."""
    found = [batch for batch in batches if batch.num_rows]
    if not found:
        return
    table = pa.Table.from_batches(found)
    conv = table.column("conv_id").to_numpy()
    turns = table.column("turns").combine_chunks()
    turns = turns.chunk(0) if isinstance(turns, pa.ChunkedArray) else turns
    lengths = turns.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    a, b, sizes = (column.to_numpy() for column in turns.flatten().flatten())
    tree = _tree(conv, lengths, offsets, _ranks(a, b), sizes)
    yield _described(tree, conv, lengths, offsets, np.stack([a, b], 1))


def _ranks(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A small number for each pair, in the pairs' order."""
    order = np.lexsort((b, a))
    new = np.ones(len(a), bool)
    new[1:] = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)
    ranks = np.empty(len(a), np.int64)
    ranks[order] = np.cumsum(new) - 1
    return ranks


def _tree(conv, lengths, offsets, ranks, sizes) -> dict[str, np.ndarray]:
    """All nodes, one depth after another, the node that each row ends in, and the first and last row."""
    node, total = np.zeros(len(conv), np.int64), 1
    levels = [([len(conv)], [conv.min()], [-1], [0])]
    for left in range(0, int(lengths.max()), WIDTH):
        rows = np.flatnonzero(lengths > left)
        columns = left + np.arange(WIDTH)
        inside = columns < lengths[rows, None]
        matrix = np.where(inside, ranks[np.where(inside, offsets[rows, None] + columns, 0)], -1)
        order = np.lexsort([conv[rows], *matrix.T[::-1], node[rows]])
        rows, matrix = rows[order], matrix[order]
        new = np.ones(matrix.shape, bool)
        new[1:] = (matrix[1:] != matrix[:-1]) | (node[rows[1:]] != node[rows[:-1]])[:, None]
        np.logical_or.accumulate(new, axis=1, out=new)
        for column in range(WIDTH):
            live = np.flatnonzero(matrix[:, column] >= 0)
            if not len(live):
                break
            at, starts = rows[live], np.flatnonzero(new[live, column])
            counts, heads = np.diff(starts, append=len(live)), at[starts]
            levels.append((counts, np.minimum.reduceat(conv[at], starts), node[heads], sizes[offsets[heads] + left + column]))
            node[at] = total + np.repeat(np.arange(len(starts)), counts)
            total += len(starts)
    n_convs, conv_id, parent, size = (np.concatenate(values).astype(np.int64) for values in zip(*levels))
    return {"n_convs": n_convs, "conv_id": conv_id, "parent": parent, "size": size, "node": node,
            "levels": np.cumsum([0, *(len(level[0]) for level in levels)]),
            "outer": [_outermost(lengths, offsets, ranks, last) for last in (False, True)]}


def _outermost(lengths, offsets, ranks, last: bool) -> int:
    """The first or the last row in the order of the shards."""
    rows, depth = np.arange(len(lengths)), 0
    while len(rows) > 1:
        longer = rows[lengths[rows] > depth]
        if not len(longer) or (not last and len(longer) < len(rows)):
            break
        ids = ranks[offsets[longer] + depth]
        rows, depth = longer[ids == (ids.max() if last else ids.min())], depth + 1
    return int(rows[np.argmin(lengths[rows])])


def _described(tree, conv, lengths, offsets, ids) -> pa.RecordBatch:
    """The shard's nodes as rows; sums leave out the nodes on its two outer rows, which are not whole yet."""
    parent, levels, total = tree["parent"], tree["levels"], len(tree["parent"])
    side, keys = np.zeros(total, np.int32), {}
    for bit, row in enumerate(tree["outer"]):
        path = [int(tree["node"][row])]
        while path[-1]:
            path.append(int(parent[path[-1]]))
        digest = hashlib.blake2b(digest_size=16)
        for depth, at in enumerate(reversed(path)):
            if depth:
                digest.update(ids[offsets[row] + depth - 1].tobytes())
            keys[at] = digest.copy().hexdigest()
        side[path] |= 1 << bit
    inner = side == 0
    children = np.bincount(parent[1:][inner[1:]], minlength=total)
    leaves = (inner & (children == 0)).astype(np.int64)
    saved = np.where(inner, (tree["n_convs"] - 1) * tree["size"], 0)
    for start, end in zip(levels[-2:0:-1], levels[:1:-1]):
        whole = start + np.flatnonzero(inner[start:end])
        np.add.at(leaves, parent[whole], leaves[whole])
        np.add.at(saved, parent[whole], saved[whole])
    order = np.lexsort((conv, tree["node"]))
    last = tree["node"][order]
    cuts = np.flatnonzero(np.diff(last, prepend=-1))
    names = conv[order].astype(str)
    ends = {int(last[start]): ",".join(names[start:end]) for start, end in zip(cuts, [*cuts[1:], len(last)])}
    nothing = hashlib.sha256().hexdigest()
    digests = [None if i in keys else hashlib.sha256(ends[i].encode()).hexdigest() if i in ends else nothing for i in range(total)]
    edge_parent = (parent >= 0) & ~inner[parent]
    parent_conv = pa.array(tree["conv_id"][parent], mask=(parent < 0) | edge_parent)
    found = {
        "conv_id": tree["conv_id"], "depth": np.repeat(np.arange(len(levels) - 1), np.diff(levels)), "parent_conv_id": parent_conv,
        "n_convs": tree["n_convs"], "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": digests,
        "shard": pa.array(np.full(total, TaskContext.get().partitionId()), pa.int32()),
        "key": pa.array([keys.get(i) for i in range(total)], pa.string()),
        "parent_key": pa.array([keys[p] if e else None for p, e in zip(parent.tolist(), edge_parent)], pa.string()),
        "side": side, "size": tree["size"], "ends": pa.array([ends.get(i, "") if i in keys else None for i in range(total)], pa.string())}
    return pa.RecordBatch.from_pydict({**found, "ends_sha256": pa.array(digests, pa.string())})
