"""The trie of all conversations: which beginnings they share, and what sharing saves.

A node stands for the first d turns of one or more conversations.  Turns become
128-bit ids, and the conversations are dealt out by ranges of their id
sequences, so those that begin alike stand together.  Each task pads its
sequences to a matrix, sorts the rows and marks where each column changes; the
marks of the first d columns together begin the nodes of depth d.  Only nodes on
the way to a task's first or last conversation can go on in another task.  Those
few are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.tables import bounded_batches
from feedline.sinks.tables import save_table

#: Turns in one matrix; longer conversations go on in another one with their node so far.
COLUMNS = 16
#: Stands after a conversation's last turn, before all ids.
PAD = -1

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends string, "
    "key binary, parent_key binary, shard int, on_first boolean, on_last boolean, path_bytes long, last_bytes long"
)


class _Depth:
    """The nodes of one depth, in order."""

    def __init__(self, rows: np.ndarray, starts: np.ndarray, parent: np.ndarray, conv: np.ndarray, size: np.ndarray, ending: np.ndarray):
        self.starts, self.parent = starts, parent
        self.first_rows = rows[starts]
        self.n_convs = np.diff(starts, append=len(rows))
        self.conv_id = np.minimum.reduceat(conv[rows], starts)
        self.n_ends = np.add.reduceat(ending.astype(np.int64), starts)
        self.enders = conv[rows[ending]]
        self.last_bytes = size
        self.n_children = np.zeros(len(starts), dtype=np.int64)
        self.n_leaves = np.zeros(len(starts), dtype=np.int64)
        self.saved_bytes = (self.n_convs - 1) * size


def _depths(conv: np.ndarray, ids: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> tuple[list[_Depth], np.ndarray]:
    """Nodes by depth, and the order of the conversations by their turns, then ids.

    ``ids`` has two columns, one row per turn; ``counts`` tells the turns of
    each conversation.
    """
    order, begin = np.lexsort([conv, counts > 0]), np.cumsum(counts) - counts
    depths = [_Depth(order, np.array([0]), np.array([-1]), conv, np.array([0]), counts[order] == 0)]
    node = np.zeros(len(conv), dtype=np.int64)
    for base in range(0, int(counts.max()), COLUMNS):
        slots = np.flatnonzero(counts[order] > base)
        rows = order[slots]
        width = min(COLUMNS, int(counts.max()) - base)
        held = base + np.arange(width) < counts[rows][:, None]
        matrix = np.full((len(rows), width, 2), PAD, dtype=np.int64)
        matrix[held] = ids[(begin[rows][:, None] + base + np.arange(width))[held]]
        matrix = matrix.reshape(len(rows), 2 * width)
        # Conversations that end here come before those that go on.
        by = np.lexsort([conv[rows], counts[rows] > base + width, *matrix.T[::-1], node[rows]])
        rows, matrix = rows[by], matrix[by]
        order[slots] = rows
        changed = np.ones(len(rows), dtype=bool)
        changed[1:] = node[rows[1:]] != node[rows[:-1]]
        for column in range(width):
            changed[1:] |= (matrix[1:, 2 * column : 2 * column + 2] != matrix[:-1, 2 * column : 2 * column + 2]).any(axis=1)
            depth = base + column + 1
            alive = counts[rows] >= depth
            own, starts = rows[alive], np.flatnonzero(changed[alive])
            first = own[starts]
            depths.append(_Depth(own, starts, node[first], conv, sizes[begin[first] + depth - 1], counts[own] == depth))
            node[own] = np.cumsum(changed[alive]) - 1
    for above, below in zip(depths[-2::-1], depths[:0:-1]):
        below.n_leaves[below.n_children == 0] = 1
        np.add.at(above.n_children, below.parent, 1)
        np.add.at(above.n_leaves, below.parent, below.n_leaves)
        np.add.at(above.saved_bytes, below.parent, below.saved_bytes)
    depths[0].n_leaves[depths[0].n_children == 0] = 1
    return depths, order


def _path_keys(ids: np.ndarray) -> list[bytes]:
    """A digest of the first d turns, for each d from 0 on."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    for turn in [b"", *(x.tobytes() for x in ids)]:
        digest.update(turn)
        keys.append(digest.copy().digest())
    return keys


def _shard_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches, schema=None) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    table = table.combine_chunks()
    conv = table["conv_id"].to_numpy()
    sizes = table["sizes"].combine_chunks()
    counts = np.diff(sizes.offsets.to_numpy())
    ids = table["ids"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    depths, order = _depths(conv, ids, sizes.flatten().to_numpy(), counts)
    begin, ends = np.cumsum(counts) - counts, [order[0], order[-1]]
    paths = [_path_keys(ids[begin[r] : begin[r] + counts[r]]) for r in ends]
    shard, path_bytes, above = TaskContext.get().partitionId(), [0, 0], {}
    for depth, own in enumerate(depths):
        n = len(own.starts)
        # The first and last conversation's nodes are the first and last of their depth that hold them.
        at = [0 if depth < len(paths[0]) else None, n - 1 if depth < len(paths[1]) else None]
        keys, on, upto = {}, np.zeros((2, n), dtype=bool), np.zeros(n, dtype=np.int64)
        for side in (0, 1):
            if at[side] is not None:
                path_bytes[side] += int(own.last_bytes[at[side]])
                keys[at[side]] = paths[side][depth]
                on[side, at[side]], upto[at[side]] = True, path_bytes[side]
        texts, start = [], 0
        for node, number in enumerate(own.n_ends.tolist()):
            text = ",".join(map(str, own.enders[start : start + number].tolist()))
            texts.append(text if node in keys else hashlib.sha256(text.encode()).hexdigest())
            start += number
        parents = own.parent.tolist()
        parent_conv = pa.array(depths[depth - 1].conv_id[own.parent] if depth else np.zeros(1, np.int64), mask=np.array([depth == 0 or p in above for p in parents]))
        columns = [
            own.conv_id, np.full(n, depth), parent_conv, own.n_convs, own.n_children, own.n_leaves, own.saved_bytes, pa.array(texts, pa.string()),
            pa.array([keys.get(i) for i in range(n)], pa.binary()), pa.array([above.get(p) for p in parents], pa.binary()),
            pa.array(np.full(n, shard), pa.int32()), on[0], on[1], upto, own.last_bytes,
        ]
        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=[c.split()[0] for c in _NODES.split(", ")])
        above = keys


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key over the texts of its rows, joined by commas; rows come by key."""
    current, digest, done = None, None, []
    for batch in batches:
        for key, text in zip(batch["key"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if key != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
    if digest is not None:
        done.append((current, digest.hexdigest()))
    if done:
        keys, digests = zip(*done, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], names=["key", "ends_sha256"])


def _joined_nodes(parts: DataFrame) -> DataFrame:
    """Whole nodes from their parts in neighbouring shards.

    Where a node goes on from one shard to the next, the way down from it was
    counted on both sides.  ``shared`` is the depth to which the last
    conversation of a shard and the first one of the next agree.
    """
    shards = parts.where("on_last").groupBy(F.col("shard").alias("before")).agg(F.max("depth").alias("last_depth"))
    shards = shards.withColumn("shard", F.lead("before").over(Window.orderBy("before"))).where("shard is not null")  # one row per shard
    last = parts.where("on_last").select(F.col("shard").alias("before"), "key").join(shards, "before")
    shared = parts.where("on_first").join(last, ["shard", "key"]).groupBy("shard").agg(
        F.max("depth").alias("shared"), F.max("path_bytes").alias("shared_bytes"), F.first("last_depth").alias("last_depth")
    )
    again = F.col("on_first") & (F.col("depth") <= F.col("shared"))

    def more(value: Column) -> Column:
        return F.coalesce(F.when(again, value), F.lit(0))

    whole = parts.join(shared, "shard", "left").select(
        "key", "parent_key", "depth", "conv_id", "n_convs",
        (F.col("n_children") - more((F.col("depth") < F.col("shared")).cast("long"))).alias("n_children"),
        (F.col("n_leaves") - more((F.col("last_depth") == F.col("shared")).cast("long"))).alias("n_leaves"),
        (F.col("saved_bytes") + more(F.col("shared_bytes") - F.col("path_bytes") + F.col("last_bytes"))).alias("saved_bytes"),
    ).groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _COUNTS])
    ends = parts.where("ends <> ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    digests = ends.mapInArrow(_hash_ends, "key binary, ends_sha256 string")
    return whole.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; turns are equal if role and text
    are, null being empty.  They are taken by ``turn``, null first, and in an
    order fixed by their content where that ties.  ``conversations`` may name
    further ones in ``conv_id``, which have no turns.  Rows without a
    ``conv_id`` belong to no conversation and are left out.  A conversation must
    fit in one row (24 bytes a turn).

    One row per node: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes below, or itself), ``saved_bytes`` (UTF-8 bytes of turns
    that members repeat, here and below) and ``ends_sha256``, a digest of the
    ids of the members that end here, ascending and joined by commas.  No
    conversations give no rows.
    """
    bounded_batches(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    lanes = [F.shiftrightunsigned(F.xxhash64(F.lit(lane), role, text), 1) for lane in (1, 2)]
    turn = F.struct(F.col("turn"), lanes[0].alias("a"), lanes[1].alias("b"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    sequences = save_table(ordered.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("ids"),
        F.transform("turns", lambda t: t["size"]).alias("sizes"),
    ), "turn-ids")
    nodes = save_table(sequences.repartitionByRange("ids", "conv_id").mapInArrow(_shard_nodes, _NODES), "trie-nodes")
    parts = save_table(nodes.where("key is not null"), "trie-edges")
    whole = save_table(_joined_nodes(parts), "trie-joined")
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    inner = nodes.where("key is null").withColumnRenamed("ends", "ends_sha256")
    # Nodes below one that was put together get that node's smallest member.
    below = inner.where("parent_key is not null").select(*columns, "parent_key").unionByName(whole.select(*[c for c in columns if c != "parent_conv_id"], "parent_key"), allowMissingColumns=True)
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    below = below.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.col("parent"))
    return inner.where("parent_key is null").select(*columns).unionByName(below.select(*columns))
