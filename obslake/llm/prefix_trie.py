"""Conversations as a trie of their turns, with totals of every subtree.

A node is a distinct sequence of first turns. Conversations are spread over tasks in sorted runs, so
one of any length is shared by several. Subtree totals come from centroid decomposition: a component
of the parent-edge forest is split at the node that leaves no part larger than half of it, the parts
are split in turn, and what lies below a centroid is added along the path from it to the component's
top. So a chain of n turns takes about n log n additions, not n squared.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obslake.llm.tables import written

ROOT = bytes(16)
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)


def _powers(n: np.ndarray) -> np.ndarray:
    """Both multipliers to the power of each ``n``, modulo 2**64."""
    out, base, n = np.ones((len(n), 2), np.uint64), _MULTIPLIERS.copy(), n.astype(np.uint64)
    while n.any():
        out = np.where((n & np.uint64(1))[:, None] == 1, out * base, out)
        base, n = base * base, n >> np.uint64(1)
    return out


def _binary(hashes: np.ndarray) -> pa.Array:
    fixed = pa.Array.from_buffers(pa.binary(16), len(hashes), [None, pa.py_buffer(np.ascontiguousarray(hashes))])
    return fixed.cast(pa.binary())


def _scan(batches):
    """Number the turns of each conversation in a sorted partition, and hash each turn with those before it.

    The hash is a polynomial in the turns' digests, so a later step can put turns of other tasks in front.
    """
    part, conv, count, total = TaskContext.get().partitionId(), None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy()
        new = np.append(True, ids[1:] != ids[:-1])
        new[0] = ids[0] != conv
        first = np.flatnonzero(np.append(True, new[1:]))
        sizes = np.diff(np.append(first, len(ids)))
        carried = np.zeros(len(first), np.int64)
        carried[0] = 0 if new[0] else count
        place = np.arange(len(ids)) - np.repeat(first - carried, sizes)
        digests = np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.uint64).reshape(-1, 2)
        sums = np.cumsum(digests * _powers(place), axis=0, dtype=np.uint64)
        start = np.where(first[:, None] > 0, sums[first - 1], 0).astype(np.uint64)
        if not new[0]:
            start[0] -= total
        hashes = sums - np.repeat(start, sizes, axis=0)
        conv, count, total = ids[-1], int(place[-1]) + 1, hashes[-1]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(ids), part, np.int32)), batch.column("conv_id"), pa.array(place + 1),
                _binary(hashes), batch.column("digest"), batch.column("n_bytes"),
            ],
            ["part", "conv_id", "place", "hash", "digest", "n_bytes"],
        )


def _join_runs(edges: list) -> dict[int, tuple]:
    """For each partition, what its first conversation has in those before: conversation, turns and hash.

    ``edges`` has, for each partition in order, its last conversation with the number and hash of its turns.
    """
    before, held = {}, (None, 0, np.zeros(2, np.uint64))
    for e in edges:
        before[e.part] = held
        count, total = e.last.place, np.frombuffer(bytes(e.last.hash), np.uint64)
        if e.last.conv_id == held[0]:
            count, total = held[1] + count, held[2] + _powers(np.array([held[1]]))[0] * total
        held = (e.last.conv_id, count, total)
    return before


def _finish(batches, before):
    """Give each turn its depth, node and parent in the whole conversation."""
    before = before.value
    for batch in batches:
        parts, ids, place = (batch.column(c).to_numpy() for c in ("part", "conv_id", "place"))
        hashes, digests = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, 2) for c in ("hash", "digest"))
        count, total = np.zeros(len(ids), np.int64), np.zeros((len(ids), 2), np.uint64)
        for part in np.unique(parts):
            conv, n, sofar = before[part]
            if n:
                rows = (parts == part) & (ids == conv)
                count[rows], total[rows] = n, sofar
        whole = total + _powers(count) * hashes
        parent = whole - _powers(count + place - 1) * digests
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(count + place), _binary(whole), _binary(parent), batch.column("n_bytes")], ["conv_id", "depth", "node", "parent", "n_bytes"]
        )


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, n_bytes) of every turn: its place from 1, and hashes of all turns up to it and before it."""
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.sha2(F.coalesce("role", F.lit("")), 256), text), 256), 1, 32))
    hashed = written(
        turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes")),
        "turn-digests",
    )
    runs = hashed.repartitionByRange("conv_id", "turn", "digest").sortWithinPartitions("conv_id", "turn", "digest")
    scanned = written(runs.mapInArrow(_scan, "part int, conv_id long, place long, hash binary, digest binary, n_bytes long"), "turn-runs")
    last = F.max_by(F.struct("conv_id", "place", "hash"), F.struct("conv_id", "place")).alias("last")
    before = _join_runs(scanned.groupBy("part").agg(last).orderBy("part").collect())
    shared = turns.sparkSession.sparkContext.broadcast(before)
    return written(scanned.mapInArrow(partial(_finish, before=shared), "conv_id long, depth long, node binary, parent binary, n_bytes long"), "turn-paths")


def subtree_totals(parent: list[int], values: list[np.ndarray]) -> list[list[int]]:
    """For each of ``values``, the sum over every node's subtree in a forest; ``parent`` is -1 for tops."""
    n = len(parent)
    children: list[list[int]] = [[] for _ in range(n)]
    for v, p in enumerate(parent):
        if p >= 0:
            children[p].append(v)
    tops = [v for v, p in enumerate(parent) if p < 0]
    order = list(tops)
    for v in order:
        order.extend(children[v])
    size = [1] * n
    for v in reversed(order):
        if parent[v] >= 0:
            size[parent[v]] += size[v]
    # Split: (top, centroid, number of the component that is left above, first and one past the last of those below).
    removed, found, waiting = bytearray(n), [], [(t, -1, 0) for t in tops]
    while waiting:
        top, owner, above = waiting.pop()
        centroid, half = top, size[top] / 2
        while heavy := next((k for k in children[centroid] if not removed[k] and size[k] > half), None):
            centroid = heavy
        removed[centroid] = 1
        number, gone, v = len(found), size[centroid], centroid
        found.append((top, centroid, owner, above))
        waiting.extend((k, number, 0) for k in children[centroid] if not removed[k])
        if centroid != top:
            while v != top:
                v = parent[v]
                size[v] -= gone
            waiting.append((top, number, 1))
    # Add up: a component's parts were found after it, so they are complete when its turn comes.
    totals = []
    for own in values:
        total, below, rest = [0] * n, [int(own[c]) for _, c, _, _ in found], [0] * len(found)
        for i in range(len(found) - 1, -1, -1):
            top, v, owner, above = found[i]
            amount = below[i]
            total[v] += amount
            while v != top:
                v = parent[v]
                total[v] += amount
            if owner >= 0:
                (rest if above else below)[owner] += amount + rest[i]
        totals.append(total)
    return totals


def _roll_up(rows: pa.Table) -> pa.Table:
    """Totals within one group of paths; a node's parent may lie in another group."""
    nodes = pc.unique(rows["node"])
    at = pc.index_in(rows["node"], nodes).to_numpy()
    parent = np.full(len(nodes), -1, np.int64)
    parent[at] = pc.fill_null(pc.index_in(rows["parent"], nodes), -1).to_numpy()
    values = []
    for name in ("leaves", "tokens"):
        values.append(np.zeros(len(nodes), np.int64))
        np.add.at(values[-1], at, rows[name].to_numpy())
    leaves, tokens = subtree_totals(parent.tolist(), values)
    return pa.table({"node": nodes, "leaves": pa.array(leaves, pa.int64()), "tokens": pa.array(tokens, pa.int64())})


def _totals(paths: DataFrame, nodes: DataFrame, group_rows: int, band: int) -> DataFrame:
    """(node, n_leaves, saved_tokens): totals of every subtree.

    Each node's own values lie with the smallest conversation that has it. Groups of conversations are
    rolled up apart, in bands of ``band`` turns, and a node's totals added over the groups. What a long
    conversation holds below a band enters at the band's last turn.
    """
    groups = paths.count() // group_rows + 1
    values = nodes.select("conv_id", "depth", "node", "parent", F.col("is_leaf").cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("tokens"))
    values = values.withColumn("band", F.expr(f"depth div {band}"))
    places = paths.select("conv_id", "depth", "node", "parent", F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("tokens"))
    places = places.withColumn("band", F.expr(f"depth div {band}"))
    # What lies below each band of a long conversation; there are few bands, whatever its length.
    last = places.where(F.col("depth") % band == band - 1)
    sums = values.where("band > 0").groupBy("conv_id", "band").agg(F.sum("leaves").alias("leaves"), F.sum("tokens").alias("tokens"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("band")).rangeBetween(Window.unboundedPreceding, -1)
    entering = last.unionByName(sums, allowMissingColumns=True).withColumns({c: F.sum(c).over(deeper) for c in ("leaves", "tokens")}).where("node is not null and leaves > 0")
    together = values.unionByName(places).unionByName(entering).withColumn("part", F.pmod(F.xxhash64("conv_id"), F.lit(groups)))

    def roll_up(rows: pa.Table) -> pa.Table:
        return _roll_up(rows)

    rolled = together.select("part", "band", "node", "parent", "leaves", "tokens").groupBy("part", "band").applyInArrow(roll_up, "node binary, leaves long, tokens long")
    return rolled.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("tokens").alias("saved_tokens"))


def _hash_lists(batches):
    """SHA-256 of each node's pieces, which lie one after another in a sorted partition."""
    node, digest = None, None

    def rows(done):
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d.hexdigest() for _, d in done], pa.string())], ["node", "ends_sha256"])

    for batch in batches:
        done = []
        for key, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
            if key == node:
                digest.update(b"," + piece.encode())
            else:
                done += [(node, digest)] if digest else []
                node, digest = key, sha256(piece.encode())
        yield rows(done)
    if digest:
        yield rows([(node, digest)])


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids of the conversations that end at a node, ascending and comma-joined.

    Pieces of up to 4096 ids are joined first, so a node at which very many end is hashed as a stream.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = ends.groupBy("node", F.shiftright("conv_id", 12).alias("at")).agg(F.array_join(ids, ",").alias("piece"))
    return pieces.repartition("node").sortWithinPartitions("node", "at").mapInArrow(_hash_lists, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, group_rows: int = 20_000, band: int = 4096) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id`` (long), ``turn`` (its order, null first; equal ones in a fixed order), ``role``
    and ``text``, where null is the same as empty. Rows without ``conv_id`` and other columns are ignored.
    ``conversations`` names conversations that may have no turns. Without any conversation there is no row.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns, and both name the
    node. ``parent_conv_id`` is the parent's ``conv_id``, null for the root. ``n_convs`` counts the
    conversations that begin so, ``n_children`` the ways in which they go on, ``n_leaves`` the nodes of the
    subtree without children. ``saved_tokens`` are the subtree's bytes that need no storage or computation
    again if each shared turn is kept once. ``ends_sha256`` is a digest of the conversations that end there.
    """
    paths = conversation_paths(turns)
    lengths = paths.groupBy("conv_id").agg(F.max("depth").alias("length"))
    named = lengths.select("conv_id")
    if conversations is not None:
        named = named.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null")).distinct()
    tops = named.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("n_bytes"))
    paths = written(paths.unionByName(tops).join(lengths, "conv_id", "left").withColumn("is_end", F.col("depth") == F.coalesce("length", F.lit(0))).drop("length"), "trie-paths")
    nodes = written(
        paths.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("n_bytes").alias("n_bytes"),
            F.count("*").alias("n_convs"), F.every("is_end").alias("is_leaf"),
        ),
        "trie-nodes",
    )
    totals = _totals(paths, nodes, group_rows, band)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _end_digests(paths.where("is_end").select("node", "conv_id"))
    found = nodes.join(parents, "parent", "left").join(children, "node", "left").join(totals, "node").join(ends, "node", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
