"""Exact Jaccard self-join of documents on their word shingles.

1. Every text becomes a set of shingle hashes. Equal sets share a digest and are one node from
   here on, however many copies there are.
2. Each set is cut into parts by hash range, more parts than two linked sets can differ in. So
   linked sets have a part in common, and a set without a common part has no partner.
3. Of the sets with a common part, those stay together whose shingles could overlap enough by
   how many fall into each of many hash ranges. They form clusters. Only their documents are read again, and each
   cluster's sets are joined exactly in memory (``set_join``). A cluster too large for one task
   is cut into blocks, and each pair of blocks is joined.
4. The links of all tasks give the components.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.components import connected_components
from obslake.llm.set_join import Similarity, similar_sets
from obslake.llm.shingles import mix, shingle_sets
from obslake.llm.tables import give_back_memory, released, shuffle_width, sliced, utf8, whole_partition, written
from obslake.operators.joins import bounded_broadcast

# Shingles of one cluster that one task takes (8 bytes each, several times over while it runs).
TASK_SHINGLES = 4_000_000
# A task's sets after which the memory that their join took is given back at once.
LARGE_BYTES = 4_000_000
# Sets with one signature that are compared with each other by their profiles.
GROUP_SETS = 4096
# Signatures that a task packs at a time.
PACKED_SIGNATURES = 500_000
# How a signature is packed: what its part of all signatures leaves open, and 48 bits of its set's digest.
PACKED = np.dtype([("signature", "<u4"), ("set_low", "<u4"), ("set_high", "<u2")])
SET_BITS = (1 << 48) - 1
# The largest count in a profile, which has four bits for each.
MOST_COUNTED = 15


def _digest(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a set; equal sets, and no others in practice, share it."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))]))[0].view(np.int64))


def _profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 2**k hash ranges, about six in each; two counts to a byte."""
    bits = max(1, (len(shingles) // 8).bit_length())
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    counts = np.minimum(counts, MOST_COUNTED).astype(np.uint8)
    return (counts[::2] | counts[1::2] << 4).tobytes()


def _counts(profile: bytes) -> np.ndarray:
    pairs = np.frombuffer(profile, np.uint8)
    return np.stack((pairs & 15, pairs >> 4), axis=1).ravel().astype(np.int64)


def _folded(counts: np.ndarray, length: int) -> np.ndarray:
    """The counts of fewer, wider ranges, cut off like those of a profile of that length."""
    return np.minimum(counts.reshape(length, -1).sum(axis=1), MOST_COUNTED)


def possible_links(profiles: list[bytes], sizes: np.ndarray, like: Similarity) -> list[tuple[int, int]]:
    """Edges that span every group of sets which profiles and sizes do not keep apart.

    Two sets differ in at least as many shingles as their profiles do in all ranges together.
    """
    counts = [_counts(p) for p in profiles]
    length = min(map(len, counts))
    if max(sizes) <= 2 * min(sizes):
        table = np.stack([_folded(c, length) for c in counts])
        far = lambda i, others: np.abs(table[others] - table[i]).sum(axis=1)
    else:
        far = lambda i, others: np.array([np.abs(_folded(counts[i], n) - _folded(counts[j], n)).sum() for j in others for n in [min(len(counts[i]), len(counts[j]))]])
    edges, left = [], np.arange(len(sizes))
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            i = todo.pop()
            near = (sizes[left] >= like.least_size(sizes[i])) & (sizes[left] <= like.most_size(sizes[i]))
            near[near] = far(i, left[near]) <= like.most_apart(sizes[i] + sizes[left[near]]) if near.any() else False
            edges += [(i, j) for j in left[near]]
            todo += list(left[near])
            left = left[~near]
    return edges


def _measure(batches, words: int):
    for whole in batches:
        for batch in sliced([whole], "text"):
            found = [(len(s), _digest(s) if len(s) else None, _profile(s)) for s in shingle_sets(utf8(batch.column("text")), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), *(pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "text_key", "n_shingles", "digest", "profile"],
            )


def _size_class(size: int, like: Similarity) -> tuple[int, int]:
    """The class of a size, and the largest size in it. Linked sets are in one class or in adjoining ones."""
    level, top = 0, 1
    while top < size:
        level, top = level + 1, max(top + 1, like.most_size(top))
    return level, top


def part_signatures(shingles: np.ndarray, like: Similarity) -> np.ndarray:
    """Hashes of which two linked, unequal sets have one in common at least.

    For a size class with at most k differences between linked sets there are k + 1 + m parts,
    so m + 1 of them are equal. Empty parts say nothing and are left out, unless there are more
    than m of them.
    """
    size, found = len(shingles), []
    classes = {_size_class(size, like), _size_class(like.most_size(size), like)}
    mixed = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))
    for level, top in classes:
        apart = like.most_apart(2 * top)
        spare = 1 + apart // 25
        parts = apart + 1 + spare
        bounds = np.arange(parts + 1, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        cuts = np.searchsorted(shingles, bounds)
        cuts[-1] = size
        names = np.arange(parts, dtype=np.uint64) + np.uint64(level << 40)
        signatures = mix(mix(mixed[cuts[1:]] - mixed[cuts[:-1]]) + names)
        full = cuts[1:] > cuts[:-1]
        found.append(signatures[full] if parts - full.sum() <= spare else signatures)
    return np.concatenate(found)


def _packed(signature: np.ndarray, digest: np.ndarray, parts: int) -> pa.RecordBatch:
    """Signatures and their sets' digests as one row of bytes for each part of all signatures."""
    part = ((signature >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    rows, digest = np.empty(len(part), PACKED), digest[order]
    rows["signature"], rows["set_low"], rows["set_high"] = signature[order].astype(np.uint32), digest.astype(np.uint32), (digest >> 32).astype(np.uint16)
    names, starts = np.unique(part[order], return_index=True)
    ends = np.append(starts, len(part)).astype(np.int32) * PACKED.itemsize
    return pa.RecordBatch.from_arrays([pa.array(names), pa.Array.from_buffers(pa.binary(), len(names), [None, pa.py_buffer(ends), pa.py_buffer(rows)])], ["part", "packed"])


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Signatures, each unique with its part, and 48 bits of their sets' digests."""
    packed = rows["packed"].to_pylist()
    found = np.frombuffer(b"".join(packed), PACKED)
    part = np.repeat(rows["part"].to_numpy().astype(np.int64), [len(p) // PACKED.itemsize for p in packed])
    return part << 32 | found["signature"], found["set_high"].astype(np.int64) << 32 | found["set_low"]


def _signatures(batches, words: int, like: Similarity, parts: int):
    """The packed signatures of every distinct set of a task that could have an unequal partner."""
    seen, signatures, owners = set(), [], []
    for whole in batches:
        for batch in sliced([whole], "text"):
            for s in shingle_sets(utf8(batch.column("text")), words):
                if not like.most_apart(2 * like.most_size(len(s))) or (digest := _digest(s)) in seen:
                    continue
                seen.add(digest)
                signatures.append(part_signatures(s, like))
                owners.append(np.full(len(signatures[-1]), digest))
            if sum(map(len, signatures)) >= PACKED_SIGNATURES:
                yield _packed(np.concatenate(signatures), np.concatenate(owners), parts)
                signatures, owners = [], []
    if signatures:
        yield _packed(np.concatenate(signatures), np.concatenate(owners), parts)


def _common(batches):
    """The sets that have a signature in common, as (group, set) rows; each different group once.

    Groups of more than GROUP_SETS sets come as pairs with the first, which ``sure`` marks as not
    to be taken apart.
    """
    if (rows := whole_partition(batches)) is None:
        return
    signature, digest = _unpacked(rows)
    order = np.lexsort((digest, signature))
    signature, digest = signature[order], digest[order]
    keep = np.concatenate(([True], (signature[1:] != signature[:-1]) | (digest[1:] != digest[:-1])))
    signature, digest = signature[keep], digest[keep]
    bounds = np.append(np.flatnonzero(np.concatenate(([True], signature[1:] != signature[:-1]))), len(digest))
    groups = {}
    for at in np.flatnonzero(np.diff(bounds) > 1).tolist():
        members = digest[bounds[at] : bounds[at + 1]]
        if len(members) > GROUP_SETS:
            for other in members[1:]:
                groups[members[0].tobytes() + other.tobytes() + b"sure"] = (np.array([members[0], other]), True)
        else:
            groups[members.tobytes()] = (members, False)
    for some in range(0, len(groups), 100_000):
        names = list(groups)[some : some + 100_000]
        sizes = [len(groups[n][0]) for n in names]
        ids = [int.from_bytes(sha256(n).digest()[:8], "little", signed=True) for n in names]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, sizes)), pa.array(np.concatenate([groups[n][0] for n in names])), pa.array(np.repeat([groups[n][1] for n in names], sizes))], ["group", "set", "sure"]
        )


def _near(batches, like: Similarity):
    """Edges (a, b) between the sets of each group that could link."""
    if (rows := whole_partition(batches)) is None:
        return
    rows = rows.sort_by([("group", "ascending"), ("digest", "ascending")])
    group, digest, size, sure = (rows[c].to_numpy() for c in ("group", "digest", "size", "sure"))
    profiles, edges = rows["profile"].to_pylist(), set()
    bounds = np.append(np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))), len(group))
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found = [(0, j) for j in range(1, hi - lo)] if sure[lo] else possible_links(profiles[lo:hi], size[lo:hi], like)
        edges.update((int(digest[lo + i]), int(digest[lo + j])) for i, j in found)
    a, b = zip(*edges) if edges else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _cluster_sets(batches, words: int):
    """The shingles of each clustered set, as bytes."""
    for whole in batches:
        for batch in sliced([whole], "text"):
            found = [s.tobytes() for s in shingle_sets(utf8(batch.column("text")), words)]
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.large_binary())], [*kept.schema.names, "shingles"])


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The root of each node in ``at``; halves the paths that it walks."""
    while not np.array_equal(up := parent[parent[at]], at):
        parent[at] = at = up
    return at


def _links(rows: pa.Table, like: Similarity) -> pa.Table:
    """Links within one task's sets: an edge from each linked set to the root of its group, and its number of linked documents.

    Where the task holds two blocks, only links between the blocks count. A set that comes
    more than once, as its document's row does, counts once.
    """
    rows = rows.take(np.unique(rows["digest"].to_numpy(), return_index=True)[1])
    digest, copies, block = (rows[c].to_numpy() for c in ("digest", "copies", "block"))
    two = len(np.unique(block)) > 1 or rows["second"][0].as_py()
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
    parent, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    for i, linked in similar_sets(sets, like):
        if two:
            linked = linked[block[linked] != block[i]]
        if len(linked):
            links[i] = copies[linked].sum()
            met = _roots(parent, np.append(linked, i))
            parent[met] = met.min()
    found = np.flatnonzero(links)
    return pa.table({"a": digest[found], "b": digest[_roots(parent, found)], "links": links[found]})


def _text_key():
    """Tells apart the texts of rows that share a doc_id."""
    return F.xxhash64("text").alias("text_key")


def _grouped(docs: DataFrame, words: int, top: int, bottom: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, first, links) of every row; ``first`` is the component's first (doc_id, text_key)."""
    spark, like = docs.sparkSession, Similarity(top, bottom)
    docs = docs.select("doc_id", "text", _text_key())
    sized = written(
        docs.mapInArrow(partial(_measure, words=words), "doc_id long, text_key long, n_shingles long, digest long, profile binary"), "shingle-sizes"
    )
    row = F.struct("doc_id", "text_key")
    kinds = sized.where("digest is not null").groupBy("digest").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), row)).alias("first"), F.count("*").alias("copies"), F.max("n_shingles").alias("size")
    )

    tasks = 2 * shuffle_width(spark)  # each is held whole by a Python worker
    signatures = docs.mapInArrow(partial(_signatures, words=words, like=like, parts=tasks), "part int, packed binary")
    groups = signatures.repartitionById(tasks, "part").mapInArrow(partial(released, _common), "group long, set long, sure boolean").distinct()
    profiles = sized.where("digest is not null").groupBy("digest").agg(F.first("profile").alias("profile"), F.first("n_shingles").alias("size"))
    profiles = profiles.withColumn("set", F.col("digest").bitwiseAND(F.lit(SET_BITS)))
    near = written(
        groups.join(profiles, "set").select("group", "digest", "size", "sure", "profile").repartition(tasks, "group")
        .mapInArrow(partial(released, partial(_near, like=like)), "a long, b long").distinct(),
        "shingle-parts",
    )
    clusters = connected_components(near)

    # Each cluster is cut into as many blocks as its size asks for; a task takes one block or two.
    members = clusters.join(kinds, clusters.node == kinds.digest).drop("node")
    weight = members.groupBy("component").agg(F.ceil(2 * F.sum("size") / TASK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(weight, "component").withColumn("blocks", F.when(F.col("blocks") > 1, F.col("blocks")).otherwise(1))
    members = written(
        members.select("component", "digest", "first.*", "copies", "blocks", F.expr("cast(pmod(xxhash64(digest), blocks) as int)").alias("block")),
        "shingle-clusters",
    )
    texts = docs.join(bounded_broadcast(members, 1_000_000), ["doc_id", "text_key"]).select("component", "digest", "copies", "blocks", "block", "text")
    sets = texts.mapInArrow(
        partial(_cluster_sets, words=words),
        "component long, digest long, copies long, blocks int, block int, shingles binary",
    )
    meeting = sets.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "component", "digest", "copies", "block", "shingles",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") != F.col("other")).alias("second"),
    )

    def join_task(rows: pa.Table) -> pa.Table:
        links = _links(rows, like)
        if rows.nbytes > LARGE_BYTES:
            give_back_memory()
        return links

    links = written(meeting.groupBy("component", "low", "high").applyInArrow(join_task, "a long, b long, links long"), "shingle-links")
    groups = connected_components(links.select("a", "b"))

    counts = links.groupBy(F.col("a").alias("digest")).agg(F.sum("links").alias("links"))
    named = kinds.join(groups, kinds.digest == groups.node, "left").join(counts, "digest", "left")
    least = named.groupBy(F.coalesce("component", "digest").alias("root")).agg(F.min("first").alias("component_first"))
    named = named.withColumn("root", F.coalesce("component", "digest")).join(least, "root").select(
        "digest", "component_first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return sized.join(named, "digest", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_first", row).alias("first"), F.coalesce("links", F.lit(0)).alias("links")
    )


def jaccard_components(docs: DataFrame, words: int = 5, top: int = 80, bottom: int = 100) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``top / bottom`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles, component_id (the smallest doc_id reachable by links,
    itself included) and links (how many other rows it links with, equal sets included). A text
    that is null or has no words has no shingles and links with nothing. Nothing is sampled or
    capped: links are exact up to collisions of hashes, of which 48 bits at least are compared.
    """
    return _grouped(docs, words, top, bottom).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "links")


def keep_first_of_groups(docs: DataFrame, words: int = 5, top: int = 80, bottom: int = 100) -> DataFrame:
    """The rows of ``docs``, with all their columns, without those that are near copies of another.

    Of each group that ``jaccard_components`` finds, the row with the smallest doc_id stays. Rows
    that share a doc_id but not their text are told apart; of rows that share both, one stays.
    Rows without a doc_id stay.
    """
    key = ["doc_id", "text_key"]
    groups = written(_grouped(docs, words, top, bottom).where("doc_id is not null").select(*key, (F.struct(*key) == F.col("first")).alias("is_first")), "near-duplicates")
    others = bounded_broadcast(groups.where(~F.col("is_first")).select(*key).distinct(), 1_000_000)
    repeated = bounded_broadcast(groups.where("is_first").groupBy(*key).count().where("count > 1").select(*key))
    kept = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _text_key()).join(others, key, "left_anti")
    single = kept.join(repeated, key, "left_anti")
    return single.unionByName(kept.join(repeated, key, "left_semi").dropDuplicates(key)).select("row.*")
