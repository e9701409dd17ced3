"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components become integers, of which a dimension has few distinct ones. For each batch of vectors
the squared differences of a dimension's distinct integers to all codebook entries are tabulated
once. A part's distances are then rows gathered from the tables of its dimensions and added.
All sums are of integers, so results do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.tables import written
from obslake.operators.joins import bounded_broadcast

SCALE = 256
# Integers beyond this count as this, so that squared differences of up to 500 dimensions add up exactly.
LARGEST = 1 << 26
BLOCK_VALUES = 1 << 18


def to_integers(vectors: pa.ListArray, width: int) -> np.ndarray:
    """floor(256 * x) of all components, a row for each vector; missing ones at the end are 0."""
    sizes = vectors.value_lengths().to_numpy()
    values = np.clip(np.floor(SCALE * vectors.flatten().to_numpy().astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def assign_parts(numbers: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, ties to the lower index, and its squared distance.

    ``numbers`` is (vector, dimension), ``books`` (part, entry, dimension within the part).
    """
    parts, entries, depth = books.shape
    codes, errors = np.zeros((len(numbers), parts), np.int64), np.zeros((len(numbers), parts), np.int64)
    for part in range(parts):
        distances = np.zeros((len(numbers), entries), np.int64)
        for d in range(depth):
            distinct, code = np.unique(numbers[:, part * depth + d], return_inverse=True)
            distances += ((distinct[:, None] - books[part, :, d]) ** 2)[code]
        codes[:, part] = distances.argmin(axis=1)
        errors[:, part] = distances[np.arange(len(numbers)), codes[:, part]]
    return codes, errors


def _blocks(batches, books: np.ndarray):
    """Batches of bounded size with their vectors as integers."""
    width = books.shape[0] * books.shape[2]
    for whole in batches:
        step = max(1, BLOCK_VALUES // max(width, books.shape[1]))
        for at in range(0, whole.num_rows, step):
            batch = whole.slice(at, step)
            yield batch, to_integers(batch.column("vector"), width)


def _sum_parts(batches, books):
    """Number and sum of the parts that each entry of each codebook got."""
    books = books.value
    parts, entries, depth = books.shape
    count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, depth), np.int64)
    for _, numbers in _blocks(batches, books):
        codes, _ = assign_parts(numbers, books)
        for part in range(parts):
            count[part] += np.bincount(codes[:, part], minlength=entries)
            np.add.at(total[part], codes[:, part], numbers[:, part * depth : (part + 1) * depth])
    part, entry = np.nonzero(count)
    yield pa.RecordBatch.from_arrays(
        [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
        ["part", "entry", "count", "total"],
    )


def _encode(batches, books):
    books = books.value
    for batch, numbers in _blocks(batches, books):
        codes, errors = assign_parts(numbers, books)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(["".join(f"{c:02x}" for c in row) for row in codes.tolist()]), pa.array(errors.sum(axis=1))],
            ["vec_id", "label", "code", "error"],
        )


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows whose vector is not null and holds finite numbers only."""
    return vectors.select("vec_id", "label", F.col("embedding").alias("vector")).where(
        "vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )


def learn_codebooks(usable: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, dimension within the part), learned from all vectors of ``usable``.

    They begin as the parts of the vectors with the ``entries`` smallest ids (null last). Each round
    assigns all parts and replaces each entry by the floor of its parts' mean; unused ones stay.
    Vectors shorter than the longest, and a last part that is not full, go on with zeros.
    """
    spark = usable.sparkSession
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    depth = -(-width // parts)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    start = to_integers(pa.array([r.vector for r in first], pa.list_(pa.float64())), parts * depth)
    books = np.ascontiguousarray(start.reshape(len(first), parts, depth).transpose(1, 0, 2))
    for _ in range(rounds if len(first) else 0):
        shared = spark.sparkContext.broadcast(books)
        sums = usable.select("vector").mapInArrow(partial(_sum_parts, books=shared), "part int, entry int, count long, total array<long>")
        totals = [F.sum(F.col("total")[d]).alias(f"d{d}") for d in range(depth)]
        books = books.copy()
        for row in sums.groupBy("part", "entry").agg(F.sum("count").alias("n"), *totals).collect():
            books[row.part, row.entry] = [total // row.n for total in row[3:]]
    return books


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of every usable row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``; other columns are ignored.
    Rows with a null vector, or with null or non-finite components, are left out; repeated rows are all
    coded. ``code`` has two hex digits for each part (``entries`` is 256 at most), ``error`` is the squared
    distance between the vector's integers and the coded ones, ``label_error`` the sum over all rows of
    the same label, nulls together. The digest covers all entries' integers in order, comma-separated.
    An empty table gives no rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    usable = usable_vectors(vectors)
    books = learn_codebooks(usable, parts, entries, rounds)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    shared = usable.sparkSession.sparkContext.broadcast(books)
    kind = dict(usable.dtypes)
    coded = written(usable.mapInArrow(partial(_encode, books=shared), f"vec_id {kind['vec_id']}, label {kind['label']}, code string, error long"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
