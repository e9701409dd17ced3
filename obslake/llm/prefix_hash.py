"""Fingerprints from prefix polynomial hashes.

One array of running sums per text gives the hash of any span at once. So any two spans can be
compared without reading them, the longest common extension of two positions is found by binary
search, and all windows of a text are hashed in a few vector operations. A fingerprint keeps the
smallest of a text's window hashes; what two fingerprints have in common estimates the share of
windows that their texts have in common.
"""

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.tables import shuffle_width

# Two primes below 2**31, so that two different spans agree with a probability of about 2**-62.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 911_382_323)
WINDOW = 24
KEPT = 48
BLOCK = 1_000_000
_DIGITS = 10
_LEAST_ID = -(1 << 63)
_powers = {(k, sign): np.ones(1, np.uint64) for k in range(len(PRIMES)) for sign in (1, -1)}


def _powers_up_to(k: int, sign: int, n: int) -> np.ndarray:
    """Powers 0 to n-1 of a base, or of its inverse, under its prime; kept between calls."""
    while len(_powers[k, sign]) < n:
        have, p = _powers[k, sign], PRIMES[k]
        _powers[k, sign] = np.concatenate((have, have * np.uint64(pow(BASES[k], sign * len(have), p)) % np.uint64(p)))
    return _powers[k, sign][:n]


class PrefixHash:
    """Hashes of all prefixes of a text, by code point."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length, self.sums = len(points), []
        for k, p in enumerate(PRIMES):
            # Every term is below 2**31, so 64 bits hold the sum of any text that fits in memory.
            sums = np.zeros(len(points) + 1, np.uint64)
            np.cumsum(points * _powers_up_to(k, 1, len(points)) % np.uint64(p), out=sums[1:])
            self.sums.append(sums)

    def spans(self, start: int, stop: int, length: int) -> np.ndarray:
        """Hashes of the spans of ``length`` that begin at start..stop-1; equal spans have equal hashes."""
        parts = []
        for k, p in enumerate(PRIMES):
            sums = (self.sums[k][start + length : stop + length] - self.sums[k][start:stop]) % np.uint64(p)
            parts.append(sums * _powers_up_to(k, -1, stop)[start:] % np.uint64(p))
        return parts[0] << np.uint64(31) | parts[1]

    def same(self, i: int, other: "PrefixHash", j: int, length: int) -> bool:
        """Whether ``length`` code points from i on equal those of ``other`` from j on."""
        for k, p in enumerate(PRIMES):
            one, two = (int(h.sums[k][at + length] - h.sums[k][at]) for h, at in ((self, i), (other, j)))
            # Sums carry the powers of their positions, so each is moved by the other's.
            if (one * pow(BASES[k], j, p) - two * pow(BASES[k], i, p)) % p:
                return False
        return True

    def common_extension(self, i: int, other: "PrefixHash", j: int) -> int:
        """How many code points from i on equal those of ``other`` from j on."""
        low, high = 0, min(self.length - i, other.length - j)
        if self.same(i, other, j, high):
            return high
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(i, other, j, middle) else (low, middle - 1)
        return low


def common_start(one: str, other: str, heads: tuple[PrefixHash, PrefixHash] | None = None) -> int:
    """How many code points two texts have in common from their beginnings on.

    ``heads`` are the hashes of both beginnings, where they are known already.
    """
    at, size = 0, min(64, BLOCK)  # most texts differ early, so blocks begin small
    if heads:
        size = min(h.length for h in heads)
        at = heads[0].common_extension(0, heads[1], 0)
        if at < size:
            return at
    while at < min(len(one), len(other)):
        found = PrefixHash(one[at : at + size]).common_extension(0, PrefixHash(other[at : at + size]), 0)
        at += found
        if found < size:
            break
        size = min(2 * size, BLOCK)
    return at


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """The KEPT smallest distinct values, sorted."""
    take = 4 * KEPT
    while len(hashes) > take:
        few = np.unique(np.partition(hashes, take)[:take])
        if len(few) >= KEPT:
            return few[:KEPT]
        take *= 8
    return np.unique(hashes)[:KEPT]


def fingerprint(text: str) -> str:
    """The smallest hashes of the text's windows in hexadecimal digits, smallest first.

    A text shorter than a window is one window; an empty text has an empty fingerprint.
    """
    return _fingerprint_and_head(text)[0]


def _fingerprint_and_head(text: str) -> tuple[str, PrefixHash]:
    """A text's fingerprint, and the hashes of its first block."""
    found, head = np.zeros(0, np.uint64), None
    for at in range(0, max(1, len(text) - WINDOW + 1), BLOCK):
        block = PrefixHash(text[at : at + BLOCK + WINDOW - 1])
        head = head or block
        length = min(WINDOW, block.length)
        if length:
            hashes = block.spans(0, block.length - length + 1, length) * np.uint64(0x9E3779B97F4A7C15)
            hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            found = _smallest(np.concatenate((found, _smallest(hashes))))
    return "".join(f"{h:0{_DIGITS}x}" for h in (found >> np.uint64(64 - 4 * _DIGITS)).tolist()), head


def likeness(one: str, other: str) -> float:
    """Estimated share of windows that two fingerprints' texts have in common, of all that either has."""
    if one == other:
        return 1.0
    a, b = ({f[i : i + _DIGITS] for i in range(0, len(f), _DIGITS)} for f in (one, other))
    smallest = sorted(a | b)[:KEPT]
    return sum(h in a and h in b for h in smallest) / len(smallest)


def edited_text(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of another."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _compare(batches):
    """Fingerprints of the rows of each range and of their edited texts; a range ends with a guest row."""
    held = None
    for whole in batches:
        rows = []
        for bucket, guest, doc_id, text in zip(*(whole.column(c).to_pylist() for c in ("bucket", "guest", "doc_id", "text"))):
            if held and held[0] != bucket:
                held = None
            if guest and held is None:
                continue  # a repeated row of the guest
            text = text or ""
            print_, head = _fingerprint_and_head(text)
            if held:
                _, before, own, own_print, own_head = held
                edited = edited_text(own, text)
                edited_print, edited_head = _fingerprint_and_head(edited)
                digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                rows.append((before, len(own), digest, own_print, edited_print, likeness(own_print, edited_print), likeness(own_print, print_), common_start(own, edited, (own_head, edited_head)), common_start(own, text, (own_head, head))))
            held = None if guest else (bucket, doc_id, text, print_, head)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 9, (pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, *[pa.int64()] * 2))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "same_edited", "same_next"],
        )


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, its edited text and its neighbour, and compare them.

    The neighbour is the next document by descending doc_id, after the last one the first. The
    edited text ends with the neighbour's beginning (``edited_text``). ``docs`` needs ``doc_id``
    and ``text``; null texts count as empty, a null doc_id comes last, rows that share a doc_id
    are ordered by text. One row out per row in: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, and same_edited and same_next: how many code points
    the document has in common with its edited text and its neighbour from the beginning on.

    Documents are dealt by ranges of doc_id, and each range also gets the first document of the
    next one. So texts move once, and no task sees more than its ranges.
    """
    spark = docs.sparkSession
    key = F.coalesce("doc_id", F.lit(_LEAST_ID))
    docs = docs.select("doc_id", "text", key.alias("key"))
    ranges = 4 * shuffle_width(spark)
    shares = [i / ranges for i in range(1, ranges)]
    bounds = np.unique(np.array(docs.agg(F.percentile_approx("key", shares, 100 * ranges)).first()[0] or [], np.int64))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy()).astype(np.int32))

    dealt = docs.withColumn("bucket", range_of("key"))
    firsts = sorted(dealt.groupBy("bucket").agg(F.max("key").alias("first")).collect())
    # The first document of each range also goes to the range above it; that of the topmost to the lowest.
    goes_to = {row["first"]: firsts[(i + 1) % len(firsts)]["bucket"] for i, row in enumerate(firsts)}
    guests = F.create_map([F.lit(x).cast(t) for pair in goes_to.items() for x, t in zip(pair, ("long", "int"))]) if goes_to else F.lit(None).cast("map<bigint,int>")
    copies = F.array_compact(
        F.array(
            F.struct("bucket", F.lit(False).alias("guest")),
            F.when(guests[F.col("key")].isNotNull(), F.struct(guests[F.col("key")].alias("bucket"), F.lit(True).alias("guest"))),
        )
    )
    placed = dealt.select("doc_id", "key", "text", F.explode(copies).alias("place")).select("place.*", "doc_id", "key", "text")
    ordered = placed.repartition(shuffle_width(spark), "bucket").sortWithinPartitions("bucket", "guest", F.desc("key"), "text")
    return ordered.select("bucket", "guest", "doc_id", "text").mapInArrow(
        _compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, same_edited long, same_next long",
    )
