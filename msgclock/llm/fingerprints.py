"""Fingerprints of whole documents from prefix hashes.

``PrefixHashes`` keeps, for one text, the polynomial hashes of all its prefixes
modulo two primes.  Any two spans are compared in constant time, and the longest
common extension of two places is found by binary search.

A fingerprint is the hash of the whole text followed by a sketch of its spans:
every span of ``SPAN_BYTES`` bytes falls into one of ``PLACES`` places by its
hash, and each place keeps the smallest.  ``likeness`` estimates from two
fingerprints the share of spans that the texts have in common: 1 for equal
texts, about one half where half of a text was replaced, 0 for strangers.

* A null text is empty.  Two empty texts have likeness 1, an empty one and
  another 0.
* Documents follow each other by doc_id (null first), then text.  Repeated rows
  each give a result row.
* Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgclock.llm import textarrays as ta
from msgclock.llm.substring_dedup import NO_ID, with_known_id
from msgclock.sources.tables import read_table

SPAN_BYTES = 24
PLACES = 64
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
_EMPTY = np.uint32(0xFFFFFFFF)
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _modular_powers(n: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse modulo a prime, at least n of each."""
    if which not in _tables or len(_tables[which][0]) < n:
        size, prime = max(n, ta.SLICE_BYTES + 64), np.uint64(PRIMES[which])
        pair = []
        for base in (BASES[which], pow(BASES[which], -1, PRIMES[which])):
            table = np.ones(1, np.uint64)
            while len(table) < size:  # twice as many each time
                table = np.append(table, table * np.uint64(pow(base, len(table), PRIMES[which])) % prime)
            pair.append(table)
        _tables[which] = (pair[0], pair[1])
    return _tables[which]


class PrefixHashes:
    """Hashes of all prefixes of some bytes; ends and starts may be numbers or arrays."""

    def __init__(self, data: bytes | np.ndarray):
        self.data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        self.sums = []
        for which, prime in enumerate(PRIMES):
            up, _ = _modular_powers(len(self.data) + 1, which)
            sums = np.zeros(len(self.data) + 1, np.uint64)
            # each term is below 2**31, so the sum of 2**33 of them still fits
            np.cumsum((self.data + np.uint64(1)) * up[:len(self.data)] % np.uint64(prime), out=sums[1:])
            self.sums.append(sums)

    def span(self, start, end) -> np.ndarray:
        """Hash of each span, the same for equal spans wherever they are."""
        parts = []
        for which, prime in enumerate(PRIMES):
            _, down = _modular_powers(len(self.sums[which]), which)
            part = (self.sums[which][end] - self.sums[which][start]) % np.uint64(prime)
            parts.append(part * down[start] % np.uint64(prime))
        return (parts[0] << np.uint64(32)) | parts[1]

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest equal spans that begin at the two places."""
        low, high = 0, min(len(self.data) - start, len(other.data) - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def sketch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Whole-text hashes, and a row of ``PLACES`` span hashes for each text."""
    whole = np.zeros(len(texts), np.uint64)
    rows = np.full(len(texts) * PLACES, _EMPTY)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.append(0, np.cumsum(sizes))
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + ta.SLICE_BYTES, "right")) - 1)
        hashes = PrefixHashes(b"".join(texts[row:stop]))
        bounds = ends[row:stop + 1] - ends[row]
        whole[row:stop] = ta.mix(hashes.span(bounds[:-1], bounds[1:]) + sizes[row:stop].astype(np.uint64))
        spans = np.where(sizes[row:stop] > 0, np.maximum(sizes[row:stop] - SPAN_BYTES, 0) + 1, 0)
        of = np.repeat(np.arange(stop - row), spans)
        start = np.arange(len(of)) - np.repeat(np.cumsum(spans) - spans, spans) + bounds[of]
        code = ta.mix(hashes.span(start, np.minimum(start + SPAN_BYTES, bounds[of + 1])))
        np.minimum.at(rows, (row + of) * PLACES + (code % np.uint64(PLACES)).astype(np.int64),
                      (code >> np.uint64(33)).astype(np.uint32))
        row = stop
    return whole, rows.reshape(-1, PLACES)


def as_text(whole: np.ndarray, rows: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal strings, 16 digits of the whole and 8 for each place."""
    data = np.concatenate([whole.astype(">u8").view(np.uint8).reshape(-1, 8),
                           rows.astype(">u4").view(np.uint8).reshape(len(rows), -1)], axis=1)
    return [line.tobytes().hex() for line in data]


def likeness(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Share of spans that the texts have in common, from their sketches, row by row."""
    filled = ((one[1] != _EMPTY) | (two[1] != _EMPTY)).sum(axis=1)
    same = ((one[1] == two[1]) & (one[1] != _EMPTY)).sum(axis=1)
    of_union = same / np.maximum(filled, 1)
    return np.where(one[0] == two[0], 1.0, 2 * of_union / (1 + of_union))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order, each followed by the next document of its part; the last row of a
    part only ends it."""
    kept: list[tuple] = []
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            piece = batch.slice(begin, 1000)
            kept += zip(*(piece.column(c).to_pylist() for c in ("part", "doc_id", "text", "closes")), strict=True)
            pairs = [(a, b) for a, b in zip(kept, kept[1:]) if a[0] == b[0] and not a[3]]
            kept = kept[-1:]
            if pairs:
                yield _rows(pairs)


def _rows(pairs: list[tuple]) -> pa.RecordBatch:
    texts = [a[2] for a, _ in pairs]
    changed = [edited(a[2], b[2]).encode() for a, b in pairs]
    own, other, following = (sketch(x) for x in (
        [t.encode() for t in texts], changed, [b[2].encode() for _, b in pairs]))
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([a[1] for a, _ in pairs], pa.int64()),
        "n_chars": pa.array([len(t) for t in texts], pa.int64()),
        "edited_sha256": [hashlib.sha256(t).hexdigest() for t in changed],
        "fingerprint": as_text(*own), "edited_fingerprint": as_text(*other),
        "near_edited": likeness(own, other), "near_next": likeness(own, following)})


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document: its fingerprint, that of its edited text, and how like both
    the edited text and the following document are.

    Documents are dealt into ranges of doc_id.  The first document of each range
    goes to the range before it too, and the very first to the last, so that every
    document meets the next one and no range waits for another."""
    spark = docs.sparkSession
    docs = with_known_id(docs).select("id", F.col("id").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("id", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0]
    cuts = sorted(set(cuts or []))
    part = F.size(F.filter(F.lit(cuts), lambda cut: cut <= F.col("id"))) if cuts else F.lit(0)
    ranged = docs.withColumn("part", part)
    # one row for each range; the smallest text decides among rows with one id
    first = sorted(tuple(r) for r in ranged.groupBy("part").agg(F.min("id").alias("id")).collect())
    before = {low: first[k - 1][0] for k, (_, low) in enumerate(first)} or {0: 0}
    opening = (ranged.where(F.col("id").isin(list(before)))
               .groupBy("id").agg(F.min("text").alias("text"))
               .withColumn("part", F.element_at(F.create_map(*[
                   F.lit(x) for pair in before.items() for x in pair]), F.col("id"))))
    rows = ranged.select("part", "doc_id", "text", F.lit(False).alias("closes")).union(
        opening.select("part", "id", "text", F.lit(True)))
    return (rows.repartition(parts, "part").sortWithinPartitions("part", "closes", "doc_id", "text")
            .mapInArrow(_compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                   "edited_fingerprint string, near_edited double, near_next double")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def fingerprints_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of the corpus, each held against an edited text and the next document."""
    return document_fingerprints(read_table(spark, sf_dir, "documents"))
