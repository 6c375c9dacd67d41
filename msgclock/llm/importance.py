"""Draw documents that resemble a target text collection.

Words and pairs of neighbouring words are hashed into buckets by CRC-32.  A
bucket weighs more the more frequent it is in the target than in the documents;
a document's weight is the mean over its features.  Adding Gumbel noise to the
weights and taking the highest draws documents in proportion to exp(weight),
without replacement.

Each text is written out once with single spaces between its words, and its
running CRCs are kept.  CRC-32 is linear: the CRC of any run of words follows
from the running values at its two ends, the first one shifted by the length.

* Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
* A null text has no words; without features a document weighs 0.
* Equal scores go by the smaller doc_id, a missing one first; repeated rows are
  documents of their own.
* Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgclock.llm import textarrays as ta
from msgclock.operators.scan import ordered_scan
from msgclock.session import cut_lineage
from msgclock.sources.tables import read_table

BUCKETS = 10_000
NGRAM = 2
DRAWN_PERCENT = 25
LEAST_WORDS = 20
SEED = 7

_ALL = np.uint32(0xFFFFFFFF)
# Bytes that are run through the CRC register one after the other, many rows at once.
_ROW_BYTES = 1024
# What each byte leaves in an empty register.
_BYTE = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) for b in range(256)], np.uint32) ^ _ALL
_shifts: list[np.ndarray] = []


def running_crcs(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of the first ``n`` bytes for each n of ``ends``."""
    height = len(data) // _ROW_BYTES + 1
    rows = np.zeros((height, _ROW_BYTES), np.uint8)
    rows.ravel()[:len(data)] = data
    register = np.zeros(height, np.uint32)
    for i in range(1, height):
        register[i] = zlib.crc32(rows[i - 1], int(register[i - 1]))
    register ^= _ALL
    before = np.empty((_ROW_BYTES, height), np.uint32)  # the register before each byte
    for place, byte in enumerate(np.ascontiguousarray(rows.T)):
        before[place] = register
        register = _BYTE[(register ^ byte) & np.uint32(0xFF)] ^ (register >> np.uint32(8))
    return before[ends % _ROW_BYTES, ends // _ROW_BYTES] ^ _ALL


def _through(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of registers, given by what it makes of each of their four bytes."""
    low = np.uint32(0xFF)
    return (tables[0][crc & low] ^ tables[1][crc >> np.uint32(8) & low]
            ^ tables[2][crc >> np.uint32(16) & low] ^ tables[3][crc >> np.uint32(24)])


def shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRCs as they count once ``length`` more bytes have followed."""
    crc, bit = crc.copy(), 0
    while (rest := length >> bit).any():
        if bit == len(_shifts):  # the map for 2**bit bytes
            one = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
            _shifts.append(_through(_shifts[-1], _through(_shifts[-1], one)) if _shifts
                           else _BYTE[one & np.uint32(0xFF)] ^ (one >> np.uint32(8)))
        chosen = np.flatnonzero(rest & 1)
        crc[chosen] = _through(_shifts[bit], crc[chosen])
        bit += 1
    return crc


def spaced_words(texts: ta.Texts, found: ta.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words, lower-cased, each followed by one space; where each begins and ends."""
    size = found.end - found.start
    start = np.cumsum(size + 1) - size - 1
    out = np.full(int(size.sum()) + len(size), 0x20, np.uint8)
    place = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)  # within the word
    out[np.repeat(start, size) + place] = ta.LOWER[texts.data[np.repeat(found.start, size) + place]]
    return out, start, start + size


def feature_buckets(texts: ta.Texts, ngram: int = NGRAM, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every run of 1 to ``ngram`` words, and each text's number of words."""
    found = ta.words(texts, ta.LETTER_OR_DIGIT)
    data, start, end = spaced_words(texts, found)
    first = [found.windows(n) for n in range(1, ngram + 1)]
    last = np.concatenate([at + n for n, at in enumerate(first)])
    first = np.concatenate(first)
    at_start, at_end = running_crcs(data, start), running_crcs(data, end)
    crc = at_end[last] ^ shifted(at_start[first], end[last] - start[first])
    return found.row()[first], (crc % np.uint32(buckets)).astype(np.int64), found.counts()


def _bucket_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for texts in ta.slices(batch.column("text")):
            total += np.bincount(feature_buckets(texts)[1], minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})


def feature_counts(texts: DataFrame) -> np.ndarray:
    """Features of all rows by bucket: ``BUCKETS`` numbers, whatever the size of the table."""
    rows = (texts.select("text").mapInArrow(_bucket_counts, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By bucket, 1000 times the logarithm of how much likelier it is in the target, as integers."""
    of_target = (target + 1.0) * (documents.sum() + float(len(documents)))
    of_documents = (documents + 1.0) * (target.sum() + float(len(target)))
    return np.floor(1000 * np.log(of_target / of_documents)).astype(np.int64)


def _weights(gains: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.slices(batch.column("text")):
                row, bucket, n_words = feature_buckets(texts)
                n = np.bincount(row, minlength=len(n_words))
                total = np.zeros(len(n_words), np.int64)
                np.add.at(total, row, gains[bucket])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(texts.first_row, len(n)),
                    "n_words": n_words, "n_features": n, "weight": total // np.maximum(n, 1)})
    return run


def gumbel_noise(seed: int) -> F.Column:
    """1000 times a standard Gumbel number that depends on the document's id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.ln(-F.ln((number + 0.5) / F.lit(4294967296.0))))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT,
                     least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Each document's doc_id, n_features, weight and score, and its rank if it is drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn."""
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = cut_lineage(
        docs.select("doc_id", "text")
        .mapInArrow(_weights(gains), f"doc_id {kind}, n_words long, n_features long, weight long")
        .select("doc_id", (F.col("n_words") < least_words).alias("short"), "n_features", "weight",
                (F.col("weight") + gumbel_noise(seed)).alias("score")))
    drawn = weighed.where("not short").count() * percent // 100
    ranked = ordered_scan(weighed.withColumn("behind", -F.col("score")), [], ["short", "behind", "doc_id"],
                          "short", 1, row_number="place")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards the language of the benchmark; all are returned."""
    return draw_like_target(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
