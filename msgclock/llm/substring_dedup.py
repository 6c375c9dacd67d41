"""Remove long word passages that an earlier document already has.

Two equal passages of ``window`` words contain equal *anchors*: spans of
``window - period + 1`` words that begin, in both documents, at a place which
is in a difference cover modulo ``period``.  So only the anchors at cover
places are hashed and shuffled.  Around anchors that several documents share,
all windows are then compared, and each that a smaller document has too is
removed, wherever and however often it stands in the larger one.

* A null text has no words; a null ``doc_id`` counts as smaller than any other.
* Passages repeated within one document, or between rows with one ``doc_id``,
  stay.  Repeated rows each give a result row.
* Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgclock.llm import textarrays as ta
from msgclock.sources.tables import read_table

WINDOW_WORDS = 50
# Every difference of two places modulo 31 occurs between two of these.
COVER_PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)

NO_ID = -(1 << 63)


def with_known_id(docs: DataFrame) -> DataFrame:
    """doc_id as ``id``, never null, and the text."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")


def signed(place: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places as 32-bit numbers, those already known to count as -1 and below."""
    return np.where(known, ~place, place).astype(np.int32)


def _anchor_starts(found: ta.Words, window: int) -> np.ndarray:
    start, row = found.windows(window - COVER_PERIOD + 1), found.row()
    # a text shorter than one window has nothing to find
    return start[np.isin((start - found.first[row[start]]) % COVER_PERIOD, COVER)
                 & (found.counts()[row[start]] >= window)]


def _to_send(code: np.ndarray, doc: np.ndarray, first: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place for each code that has to meet others, and one for each document and code known
    to be shared; and a key for every place that only its document and code have."""
    spread = ta.mix(code + ta.mix(doc.astype(np.uint64)))
    rest = np.flatnonzero(known & ~first)
    return np.append(np.flatnonzero(first), rest[np.unique(spread[rest], return_index=True)[1]]), spread


def _listed(row: np.ndarray, code: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Which codes are in the list of their row."""
    own = np.repeat(np.arange(len(lists), dtype=np.uint64), lists.value_lengths().fill_null(0).to_numpy())
    return np.isin(code + ta.mix(row.astype(np.uint64)), lists.flatten().to_numpy().view(np.uint64) + ta.mix(own))


def _anchors(window: int):
    width = window - COVER_PERIOD + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for texts in ta.slices(batch.column("text")):
                found = ta.words(texts)
                start = _anchor_starts(found, window)
                code, doc = ta.window_hash(found.code, start, width), ids[texts.first_row + found.row()[start]]
                first, shared, _ = ta.first_of_slice([code], doc)
                at, spread = _to_send(code, doc, first, shared)
                yield pa.RecordBatch.from_pydict({
                    "anchor": np.where(first, code, spread)[at].view(np.int64), "id": doc[at],
                    "shared": pa.array(code[at].view(np.int64), mask=~shared[at])})
    return run


def _windows(window: int):
    width = window - COVER_PERIOD + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, anchors = batch.column("id").to_numpy(), batch.column("anchors")
            for texts in ta.slices(batch.column("text")):
                found = ta.words(texts)
                row, at = found.row(), _anchor_starts(found, window)
                at = at[_listed(row[at], ta.window_hash(found.code, at, width),
                                anchors.slice(texts.first_row, len(texts.offsets) - 1))]
                # the windows that contain an anchor begin less than a period before it
                near = np.zeros(len(found.code) + 1, bool)
                begin = np.maximum(at - COVER_PERIOD + 1, found.first[row[at]])
                near[:-1] = ta.covered(len(found.code), begin, at - begin + 1)
                start = found.windows(window)
                start = start[near[start]]
                code, check = (ta.window_hash(found.code, start, window, k) for k in (0, 1))
                check = (check >> np.uint64(33)).astype(np.int32)
                doc = ids[texts.first_row + row[start]]
                first, _, later = ta.first_of_slice([code, check], doc)
                at, spread = _to_send(code, doc, first, later)
                # rows already known to go meet no others, however many share their window
                spread = (spread >> np.uint64(33)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "code": code[at].view(np.int64), "check": np.where(first, check, spread)[at], "id": doc[at],
                    "later": later[at]})
    return run


def _removed(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("codes")
            for texts in ta.slices(batch.column("text")):
                found = ta.words(texts)
                n = len(texts.offsets) - 1
                mine, row = codes.slice(texts.first_row, n), found.row()
                at = found.windows(window)
                at = at[mine.is_valid().to_numpy(zero_copy_only=False)[row[at]]]
                at = at[_listed(row[at], ta.window_hash(found.code, at, window), mine)]
                gone = ta.covered(len(found.code), at, window)
                kept = ta.kept_words(texts, found, ~gone)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(texts.first_row, n),
                    "n_words": found.counts(),
                    "n_removed": np.bincount(row, gone, n).astype(np.int64),
                    "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})
    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text, the words that
    are in no window of an earlier document, joined by one space."""
    if window <= COVER_PERIOD:
        raise ValueError(f"a window needs more than {COVER_PERIOD} words")
    docs = with_known_id(docs)
    anchors = docs.mapInArrow(_anchors(window), "anchor long, id long, shared long")
    group = Window.partitionBy("anchor")
    shared = (anchors.withColumns({"low": F.min("id").over(group), "high": F.max("id").over(group)})
              .where("shared is not null or low < high")
              .groupBy("id").agg(F.collect_list(F.coalesce("shared", "anchor")).alias("anchors")))
    windows = (docs.join(shared, "id").select("id", "text", "anchors")
               .mapInArrow(_windows(window), "code long, check int, id long, later boolean"))
    repeated = (windows.withColumn("low", F.min("id").over(Window.partitionBy("code", "check")))
                .where("later or low < id")
                .groupBy("id").agg(F.collect_list("code").alias("codes")))
    return (docs.join(repeated, "id", "left").select("id", "text", "codes")
            .mapInArrow(_removed(window), "id long, n_words long, n_removed long, kept_text string")
            .select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept_text"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the corpus: how many words are repeated passages, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
