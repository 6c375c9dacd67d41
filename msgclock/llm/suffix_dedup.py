"""Remove byte passages that occur more than once, by sorting suffixes.

A window of ``WINDOW_BYTES`` bytes that occurs twice begins two suffixes that are
neighbours in suffix order.  To sort them in many tasks, each window is filed
under its anchor: the leftmost of the smallest hashes of ``GRAM_BYTES`` bytes in
it.  Equal windows have equal anchors.  Anchors that occur once are done with.
Around the others the text is sent to the task of that anchor, its suffixes are
put in order, and a window equal to a neighbour is a copy.

In a run of equal neighbours every position but the smallest has an earlier
match, its longest previous factor being at least a window long.  So either all
occurrences go, or all but the first in order of doc_id and place.

* Texts are UTF-8 bytes, so a passage may end within a character.  Matches may
  overlap, but never cross documents.  A null text is empty.
* Repeated rows are copies of each other.  With ``keep_first``, rows alike in
  doc_id and text keep the same bytes.  A null doc_id counts as the smallest.
* Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgclock.llm import textarrays as ta
from msgclock.llm.substring_dedup import NO_ID, signed, with_known_id
from msgclock.sources.tables import read_table

WINDOW_BYTES = 200
GRAM_BYTES = 40
# Sorting copies each window whole, so it takes a part of a batch at a time.
SORTED_BYTES = 1 << 18


def _lowest(codes: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of each ``width`` codes in a row, the leftmost if equal."""
    value, place, have = codes, np.arange(len(codes), dtype=np.int32), 1
    while have < width:
        step = min(have, width - have)
        left, right = value[:-step], value[step:]
        later = right < left
        value, place = np.where(later, right, left), np.where(later, place[step:], place[:-step])
        have += step
    return place


def anchored_windows(texts: ta.Texts, window: int):
    """Stretches of window starts with one anchor: first start, last start, anchor's place,
    anchor's hash and text."""
    none = np.zeros(0, np.int64)
    if len(texts.data) < window:
        return none, none, none, none.astype(np.uint64), none
    sums = ta.running_sum(ta._BYTE_CODES[texts.data])
    grams = np.arange(len(texts.data) - GRAM_BYTES + 1)
    codes = ta.mix(ta.span_hash(sums, grams, grams + GRAM_BYTES))
    start = window_starts(texts.offsets, window)
    place = _lowest(codes, window - GRAM_BYTES + 1)[start]
    first = np.ones(len(start), bool)
    first[1:] = (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)
    begin = np.flatnonzero(first)
    last = np.append(begin[1:], len(start))[:len(begin)] - 1
    row = np.searchsorted(texts.offsets, start[begin], "right") - 1
    return start[begin], start[last], place[begin], codes[place[begin]], row


def window_starts(offsets: np.ndarray, window: int) -> np.ndarray:
    """Places from which a whole window lies within one text."""
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    return np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)


def _rank(*keys: np.ndarray) -> np.ndarray:
    out = np.empty(len(keys[0]), np.int64)
    out[np.lexsort(keys[::-1])] = np.arange(len(out))
    return out


def _anchors(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(c).to_numpy() for c in ("id", "text_key"))
            for texts in ta.slices(batch.column("text")):
                _, _, place, code, row = anchored_windows(texts, window)
                first, shared, _ = ta.first_of_slice([code], np.arange(len(code)))
                yield pa.RecordBatch.from_pydict({
                    "id": ids[texts.first_row + row], "text_key": keys[texts.first_row + row],
                    # only the first row of an anchor has to meet those from elsewhere
                    "anchor": np.where(first, code, ta.mix(code + np.arange(len(code), dtype=np.uint64))).view(np.int64),
                    "place": signed(place - texts.offsets[row], shared)})
    return run


def _fragments(window: int, keep_first: bool):
    """The text around shared anchors; of equal stretches in a slice, one with its text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(c).to_numpy() for c in ("id", "text_key"))
            places = batch.column("places")
            for texts in ta.slices(batch.column("text")):
                n = len(texts.offsets) - 1
                mine = places.slice(texts.first_row, n)
                shared = np.zeros(len(texts.data) + 1, bool)
                shared[np.repeat(texts.offsets[:-1], mine.value_lengths().to_numpy()) + mine.flatten().to_numpy()] = True
                first, last, place, code, row = (x for x in anchored_windows(texts, window))
                first, last, code, row = (x[shared[place]] for x in (first, last, code, row))
                end = last + window
                whole = ta.mix(ta.span_hash(ta.running_sum(ta._BYTE_CODES[texts.data], 1), first, end, 1)
                               + (end - first).astype(np.uint64))
                doc = texts.first_row + row
                with_text, every, later = ta.first_of_slice([code, whole], _rank(ids[doc], first))
                size = np.where(with_text, end - first, 0)
                ends = np.append(0, np.cumsum(size)).astype(np.int32)
                at = np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)
                spread = ta.mix(code + np.arange(len(code), dtype=np.uint64))
                yield pa.RecordBatch.from_pydict({
                    "id": ids[doc], "text_key": keys[doc],
                    "first": (first - texts.offsets[row]).astype(np.int32),
                    "last": (last - texts.offsets[row]).astype(np.int32),
                    "anchor": np.where(with_text, code, spread).view(np.int64),
                    "known": later if keep_first else every,
                    "piece": pa.Array.from_buffers(pa.binary(), len(code), [
                        None, pa.py_buffer(ends), pa.py_buffer(texts.data[at])])})
    return run


def copied_windows(texts: ta.Texts, order: np.ndarray, window: int, keep_first: bool):
    """Window starts that have a copy, and the texts that hold the first of any equal windows.

    ``order`` ranks the texts' windows: that of a text's first one."""
    start = window_starts(texts.offsets, window)
    row = np.searchsorted(texts.offsets, start, "right") - 1
    suffixes = np.lib.stride_tricks.sliding_window_view(texts.data, window)[start].view(f"S{window}").ravel()
    by_text = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[by_text]
    new = np.ones(len(start), bool)
    new[1:] = suffixes[1:] != suffixes[:-1]
    run = np.cumsum(new) - 1
    begin = np.flatnonzero(new)
    where = order[row] + start - texts.offsets[row]
    earliest = np.minimum.reduceat(where[by_text], begin)[run] == where[by_text]
    several = np.diff(np.append(begin, len(start)))[run] > 1
    copied = several & ~earliest if keep_first else several
    return np.sort(start[by_text[copied]]), np.unique(row[by_text[earliest]])


def _copies(window: int, keep_first: bool):
    """Stretches (id, text_key, first, last) of copied window starts; rows come by anchor."""
    columns = ["id", "text_key", "first", "last"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            known = batch.filter(batch.column("known"))
            yield known.select(columns)
            batch = batch.filter(pc.greater(pc.binary_length(batch.column("piece")), 0))
            for part in list(ta.slices(batch.column("piece"), SORTED_BYTES)):
                rows = batch.slice(part.first_row, len(part.offsets) - 1)
                if carried is not None:
                    rows = pa.concat_batches([carried, rows])
                texts = next(ta.slices(rows.column("piece"), 1 << 40))
                ids, first = (rows.column(c).to_numpy() for c in ("id", "first"))
                # documents in order, with room for every place within one
                place_of_id = np.unique(ids, return_inverse=True)[1] << 32
                start, needed = copied_windows(texts, place_of_id + first, window, keep_first)
                row = np.searchsorted(texts.offsets, start, "right") - 1
                new = np.ones(len(start), bool)
                new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
                begin = np.flatnonzero(new)
                end = np.append(begin[1:], len(start))[:len(begin)] - 1
                offset = first[row] - texts.offsets[row]
                yield pa.RecordBatch.from_pydict({
                    "id": ids[row[begin]], "text_key": rows.column("text_key").to_numpy()[row[begin]],
                    "first": (start + offset)[begin].astype(np.int32), "last": (start + offset)[end].astype(np.int32)})
                # the last anchor may go on; a text that adds no window to it isn't needed again
                anchor = rows.column("anchor").to_numpy()
                needed = needed[anchor[needed] == anchor[-1]]
                carried = rows.take(pa.array(needed))
    return run


def _kept(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch.column("copies")
            for texts in ta.slices(batch.column("text")):
                n = len(texts.offsets) - 1
                mine = copies.slice(texts.first_row, n)
                row = np.repeat(np.arange(n), mine.value_lengths().fill_null(0).to_numpy())
                first, last = (mine.flatten().field(c).to_numpy() for c in ("first", "last"))
                gone = ta.covered(len(texts.data), texts.offsets[row] + first, last - first + window)
                before = np.append(0, np.cumsum(gone))
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                bounds = texts.offsets[:-1][np.diff(texts.offsets) > 0]
                opens[bounds] = gone[bounds]  # a run never goes on into the next text
                runs = np.append(0, np.cumsum(opens))
                removed = before[texts.offsets[1:]] - before[texts.offsets[:-1]]
                ends = (texts.offsets - before[texts.offsets]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(texts.first_row, n), "n_bytes": np.diff(texts.offsets),
                    "n_removed": removed, "n_spans": runs[texts.offsets[1:]] - runs[texts.offsets[:-1]],
                    "kept": pa.Array.from_buffers(pa.binary(), n, [
                        None, pa.py_buffer(ends), pa.py_buffer(texts.data[~gone])])})
    return run


def remove_copied_passages(docs: DataFrame, window: int = WINDOW_BYTES, keep_first: bool = True) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept, the bytes in no window that occurs elsewhere (earlier, with ``keep_first``)."""
    if window < GRAM_BYTES:
        raise ValueError(f"a window needs at least {GRAM_BYTES} bytes")
    docs = with_known_id(docs).withColumn("text_key", F.xxhash64("text"))
    key = ["id", "text_key"]
    anchors = docs.mapInArrow(_anchors(window), "id long, text_key long, anchor long, place int")
    place = F.when(F.col("place") < 0, F.bitwise_not("place")).otherwise(F.col("place"))
    shared = (anchors.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("place < 0 or n > 1")
              .groupBy(*key).agg(F.collect_set(place).alias("places")))
    copies = (docs.join(shared, key).select("id", "text", "text_key", "places")
              .mapInArrow(_fragments(window, keep_first), "id long, text_key long, first int, last int, "
                                                          "anchor long, known boolean, piece binary")
              .repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_copies(window, keep_first), "id long, text_key long, first int, last int")
              .groupBy(*key).agg(F.collect_set(F.struct("first", "last")).alias("copies")))
    return (docs.join(copies, key, "left").select("id", "text", "copies")
            .mapInArrow(_kept(window), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept"))


def copied_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the corpus: bytes in passages that occur elsewhere, and a digest of the rest."""
    return remove_copied_passages(read_table(spark, sf_dir, "documents"), keep_first=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
