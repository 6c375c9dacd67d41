"""Find benchmark passages in documents by winnowed fingerprints.

A fingerprint is the smallest hash of ``GRAM`` words in a run of such grams.
Every passage of ``window`` words holds one, and equal passages hold the same,
so a document is looked at only around the fingerprints that the benchmark has
too.  There the windows are compared whole.

* Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
* A benchmark item of fewer than ``window`` words is one window; an item or a
  document without words, or with null text, matches nothing.
* Rows alike in doc_id and text are one document and give one result row.  An
  item_id that repeats has the windows of all its rows; a null one is ignored.
* Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgclock.llm import textarrays as ta
from msgclock.operators.broadcast import checked_broadcast
from msgclock.session import cut_lineage
from msgclock.sources.tables import read_table

WINDOW_WORDS = 10
GRAM = 4
# Up to so many benchmark fingerprints (8 bytes each) go to every task and
# spare the join most document windows; with more, all windows are joined.
MAX_SENT_FINGERPRINTS = 4_000_000


def _words(texts: ta.Texts) -> ta.Words:
    return ta.words(texts, ta.LETTER_OR_DIGIT, lower=True)


def winnow(found: ta.Words, window: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are smallest in some window of words."""
    start = found.windows(gram)
    code = np.full(len(found.code), np.iinfo(np.uint64).max)
    code[start] = ta.window_hash(found.code, start, gram)
    run = window - gram + 1
    if len(code) < run:
        return start[:0], code[:0]
    low = np.lib.stride_tricks.sliding_window_view(code, run).min(axis=1)
    padded = np.concatenate([np.zeros(run - 1, np.uint64), low, np.zeros(run - 1, np.uint64)])
    chosen = np.lib.stride_tricks.sliding_window_view(padded, run).max(axis=1) == code
    at = start[chosen[start]]
    return at, code[at]


def _benchmark_windows(window: int):
    """Rows of an item's windows (kind 1) and fingerprints (kind 0)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.slices(batch.column("text")):
                found = _words(texts)
                row, counts = found.row(), found.counts()
                short = found.first[:-1][(counts > 0) & (counts < window)]
                start = np.concatenate([found.windows(window), short])
                width = np.minimum(counts[row[start]], window)
                _, prints = winnow(found, window)
                items = batch.column("item_id").take(pa.array(texts.first_row + row[start]))
                yield pa.RecordBatch.from_pydict({
                    "item_id": pa.concat_arrays([items.cast(pa.string()), pa.nulls(len(prints), pa.string())]),
                    "width": np.append(width, np.zeros(len(prints), np.int64)).astype(np.int32),
                    "code": np.append(ta.window_hash(found.code, start, width), prints).view(np.int64),
                    "check": np.append(ta.window_hash(found.code, start, width, 1), prints).view(np.int64)})
    return run


def _document_windows(window: int, short: list[int], known: np.ndarray | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.slices(batch.column("text")):
                found = _words(texts)
                n, row = len(texts.offsets) - 1, found.row()
                start = found.windows(window)
                if known is not None:
                    at, prints = winnow(found, window)
                    at = at[np.isin(prints, known)]
                    first = np.maximum(at - (window - GRAM), found.first[row[at]])
                    start = start[ta.covered(len(row), first, at - first + 1)[start]]
                start, width = [start], [np.full(len(start), window)]
                for size in short:
                    more = found.windows(size)
                    if known is not None:
                        more = more[np.isin(ta.window_hash(found.code, more, size), known)]
                    start.append(more)
                    width.append(np.full(len(more), size))
                start, width = np.concatenate(start), np.concatenate(width)
                # one row for the document itself, of width 0, and one for each window
                doc = np.concatenate([np.arange(n), row[start]])
                alone = ta.mix(np.arange(n, dtype=np.uint64) + np.uint64(texts.first_row))
                key = batch.select(["doc_id", "text_key"]).take(pa.array(texts.first_row + doc))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": key.column("doc_id"), "text_key": key.column("text_key"),
                    "n_words": found.counts()[doc],
                    "place": np.append(np.zeros(n, np.int64), start - found.first[row[start]]).astype(np.int32),
                    "width": np.append(np.zeros(n, np.int64), width).astype(np.int32),
                    "code": np.append(alone, ta.window_hash(found.code, start, width)).view(np.int64),
                    "check": np.append(alone, ta.window_hash(found.code, start, width, 1)).view(np.int64)})
    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, text_key (hash of the text), n_words, n_hit (words
    inside an occurrence of a benchmark window) and items (sorted ids of the items found)."""
    if window < GRAM:
        raise ValueError(f"a window needs at least {GRAM} words")
    wanted = cut_lineage(
        benchmark.where("item_id is not null").select("item_id", "text")
        .mapInArrow(_benchmark_windows(window), "item_id string, width int, code long, check long").distinct())
    short = [r.width for r in wanted.where(F.col("width").between(1, window - 1)).select("width").distinct().collect()]
    prints = wanted.where(F.col("width") < window).select("code").distinct()
    known = None
    if prints.count() <= MAX_SENT_FINGERPRINTS:
        known = np.sort(prints.toPandas()["code"].to_numpy(np.int64).view(np.uint64))
    windows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
               .mapInArrow(_document_windows(window, short, known),
                           "doc_id long, text_key long, n_words long, place int, width int, code long, check long"))
    span = F.when(F.col("item_id").isNotNull(), F.struct("place", (F.col("place") + F.col("width")).alias("end")))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))
    return (windows.join(wanted.where("width > 0"), ["width", "code", "check"], "left")
            .groupBy("doc_id", "text_key")
            .agg(F.max("n_words").alias("n_words"), F.sort_array(F.collect_set(span)).alias("spans"),
                 F.sort_array(F.collect_set("item_id")).alias("items"))
            .select("doc_id", "text_key", "n_words", F.aggregate(
                "spans", none,
                lambda done, s: F.struct(
                    (done.n + F.greatest(F.lit(0), s.end - F.greatest(s.place, done.reach))).alias("n"),
                    F.greatest(done.reach, s.end).alias("reach")),
                lambda done: done.n).alias("n_hit"), "items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents, all columns kept, that hold no window of a benchmark item."""
    found = checked_broadcast(benchmark_hits(docs, benchmark, window).where("n_hit > 0")
                              .select("doc_id", "text_key"))
    return docs.join(found, found["doc_id"].eqNullSafe(docs["doc_id"].cast("long"))
                     & (found["text_key"] == F.xxhash64(docs["text"])), "left_anti")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the corpus: words inside benchmark passages, and which items they are from."""
    hits = benchmark_hits(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))
