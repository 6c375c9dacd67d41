"""Group near-copies of documents: fast similarity sketches, bands, exact check.

A sketch has ``COORDINATES`` places.  In each round every shingle of a document
falls into one place with a value that grows with the round, and the place keeps
the smallest; after as many rounds as places, each round fills one place for
certain, so that short documents get whole sketches too.  Documents that agree
in a band of the sketch are candidates.  Groups of candidates are then compared
on their full shingle sets, and linked from a similarity of 0.8.

With 64 bands of 8 places a pair at exactly 0.8 is missed once in about 100,000
times, more similar ones practically never.

* A shingle is ``SHINGLE_WORDS`` words, A-Z lower-cased; fewer words are one
  shingle; a text without words, or null, has none and is linked with nothing.
* Equal shingle sets are one set from the start, however many rows have them.
* A null ``doc_id`` counts as the smallest.  Rows that repeat a doc_id each give
  a result row and are kept or dropped by that id.
* Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgclock.llm import textarrays as ta
from msgclock.llm.components import connected_components
from msgclock.llm.substring_dedup import NO_ID, with_known_id
from msgclock.operators.broadcast import checked_broadcast
from msgclock.session import cut_lineage
from msgclock.sources.tables import read_table

SHINGLE_WORDS = 4
MIN_PERCENT = 80
COORDINATES = 512
BAND = 8
# Candidates compared in one task at most, in shingles (8 bytes each); a larger
# group is cut into blocks, and every two blocks are compared.
BLOCK_SHINGLES = 4_000_000

_EMPTY = np.iinfo(np.uint64).max


def shingle_sets(texts: ta.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's begin."""
    found = ta.words(texts, lower=True)
    counts = found.counts()
    short = found.first[:-1][(counts > 0) & (counts < width)]
    start = np.sort(np.concatenate([found.windows(width), short]))
    row = found.row()[start]
    code = ta.window_hash(found.code, start, np.minimum(width, counts[row]))
    order = np.lexsort([code, row])
    row, code = row[order], code[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return code[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def sketches(codes: np.ndarray, first: np.ndarray, places: int = COORDINATES) -> np.ndarray:
    """One row of ``places`` values for each set; a set without shingles stays unfilled."""
    n = len(first) - 1
    sketch = np.full(n * places, _EMPTY)
    row = np.repeat(np.arange(n), np.diff(first))
    salts = ta.mix(np.arange(2 * places, dtype=np.uint64))
    for turn in range(2 * places):
        value = ta.mix(codes + salts[turn])
        place = (value % np.uint64(places)).astype(np.int64) if turn < places else turn - places
        np.minimum.at(sketch, row * places + place, (value >> np.uint64(32)) + np.uint64(turn << 32))
        # a value of a later round never replaces one that is there
        open_rows = (sketch.reshape(n, places) == _EMPTY).any(axis=1)
        go_on = open_rows[row]
        if not go_on.any():
            break
        if not go_on.all():
            row, codes = row[go_on], codes[go_on]
    return sketch.reshape(n, places)


def _sketched(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.slices(batch.column("text")):
                n = len(texts.offsets) - 1
                ids = batch.column("id").slice(texts.first_row, n).to_numpy()
                codes, first = shingle_sets(texts, width)
                size = np.diff(first)
                keys = []
                for salt in (1, 2):
                    sums = np.zeros(len(codes) + 1, np.uint64)
                    np.cumsum(ta.mix(codes ^ np.uint64(salt)), out=sums[1:])
                    keys.append(np.where(size > 0, sums[first[1:]] - sums[first[:-1]], ids.view(np.uint64)))
                bands = sketches(codes, first).reshape(-1, BAND)
                bands = ta.window_hash(bands.ravel(), np.arange(len(bands)) * BAND, BAND) \
                    + np.tile(np.arange(COORDINATES // BAND, dtype=np.uint64), n)
                filled = np.repeat(size > 0, COORDINATES // BAND)
                ends = np.append(0, np.cumsum((size > 0) * (COORDINATES // BAND))).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "id": ids, "n_shingles": size, "set1": keys[0].view(np.int64), "set2": keys[1].view(np.int64),
                    "bands": pa.ListArray.from_arrays(ends, bands[filled].view(np.int64))})
    return run


def linked_groups(sets: list[np.ndarray], percent: int = MIN_PERCENT) -> np.ndarray:
    """The group of each set, where sets with ``percent`` of their union in common are linked.

    Sets are visited along the links, and compared with those not yet reached."""
    size = np.array([len(s) for s in sets])
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.append(0, np.cumsum(size))
    group = np.full(len(sets), -1)
    mark = np.zeros(len(distinct), bool)
    left = np.arange(len(sets))
    rest, begin = flat, bounds[:-1]
    while len(left):
        queue = [left[0]]
        group[left[0]] = left[0]
        first = True
        while queue and len(left):
            one = queue.pop()
            mine = flat[bounds[one]:bounds[one + 1]]
            mark[mine] = True
            common = np.add.reduceat(mark[rest], begin, dtype=np.int64)
            mark[mine] = False
            linked = 100 * common >= percent * (size[left] + size[one] - common)
            if first:
                linked[0], first = True, False
            if linked.any():
                queue += [x for x in left[linked] if x != one]
                group[left[linked]] = group[one]
                rest = rest[np.repeat(~linked, size[left])]
                left = left[~linked]
                begin = np.append(0, np.cumsum(size[left]))[:-1]
    return group


def _confirmed(width: int):
    """Links (node, other) within each run of rows with one ``part``."""
    def links(ids, sets):
        ids = np.array(ids)
        group = linked_groups(sets)
        return pa.RecordBatch.from_pydict({"node": ids, "other": ids[group]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, sets = None, [], []
        for batch in batches:
            part, own = batch.column("part").to_pylist(), batch.column("id").to_pylist()
            for texts in ta.slices(batch.column("text")):
                codes, first = shingle_sets(texts, width)
                for k in range(len(first) - 1):
                    row = texts.first_row + k
                    if part[row] != now:
                        if len(ids) > 1:
                            yield links(ids, sets)
                        now, ids, sets = part[row], [], []
                    if first[k] < first[k + 1]:
                        ids.append(own[row])
                        sets.append(codes[first[k]:first[k + 1]].copy())
        if len(ids) > 1:
            yield links(ids, sets)
    return run


def near_copies(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to) and kept, true for the document of that id."""
    docs = with_known_id(docs)
    rows = cut_lineage(docs.mapInArrow(
        _sketched(width), "id long, n_shingles long, set1 long, set2 long, bands array<long>"))
    sets = rows.groupBy("set1", "set2").agg(
        F.min("id").alias("low_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    places = sets.select("low_id", F.explode("bands").alias("band"))
    shared = places.groupBy("band").agg(F.min("low_id").alias("other"), F.count("*").alias("n")).where("n > 1")
    loose = connected_components(places.join(shared, "band").select("low_id", "other"))

    members = loose.join(sets.select(F.col("low_id").alias("node"), "n_shingles"), "node")
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # two blocks meet in the part that both their numbers name; one block is a part alone
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("mine"))))
    parts = (members.join(blocks, "component").withColumn("mine", mine).withColumn("with", other)
             .select(F.col("node").alias("id"),
                     F.xxhash64("component", F.least("mine", "with"), F.greatest("mine", "with")).alias("part")))
    confirmed = connected_components(
        docs.join(checked_broadcast(parts), "id").select("part", "id", "text")
        .repartition("part").sortWithinPartitions("part", "id")
        .mapInArrow(_confirmed(width), "node long, other long"))
    named = sets.select("set1", "set2", "low_id").join(
        confirmed.withColumnRenamed("node", "low_id"), "low_id", "left")
    component = F.coalesce("component", "low_id")
    return rows.select("id", "n_shingles", "set1", "set2").join(named, ["set1", "set2"]).select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_shingles",
        F.nullif(component, F.lit(NO_ID)).alias("component_id"), (F.col("id") == component).alias("kept"))


def keep_one_of_near_copies(docs: DataFrame, width: int = 5) -> DataFrame:
    """The documents, all columns kept, with one of each group of near-copies: the one with the smallest doc_id.

    A document is known by doc_id and text together, so a text stays although its doc_id
    repeats with another one.  Of rows alike in both, any one stays."""
    key = F.xxhash64(docs["doc_id"].cast("long"), docs["text"])
    rows = cut_lineage(docs.select(key.alias("key"), docs["doc_id"].cast("long").alias("id")).groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("n")))
    groups = near_copies(docs.select(key.alias("doc_id"), "text"), width).select(
        F.col("doc_id").alias("key"), F.col("component_id").alias("group")).distinct()
    members = cut_lineage(groups.join(rows, "key"))
    first = members.groupBy("group").agg(F.min(F.struct("id", "key")).alias("first"), F.count("*").alias("size"))
    gone = checked_broadcast(members.join(first.where("size > 1"), "group").where("key <> first.key").select("key"))
    repeated = checked_broadcast(rows.where("n > 1").select("key"))
    kept = docs.join(gone, gone["key"] == key, "left_anti")
    once = kept.join(repeated, repeated["key"] == key, "left_anti")
    return once.union(kept.join(repeated, repeated["key"] == key, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the corpus: its group of near-copies, and whether it is the one to keep."""
    return near_copies(read_table(spark, sf_dir, "documents"))
