"""Show how the sources of a language differ in their words.

For every source, its distance to each other source of the language, and the
terms that it uses more than the language does.

A language keeps the terms of at least three of its documents.  They are found
by refining prefixes: the terms are dealt to tasks by their first 8 bytes, and
prefixes with too few documents are discarded there, then those of 16 and 32
bytes, until only whole terms are left.  So the many terms that occur once are
gone before anything is counted for them by source.  A document counts once for
a prefix: each of its terms knows which prefixes a smaller term of the same
document has already.

* Terms are runs of letters and non-ASCII characters, A-Z lower-cased.
* Null text, lang and source count as empty.  A source without terms is
  reported too; repeated rows are documents of their own.
* Shares are whole numbers of one in 10**9, and all arithmetic is exact.
* Columns other than these three are ignored.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgclock.operators.broadcast import checked_broadcast
from msgclock.operators.topn import first_n_per_group
from msgclock.session import cut_lineage
from msgclock.sources.tables import read_table

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
ONE = 1_000_000_000
PREFIX_BYTES = (8, 16, 32)
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
# A task hands its counts on after so many terms of documents.
HELD_TERMS = 3_000_000
# Terms whose shares one task compares, and the numbers it holds for that at once.
BLOCK_TERMS = 20_000
BLOCK_NUMBERS = 2_000_000


class _Terms:
    """Terms of one lang's documents: numbered, and with flat arrays of where they occur."""

    def __init__(self) -> None:
        self.number: defaultdict[bytes, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.term, self.n = array("i"), array("q")
        self.shared = [bytearray() for _ in PREFIX_BYTES]
        self.sources: list[str] = []
        self.sizes: list[int] = []

    def add(self, text: bytes, source: str) -> None:
        found = Counter(TERM.findall(text.lower()))
        if not found:
            return
        terms = sorted(found)
        self.term.extend(map(self.number.__getitem__, terms))
        self.n.extend(map(found.__getitem__, terms))
        for size, shared in zip(PREFIX_BYTES, self.shared):
            prefixes = [term[:size] for term in terms]
            shared.append(False)
            shared.extend(map(eq, prefixes[1:], prefixes))
        self.sources.append(source)
        self.sizes.append(len(terms))

    def counted(self, lang: str) -> pa.RecordBatch:
        """A row for each term: its occurrences by source, and for each level of prefixes
        the documents in which no smaller term has the same prefix."""
        size, levels = len(self.number), len(PREFIX_BYTES) + 1
        term, n = np.frombuffer(self.term, np.int32).astype(np.int64), np.frombuffer(self.n, np.int64)
        docs = np.stack([*[np.bincount(term[np.frombuffer(shared, np.uint8) == 0], minlength=size)
                           for shared in self.shared], np.bincount(term, minlength=size)], axis=1)
        names = pa.array(self.sources, pa.string()).dictionary_encode()
        sizes, lists = _by_source(term, np.repeat(names.indices.to_numpy(), self.sizes), names.dictionary, n, size)
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * size, pa.string()), "term": pa.array(list(self.number), pa.binary()),
            "docs": _lists(np.full(size, levels), pa.array(docs.ravel())), "sources": _lists(sizes, lists)})


def _by_source(term: np.ndarray, source: np.ndarray, names: pa.Array, n: np.ndarray, size: int) -> tuple[np.ndarray, pa.Array]:
    """Adds up n for each term and source: the number of sources of each term, and all their (source, n)."""
    pair, at = np.unique(term * max(1, len(names)) + source, return_inverse=True)
    total = np.zeros(len(pair), np.int64)
    np.add.at(total, at, n)
    term, source = np.divmod(pair, max(1, len(names)))
    return np.bincount(term, minlength=size), pa.StructArray.from_arrays(
        [names.take(pa.array(source)), pa.array(total)], ["source", "n"])


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    langs: defaultdict[str, _Terms] = defaultdict(_Terms)
    held = 0
    for batch in batches:
        for text, lang, source in zip(*[batch.column(c) for c in ("text", "lang", "source")]):
            terms = langs[lang.as_py()]
            before = len(terms.term)
            terms.add(text.as_py().encode(), source.as_py())
            held += len(terms.term) - before
            if held > HELD_TERMS:
                yield from (found.counted(name) for name, found in langs.items())
                langs.clear()
                held = 0
    yield from (found.counted(name) for name, found in langs.items())


def _lists(sizes, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def _groups(rows: pa.Table, size: int | None) -> np.ndarray:
    """Numbers the runs of rows alike in lang and in the first ``size`` bytes of their terms."""
    new = np.zeros(len(rows), np.int64)
    lang, term = rows["lang"].combine_chunks(), rows["term"].combine_chunks()
    for column in (lang, pc.binary_slice(term, 0, size) if size and len(rows) else term):
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.cumsum(new)


def _refined(rows: pa.Table, least_documents: int) -> pa.RecordBatch:
    """Discards rows whose prefix has too few documents, level by level, and adds up those of each term left."""
    for level, size in enumerate((*PREFIX_BYTES, None)):
        rows = rows.combine_chunks()
        group = _groups(rows, size)
        docs = rows["docs"].combine_chunks().flatten().to_numpy()[level::len(PREFIX_BYTES) + 1]
        enough = np.bincount(group, docs) >= least_documents
        rows, group = rows.filter(pa.array(enough[group])), group[enough[group]]
    rows, lists = rows.combine_chunks(), rows["sources"].combine_chunks()
    new = np.diff(group, prepend=-1) != 0
    first = pa.array(np.flatnonzero(new))
    term = np.repeat(np.cumsum(new) - 1, lists.value_lengths().to_numpy())
    source, n = lists.flatten().field("source").dictionary_encode(), lists.flatten().field("n").to_numpy()
    sizes, by_source = _by_source(term, source.indices.to_numpy(), source.dictionary, n, len(first))
    total = np.zeros(len(first), np.int64)
    np.add.at(total, term, n)
    return pa.RecordBatch.from_pydict({
        "lang": rows["lang"].take(first).combine_chunks(),
        "term": rows["term"].take(first).combine_chunks().cast(pa.string()), "n": total,
        "sources": _lists(sizes, by_source)})


def _refine(least_documents: int):
    """Refines sorted rows as they come; those of one shortest prefix are held together."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([*held[-1:], batch]).combine_chunks()
            group = _groups(rows, PREFIX_BYTES[0])
            begin = int(np.searchsorted(group, group[-1])) - (len(rows) - len(batch))
            if begin > 0:
                yield _refined(pa.Table.from_batches([*held, batch[:begin]]), least_documents)
                held = []
            elif begin == 0 and held:
                yield _refined(pa.Table.from_batches(held), least_documents)
                held = []
            held.append(batch[max(begin, 0):])
        if held:
            yield _refined(pa.Table.from_batches(held), least_documents)
    return run


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, n, sources): each lang's terms in enough documents, their occurrences
    in the lang, and as (source, n) those in each source that has them."""
    sources = "sources array<struct<source: string, n: bigint>>"
    return (docs.mapInArrow(_term_counts, f"lang string, term binary, docs array<bigint>, {sources}")
            .repartition("lang", F.substring("term", 1, PREFIX_BYTES[0])).sortWithinPartitions("lang", "term")
            .mapInArrow(_refine(least_documents), f"lang string, term string, n bigint, {sources}"))


def share(count: Column, total: Column) -> Column:
    """1 + floor(10**9 * (count + 1) / total), exactly."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * ONE, total.cast("decimal(20,0)")).cast("long") + 1


def excess(p: Column, q: Column) -> Column:
    """floor((p - q)**2 / q), exactly."""
    return F.call_function("div", (p - q) * (p - q), q)


def _block_distances(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """The summed excess of each source's shares over each other one's, for some terms of a lang."""
    names, total = sources["source"], sources["total"].to_numpy()
    row = terms["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    column, n = terms["place"].to_numpy(), terms["n"].to_numpy()
    order = np.argsort(row, kind="stable")
    row, column, n = row[order], column[order], n[order]
    value = np.zeros((len(total), len(total)), np.int64)
    height = max(1, BLOCK_NUMBERS // len(total))
    for first in range(0, int(row[-1]) + 1 if len(row) else 0, height):
        begin, end = np.searchsorted(row, (first, first + height))
        rest = np.ones((min(height, int(row[-1]) + 1 - first), len(total)), np.int64)
        rest[row[begin:end] - first, column[begin:end]] += n[begin:end]
        p = np.zeros_like(rest)
        for _ in range(3):  # 10**9 in three steps, so that no product leaves 64 bits
            rest *= 1000
            p = p * 1000 + rest // total
            rest %= total
        p += 1
        for a in range(len(total)):
            gap = p[:, a:a + 1] - p
            value[a] += (gap * gap // p).sum(axis=0)
    a, b = (x.ravel() for x in np.indices(value.shape))
    apart = a != b
    a, b = a[apart], b[apart]
    return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)),
                     "item": names.take(pa.array(b)), "value": value[a, b]})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank), largest value first.

    Part ``pair``: each other source of the lang, with the summed excess of the source's
    shares over the other's.  Part ``term``: up to ``top`` terms that the source uses
    more than the lang, with their excess."""
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = cut_lineage(kept_terms(docs, least_documents))
    used = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))

    langs = docs.groupBy("lang", "source").agg(F.count("*")).select("lang", "source")
    langs = (langs.join(used.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
             .join(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_words")), "lang", "left")
             .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"),
                     (F.coalesce("words", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("total"),
                     (F.col("lang_words") + F.col("terms")).alias("lang_total"),
                     (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place")))
    langs = checked_broadcast(langs)
    used = used.join(langs, ["lang", "source"])

    # terms in blocks; every block has all sources of its lang
    blocks = F.ceil(F.greatest("terms", F.lit(1)) / BLOCK_TERMS).cast("int")
    left = used.select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "term", "place", "n")
    right = langs.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source",
                         F.col("place").alias("number"), F.greatest("total", F.lit(1)).alias("total"))
    pairs = (left.groupBy("lang", "block").cogroup(right.toDF("of_lang", *right.columns[1:]).groupBy("of_lang", "block"))
             .applyInArrow(lambda key, terms, sources: _block_distances(key, terms, sources.sort_by("number")),
                           "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    by_value = [F.col("value").desc(), F.col("item")]
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*by_value)))

    p, q = share(F.col("n"), F.col("total")), share(F.col("lang_n"), F.col("lang_total"))
    more = used.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    more = first_n_per_group(more.select("lang", "source", "item", excess(F.col("p"), F.col("q")).alias("value")),
                             top, ["lang", "source"], by_value)
    return (pairs.withColumn("part", F.lit("pair")).unionByName(more.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank")))


def divergence_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, over all documents."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
