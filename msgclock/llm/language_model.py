"""Log-likelihood of whole documents under a recurrent language model.

Word counts come from all training documents.  A gated recurrent network tells
from the words so far which words are likely next; it begins with the counts and
learns from all training documents.  In each round every task trains the shared
network on its own documents, and the mean of what they learnt is shared next;
so scores depend a little on how the rows are partitioned.  A word
outside its vocabulary gets the probability of such words, shared out by their
counts.  The state is carried through a document from its first word to its end.

The most frequent words' counts, ``SHARED_WORDS`` at most, go to every task.
Other words are looked up by a join.

* Words are runs without white space, A-Z lower-cased; one end follows each text.
* A null text is empty and has the end alone.  A null doc_id counts as empty text
  when documents are held out.
* Rows alike in doc_id and text are one document in the result; all count in training.
* Without training documents every probability comes from an empty count.
* Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgclock.llm import textarrays as ta
from msgclock.llm.gru import Network
from msgclock.session import cut_lineage
from msgclock.sources.tables import read_table

VOCABULARY = 4096
SHARED_WORDS = 1_000_000
ROUNDS = 2
# A task trains on about so many words at once, which bounds its memory.
BLOCK_WORDS = 1 << 20
_END = np.uint64(1)


def held_out(doc_id: Column) -> Column:
    """True for the seventh of documents that the model never learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 7 == 2


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in ta.slices(batch.column("text")):
            code, n = np.unique(ta.words(texts, lower=True).code, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "code": np.append(code, _END).view(np.int64), "n": np.append(n, len(texts.offsets) - 1)})


class WordCounts:
    """Counts of the words that are shared with every task, and totals of all."""

    def __init__(self, counts: DataFrame):
        self.tokens, self.distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
        # words by the length of their count in binary: the longest lengths that fit together
        sizes = dict(counts.groupBy(F.length(F.bin("n")).alias("bits")).count().collect())
        self.least, room = 1 << 62, SHARED_WORDS
        for bits in sorted(sizes, reverse=True):
            room -= sizes[bits]
            if room < 0:
                break
            self.least = 1 << (bits - 1)
        table = counts.where(F.col("n") >= self.least).toArrow().combine_chunks()
        codes, n = table.column("code").to_numpy().view(np.uint64), table.column("n").to_numpy()
        order = np.argsort(codes)
        self.codes, self.n = codes[order], n[order]
        common = np.lexsort([self.codes, -self.n])[:VOCABULARY]
        self.vocabulary = self.n[common]
        self.number = np.full(len(codes), len(common), np.int32)
        self.number[common] = np.arange(len(common))

    def look_up(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not shared) and number in the vocabulary of each word."""
        if not len(self.codes):
            return np.zeros(len(code), np.int64), np.zeros(len(code), np.int32)
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        there = self.codes[at] == code
        return np.where(there, self.n[at], 0), np.where(there, self.number[at], len(self.vocabulary)).astype(np.int32)


def _with_ends(found: ta.Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end behind each text, and where each text begins."""
    return np.insert(found.code, found.first[1:], _END), found.first + np.arange(len(found.first))


def _trained(words: WordCounts, network: Network, turn: int):
    """The weights after training on a task's documents, and the number of words they come from."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, texts, waiting, n = deepcopy(network), [], 0, 0
        for batch in batches:
            for part in ta.slices(batch.column("text")):
                code, first = _with_ends(ta.words(part, lower=True))
                texts += np.split(words.look_up(code)[1], first[1:-1])
                waiting += len(code)
                if waiting >= BLOCK_WORDS:
                    mine.train(texts, ROUNDS, turn)
                    texts, waiting, n = [], 0, n + waiting
        if texts:
            mine.train(texts, ROUNDS, turn)
        if n + waiting:
            yield pa.RecordBatch.from_pydict({"n": [n + waiting], "weights": [mine.packed()]})
    return run


def _mean(one: tuple[int, np.ndarray], two: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
    n = one[0] + two[0]
    return n, one[1] + (two[1] - one[1]) * np.float32(two[0] / n)


def learn(docs: DataFrame, words: WordCounts) -> Network | None:
    """Train the network on all the documents; without words there is none."""
    if not len(words.vocabulary):
        return None
    network = Network(words.vocabulary, words.tokens - int(words.vocabulary.sum()))
    for turn in range(ROUNDS):
        learnt = docs.select("text").mapInArrow(_trained(words, network, turn), "n long, weights binary")
        network.unpack(learnt.rdd.map(lambda row: (row.n, np.frombuffer(row.weights, np.float32)))
                       .treeReduce(_mean, depth=3)[1])
    return network


def _scored(words: WordCounts, network: Network | None):
    """A row for each document, and one for each of its words whose count isn't shared."""
    vocabulary = len(words.vocabulary)
    rare = words.tokens + words.distinct - int(words.vocabulary.sum()) - vocabulary + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, parts = [], []
            for texts in ta.slices(batch.column("text")):
                code, first = _with_ends(ta.words(texts, lower=True))
                n, number = words.look_up(code)
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                numbers += np.split(number, first[1:-1])
                weight = np.log10(n + 1.0)
                outside = number == vocabulary
                parts.append([np.diff(first), np.bincount(row, n > 0), np.bincount(row, weight),
                              np.bincount(row, outside * (weight - np.log10(rare)))])
                missing = n == 0
                order = np.lexsort([code[missing], row[missing]])
                row, code = row[missing][order], code[missing][order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
                begin = np.flatnonzero(new)
                at = pa.array(texts.first_row + row[begin])
                times, none = np.diff(np.append(begin, len(row))), np.zeros(len(begin))
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(at), "text_key": batch.column("text_key").take(at),
                    "code": code[begin].view(np.int64), "times": times, "documents": none.astype(np.int64),
                    "n_tokens": none.astype(np.int64), "n_known": none.astype(np.int64), "base": none, "score": none})
            if not parts:
                continue
            n_tokens, n_known, base, outside = (np.concatenate(x) for x in zip(*parts))
            score = outside + (network.score(numbers) if network else 0.0)
            n = len(n_tokens)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "text_key": batch.column("text_key"),
                # joined with nothing, but spread over the tasks
                "code": ta.mix(np.arange(n, dtype=np.uint64)).view(np.int64), "times": np.zeros(n, np.int64),
                "documents": np.ones(n, np.int64), "n_tokens": n_tokens.astype(np.int64),
                "n_known": n_known.astype(np.int64), "base": base, "score": score})
    return run


def log_likelihoods(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score (by
    word counts alone) and score, both the logarithm (base 10) of the whole text's probability."""
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    training = docs.where(~held_out(F.col("id")))
    counts = cut_lineage(training.select("text").mapInArrow(_counts, "code long, n long")
                         .groupBy("code").agg(F.sum("n").alias("n")))
    words = WordCounts(counts)
    network = learn(training, words)
    rows = docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        _scored(words, network), "id long, text_key long, code long, times long, documents long, "
                                 "n_tokens long, n_known long, base double, score double")
    n = F.coalesce("n", F.lit(0))
    sums = (rows.join(counts.where(F.col("n") < words.least), "code", "left")
            .groupBy("id", "text_key").agg(
                F.sum("documents").alias("documents"), F.max("n_tokens").alias("n_tokens"),
                F.sum(F.col("n_known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
                F.sum(F.col("base") + F.col("times") * F.log10(n + 1)).alias("base"),
                F.sum(F.col("score") + F.col("times") * F.log10(n + 1)).alias("score")))
    every = float(np.log10(words.tokens + words.distinct + 1))
    return sums.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "n_tokens",
        (F.col("n_known") / F.col("documents")).cast("long").alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("documents") - F.col("n_tokens") * every).alias("base_score"),
        (F.col("score") / F.col("documents")).alias("score"))


def likelihood_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-likelihood of every document of the corpus."""
    return log_likelihoods(read_table(spark, sf_dir, "documents"))
