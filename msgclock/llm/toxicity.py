"""Score documents for toxicity with a classifier that ignores who a text is about.

A logistic regression over the words that a text contains is fitted to labelled
documents.  For each of them that names a group of people, copies are made that
name another group instead, and any change of the score between the two is
penalised.  So mentioning a group is neither for nor against a text.

Only the fit uses a sample, of at most ``SAMPLE_ROWS`` labelled documents; every
document is scored on its whole text.

* A null or empty text gets the score of a text without known words.
* A document that is labelled both ways counts as toxic.  Labels that are null,
  or lack a document, are ignored.
* If no usable labels are there, or all are the same, every score is their mean, or 0.
* Each row gives a result row; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgclock.llm import textarrays as ta
from msgclock.sources.tables import read_table

SAMPLE_ROWS = 20_000
# A word counts as known from so many documents of the sample on.
MIN_DOCUMENTS = 5
COUNTERFACTUAL_WEIGHT = 1.0
# The fit goes over so many words at once, which bounds its temporary arrays.
BLOCK_WORDS = 1 << 20
# Sparsity and steps of the fit that chooses words, and of the one that weighs them.
FITS = ((5e-4, 60), (1e-4, 1000))

# Words that name groups of people; each can stand for another of its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)


class Model(NamedTuple):
    """Hashes of the words that matter, sorted, with their weights."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float


def text_words(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each word."""
    found = ta.words(texts, ta.LETTER_OR_DIGIT, lower=True)
    return found.row(), found.code


def word_codes(words: Iterable[str]) -> np.ndarray:
    return text_words(next(ta.slices(pa.array(list(words)), 1 << 40)))[1]


def _word_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in ta.slices(batch.column("text")):
            row, code = text_words(texts)
            n = len(texts.offsets) - 1
            order = np.lexsort([code, row])
            row, code = row[order], code[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
            ends = np.searchsorted(row[new], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "toxic": batch.column("toxic").slice(texts.first_row, n),
                "codes": pa.ListArray.from_arrays(ends, code[new].view(np.int64))})


def swapped(row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Differences between texts and their copies that name another group.

    Returns pair number, word hash and +1 for a word that the copy has instead or -1 for one it lost."""
    pairs, codes, signs, n = [], [], [], 0
    for line in IDENTITY_TERMS:
        terms = word_codes(line)
        for k, term in enumerate(terms):
            hit = row[code == term]
            for other in np.delete(terms, k):
                pair = n + np.arange(len(hit))
                n += len(hit)
                pairs += [pair, pair]
                codes += [np.full(len(hit), term), np.full(len(hit), other)]
                signs += [np.full(len(hit), -1.0), np.full(len(hit), 1.0)]
    return np.concatenate(pairs), np.concatenate(codes), np.concatenate(signs)


def _blocks(*arrays: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    for at in range(0, max(len(arrays[0]), 1), BLOCK_WORDS):
        yield tuple(x[at:at + BLOCK_WORDS] for x in arrays)


def frequent(code: np.ndarray) -> np.ndarray:
    """The words that at least ``MIN_DOCUMENTS`` texts have, in order."""
    code = np.sort(code)
    n = max(len(code) - MIN_DOCUMENTS + 1, 0)
    found = code[:n] == code[len(code) - n:]
    found[1:] &= code[1:n] != code[:max(n - 1, 0)]  # the first of its run
    return code[:n][found]


def _numbered(known: np.ndarray, row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and number in ``known`` of each word that is there."""
    rows, columns = [], []
    for some_rows, some_codes in _blocks(row, code):
        at = np.searchsorted(known, some_codes)
        there = np.append(known, known[-1:])[at] == some_codes if len(known) else np.zeros(len(at), bool)
        there &= at < len(known)
        rows.append(some_rows[there].astype(np.int32))
        columns.append(at[there].astype(np.int32))
    return np.concatenate(rows), np.concatenate(columns)


def _descend(labels, row, column, changes, weights, bias, sparsity, steps):
    """Accelerated proximal steps from the given weights; most of them become 0."""
    pair, at, sign = changes
    n, pairs = len(labels), int(pair.max()) + 1 if len(pair) else 0
    # each word's step follows how many texts have it: common words would otherwise need tiny ones for all
    step = 1 / (8 * np.bincount(column, minlength=len(weights)) / n + 1e-3
                + 2 * COUNTERFACTUAL_WEIGHT * np.bincount(at, minlength=len(weights)) / max(pairs, 1))
    ahead, pace = weights, 1.0
    for _ in range(steps):
        score = bias + sum(np.bincount(r, ahead[c], n) for r, c in _blocks(row, column))
        error = (1 / (1 + np.exp(-score)) - labels) / n
        slope = sum(np.bincount(c, error[r], len(weights)) for r, c in _blocks(row, column))
        if pairs:
            change = np.bincount(pair, sign * ahead[at], pairs) * 2 * COUNTERFACTUAL_WEIGHT / pairs
            slope += np.bincount(at, sign * change[pair], len(weights))
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        if slope @ (moved - weights) > 0:
            pace = 1.0  # went too far: start gathering speed anew
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / following * (moved - weights)
        weights, bias, pace = moved, bias - error.sum(), following
    return weights, bias


def fit(labels: np.ndarray, row: np.ndarray, code: np.ndarray) -> Model:
    """Fit to texts given by the row and hash of each distinct word.

    A short fit that favours few words chooses them; a long one then weighs those alone."""
    mean = float(labels.mean()) if len(labels) else 0.0
    if mean in (0.0, 1.0):
        return Model(np.zeros(0, np.uint64), np.zeros(0), 40.0 * (2 * mean - 1))
    known, bias = frequent(code), np.log(mean / (1 - mean))
    weights = np.zeros(len(known))
    terms = np.concatenate([word_codes(line) for line in IDENTITY_TERMS])
    for sparsity, steps in FITS:
        at, column = _numbered(known, row, code)
        naming = np.isin(known, terms)[column]
        pair, other, sign = swapped(at[naming], known[column[naming]])
        there = np.isin(other, known)
        changes = pair[there], np.searchsorted(known, other[there]), sign[there]
        weights, bias = _descend(labels, at, column, changes, weights, bias, sparsity, steps)
        use = weights != 0
        known, weights = known[use], weights[use]
    return Model(known, weights, float(bias))


def score(model: Model, texts: ta.Texts) -> np.ndarray:
    """The probability, for each text, that it is toxic."""
    row, code = text_words(texts)
    total = np.full(len(texts.offsets) - 1, model.bias)
    if len(model.codes) and len(code):
        at = np.minimum(np.searchsorted(model.codes, code), len(model.codes) - 1)
        hit = model.codes[at] == code
        once = np.unique(row[hit] * len(model.codes) + at[hit])
        total += np.bincount(once // len(model.codes), model.weights[once % len(model.codes)], len(total))
    return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the classifier to a sample of the labelled documents that aren't held out."""
    # at most SAMPLE_ROWS rows, so they can go to every task
    sample = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS))
    sets = (docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(F.broadcast(sample), "id")
            .select("text", F.col("toxic").cast("double").alias("toxic"))
            .mapInArrow(_word_sets, "toxic double, codes array<long>").toArrow().combine_chunks())
    codes = sets.column("codes").combine_chunks()
    codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    row = np.repeat(np.arange(len(codes), dtype=np.int32), codes.value_lengths().to_numpy())
    return fit(sets.column("toxic").to_numpy(), row, codes.flatten().to_numpy().view(np.uint64))


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [score(model, texts) for texts in ta.slices(batch.column("text"))]
            scores = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores),
                 pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
            .mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns kept, that the classifier doesn't find toxic."""
    model = learn(docs, labels)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            parts = [score(model, texts) < 0.5 for texts in ta.slices(column)]
            yield batch.filter(pa.array(np.concatenate(parts) if parts else np.zeros(0, bool)))

    at = [c.lower() for c in docs.columns].index("text")
    return docs.mapInArrow(clean, docs.schema)


def toxicity_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus, learned from its labels."""
    docs = read_table(spark, sf_dir, "documents")
    return toxicity_scores(docs, learn(docs, read_table(spark, sf_dir, "labels")))
