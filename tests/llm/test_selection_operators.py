"""Exact copies, draws towards a target and source divergence against brute force.

All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from conftest import data_dir
from msgclock.llm import exact_dedup, importance, source_divergence

PICK = random.Random(11)
WORDS = ["river", "Bridge", "Tür", "été", "x1", "42", "don't", "a-b", "日本語の文", "internationalisation",
         "internationalisations", "internationally", "interest", "Zoo", "o" * 70, "o" * 71]
SCHEMA = "doc_id long, text string, lang string, source string, kept int, n int, term string"


def documents() -> list[tuple]:
    """Copies (some but for white space), null, blank and long texts, a null id and a repeated row."""
    made = [" ".join(PICK.choice(WORDS) for _ in range(PICK.choice((1, 3, 25, 60)))) for _ in range(60)]
    texts = [*made, *[t.replace(" ", "\n \t") for t in made[:9]], *["same words"] * 40, None, "", " ", "\x0b",
             "word " * 3000, "...", "7 8 9"]
    rows = [(i, t, (None, "en", "de", "")[i % 4], (None, "b", "c")[i % 3 if i % 4 else 0]) for i, t in enumerate(texts)]
    return [*rows, (None, "same words", "en", "b"), (None, "alone, without an id", "xx", "only"), rows[5], rows[70]]


DOCS = documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 1, 2, "t") for row in DOCS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for doc, text, *_ in DOCS:
        groups[plain(text)].append(doc)
    want = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda d: (d is None, d))
        for place, doc in enumerate(ids):
            want[doc, ids[0], len(ids), place == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.mark_exact_copies(docs).collect())) == want
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(plain(r.text) for r in kept.collect()) == sorted(groups)
    assert exact_dedup.mark_exact_copies(empty).count() == exact_dedup.drop_exact_copies(empty).count() == 0


def test_most_frequent_texts_are_found_before_the_shuffle(spark):
    rows = spark.range(30_000).selectExpr("if(id % 3 = 0, 'hot', if(id % 50 = 1, 'warm', cast(id as string))) as digest")
    found = {r.digest for r in exact_dedup.frequent_digests(rows.repartition(7)).collect()}
    assert {"hot", "warm"} <= found and len(found) <= exact_dedup.SENT_WINNERS


def test_exact_copies_match_their_sql(spark):
    source = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{source}/documents.parquet')")
    want = con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_copies_of_documents(spark, source).collect())) == sorted(want)


def test_any_span_has_its_crc():
    data = np.frombuffer(PICK.randbytes(5000), np.uint8)
    start = np.array([0, 0, 1, 1023, 1024, 2000, 4999, 5000])
    end = np.array([0, 5000, 1025, 1024, 4096, 2001, 5000, 5000])
    crc = importance.running_crcs(data, end) ^ importance.shifted(importance.running_crcs(data, start), end - start)
    assert crc.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]


def test_draw_towards_a_target(spark, docs, empty):
    target = [("q1", "river bridge river zoo"), ("q2", None), (None, "42 x1")]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                            for n in (1, 2) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for row in rows for b in features(row[1])[1]) for rows in (DOCS, target))
    big_s, big_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    want, long = [], 0
    for doc, text, *_ in DOCS:
        n_words, own = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * big_s / ((s[b] + 1) * big_t))) for b in own) // max(1, len(own))
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((n_words < 20, -score, doc is not None, doc or 0, (doc, len(own), weight, score)))
        long += n_words >= 20
    want = [(*row[-1], i if i <= long // 4 else None) for i, row in enumerate(sorted(want), 1)]
    items = spark.createDataFrame(target, "item_id string, text string")
    got = [tuple(r) for r in importance.draw_like_target(docs, items).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and long // 4 > 3
    assert importance.draw_like_target(empty, items).count() == 0
    assert importance.draw_like_target(docs, items.limit(0)).count() == len(DOCS)


def test_source_divergence(docs, empty, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 5)  # several blocks
    monkeypatch.setattr(source_divergence, "BLOCK_NUMBERS", 6)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 5)
    within, count = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in DOCS:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        within[lang or ""].update(set(terms))
        count[lang or "", source or ""].update(terms)
    want = []
    for (lang, source), own in count.items():
        kept = [term for term, n in within[lang].items() if n >= 3]
        every = {other: c for (of, other), c in count.items() if of == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 1) // total for t in kept}

        p, q = shares(own), shares(sum(every.values(), Counter()))
        pairs = [(-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), other.encode())
                 for other, r in ((o, shares(c)) for o, c in every.items()) if other != source]
        more = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if own[t] and p[t] > q[t]]
        for part, found in (("pair", pairs), ("term", more)):
            want += [(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(sorted(found)[:200 if part == "term" else None], 1)]
    got = [tuple(r) for r in source_divergence.source_divergence(docs).collect()]
    assert sorted(got) == sorted(want) and {r[2] for r in want} == {"pair", "term"}
    assert source_divergence.source_divergence(empty).count() == 0


def test_prefixes_count_each_document_once(spark):
    # three documents in all have the 8-byte prefix, but no whole term is in three
    rows = [(f"alphabet{a} alphabet{b}", "en", "s") for a, b in (("one", "two"), ("two", "six"), ("ten", "one"))]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert source_divergence.kept_terms(docs).count() == 0
    assert {r.term: r.n for r in source_divergence.kept_terms(docs, 2).collect()} == {"alphabetone": 2, "alphabettwo": 2}
