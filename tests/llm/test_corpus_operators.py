"""Each corpus operator against brute force on small rows, odd ones included.

All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from msgclock.llm import (decontaminate, fingerprints, html_text, language_model, mixing,
                          near_dedup, substring_dedup, suffix_dedup, toxicity)

SCHEMA = "doc_id long, text string, source string, band string, place int, n int"
PICK = random.Random(5)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "Tür", "ne") for b in ("ra", "st", "un", "é", "x1", "po")]


def prose(n: int) -> str:
    return " ".join(PICK.choice(WORDS) + PICK.choice(("", "", ",", ".")) for _ in range(n))


def documents() -> list[tuple[int | None, str | None]]:
    """Copies, near-copies, shared passages, blank, null and long texts, and a null id."""
    base, passage, long = prose(90), prose(60), prose(6000)
    near = base.split(" ")
    near[40] = "changed"
    texts = [base, base, " ".join(near), prose(20) + "\n" + passage + "\t" + prose(9), passage + " " + prose(30),
             prose(15) + " " + passage, None, "", " \n\t ", "one", "one", long, long + " end", "x" * 5000,
             prose(3), "日本語の文章です。これは長い行。", prose(70), "a b c d e f g h i j\n" * 30]
    return [*enumerate(texts, 10), (None, prose(12))]


DOCS = documents()


@pytest.fixture(scope="module")
def docs(spark):
    # columns named like those the operators use themselves
    return spark.createDataFrame([(d, t, "abc"[i % 3] if i % 7 else None, "b", 1, 2) for i, (d, t) in enumerate(DOCS)],
                                 SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def in_order():
    return sorted(DOCS, key=lambda d: -1 if d[0] is None else d[0])


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeated_passages(docs, empty):
    first, want = {}, {}
    for doc, text in in_order():
        words = split(text)
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i:i + 50]), doc) != doc:
                gone[i:i + 50] = [True] * 50
        want[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert got == want and any(w[1] for w in want.values())
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_passages_repeated_within_a_document_go_everywhere(spark):
    round_of_ten, other = " ".join(f"w{i}" for i in range(10)), " ".join(f"v{i}" for i in range(80))
    rows = [(1, " ".join([round_of_ten] * 30)), (2, " ".join([round_of_ten] * 30)), (3, other),
            (4, f"{other} and {other} or {other}"), (4, f"again {other}")]
    apart = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    for docs in (apart, apart.coalesce(1)):
        got = sorted(tuple(r) for r in substring_dedup.remove_repeated_passages(docs).collect())
        assert got == [(1, 300, 0, rows[0][1]), (2, 300, 300, ""), (3, 80, 0, other), (4, 81, 80, "again"),
                       (4, 242, 240, "and or")]


def test_cover_has_every_difference():
    assert {(a - b) % 31 for a in substring_dedup.COVER for b in substring_dedup.COVER} == set(range(31))


@pytest.mark.parametrize("keep_first", [True, False])
def test_copied_bytes(docs, empty, keep_first):
    seen = {}
    for doc, text in in_order():
        data = (text or "").encode()
        for i in range(len(data) - 199):
            seen.setdefault(data[i:i + 200], []).append((doc, i))
    want = {}
    for doc, text in in_order():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 199):
            places = seen[data[i:i + 200]]
            if len(places) > 1 and not (keep_first and places[0] == (doc, i)):
                gone[i:i + 200] = b"\1" * 200
        want[doc] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                     bytes(x for x, g in zip(data, gone) if not g))
    result = suffix_dedup.remove_copied_passages(docs, keep_first=keep_first)
    assert {r.doc_id: (*r[1:4], bytes(r.kept)) for r in result.collect()} == want
    assert suffix_dedup.remove_copied_passages(empty).count() == 0


def groups_by_brute_force(sets, percent=80):
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    keys = sorted(sets, key=lambda k: (k is not None, k))
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)), key=keys.index)
                parent[high] = low
    return {k: root(k) for k in keys}


def test_near_copies(docs, empty, monkeypatch):
    sets = {}
    for doc, text in DOCS:
        words = split(lower(text))
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    want = {d: (len(sets[d]), g, g == d) for d, g in groups_by_brute_force(sets).items()}
    for block in (near_dedup.BLOCK_SHINGLES, 50):  # 50: groups are compared in several parts
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
        got = {r.doc_id: (r.n_shingles, r.component_id, r.doc_id == r.component_id)
               for r in near_dedup.near_copies(docs).collect()}
        assert got == want
    assert near_dedup.near_copies(empty).count() == 0
    assert near_dedup.keep_one_of_near_copies(docs).columns == docs.columns


def test_benchmark_passages(spark, docs, empty, monkeypatch):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("q1", " ".join(split(DOCS[3][1])[5:40])), ("q2", "KARA, lost!"), ("q3", None), ("q4", "..."),
             ("q5", "one"), (None, "one"), ("q1", "one")]
    windows = {}
    for item, text in items:
        own = words.findall(lower(text))
        for i in range(max(1, len(own) - 9)) if own and item else []:
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    want = {}
    for doc, text in DOCS:
        own = words.findall(lower(text))
        hit, found = [0] * len(own), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    found |= windows[tuple(own[i:i + n])]
                    hit[i:i + n] = [1] * n
        want[doc] = (len(own), sum(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for sent in (decontaminate.MAX_SENT_FINGERPRINTS, 0):  # 0: every window is joined
        monkeypatch.setattr(decontaminate, "MAX_SENT_FINGERPRINTS", sent)
        got = decontaminate.benchmark_hits(docs, benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {d for d, w in want.items() if not w[1]}
    assert decontaminate.benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.benchmark_hits(empty, benchmark).count() == 0


def test_prefix_hashes_find_common_extensions():
    one, two = (fingerprints.PrefixHashes(t.encode()) for t in ("abcabcabd", "xxabcabcabc"))
    assert one.common_extension(0, two, 2) == 8 and one.common_extension(0, two, 0) == 0
    assert one.span(0, 3) == one.span(3, 6) == two.span(2, 5) != one.span(6, 9)


def test_fingerprints(docs, empty):
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(docs).collect()}
    rows = [(d, t or "") for d, t in in_order()]
    for (doc, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        changed = fingerprints.edited(text, after)
        assert got[doc].n_chars == len(text)
        assert got[doc].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert text != after or got[doc].near_next == 1
        assert 0 <= got[doc].near_edited <= 1
    assert got[10].fingerprint == got[11].fingerprint != got[12].fingerprint
    assert 0.3 < got[21].near_edited < 0.8 and got[26].near_next < 0.1  # a half replaced; strangers
    assert fingerprints.document_fingerprints(empty).count() == 0


def test_mix_keeps_every_share_to_within_one_block(spark, empty):
    rows = spark.range(3000).selectExpr(
        "id as doc_id", "cast(id as string) as text", "if(id % 3 < 2, 'big', if(id % 2 = 0, 'mid', null)) as source")
    shares = {r.name: r for r in mixing.source_shares(rows, {"big": 0.5, "mid": 0.3}).collect()}
    mixed = mixing.mix_sources(rows, {"big": 0.5, "mid": 0.3}).orderBy("mix_position").collect()
    assert len(mixed) == len({r.mix_position for r in mixed}) == 3000
    total = sum(s.ticks for s in shares.values())
    seen = Counter()
    for place, row in enumerate(r for r in mixed if r.mix_position % mixing.BLOCK_ROWS == 0):
        if any(seen[k] >= s.rows // mixing.BLOCK_ROWS for k, s in shares.items()):
            break  # a source has run out
        assert all(abs(seen[k] - place * s.ticks / total) < 1 for k, s in shares.items())
        seen[row.source] += 1
    assert mixing.mix_sources(empty).count() == 0


def test_toxicity_on_held_out_documents(spark, docs, empty):
    bad = ["awful", "nasty", "vile"]  # stand-ins for insults
    rows = [(i, prose(30) + (f" {PICK.choice(bad)} {PICK.choice(bad)} " if i % 4 == 0 else " ")
             + PICK.choice(("women", "men") if i % 4 else ("women",)), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (5000, 1), (3, None)], "a long, b int"))
    model = toxicity.learn(table.drop("toxic"), labels)
    scores = {r.doc_id: r for r in toxicity.toxicity_scores(table, model).collect()}
    held = [i for i in scores if zlib.crc32(str(i).encode()) % 5 == 0]
    assert {i for i, r in scores.items() if r.held_out} == set(held)
    assert np.mean([scores[i].predicted == rows[i][2] for i in held]) > 0.97
    # "women" stands in every toxic text and half of the others, yet hardly counts
    women, men = (toxicity.word_codes([w])[0] for w in ("women", "men"))
    weights = dict(zip(model.codes.tolist(), model.weights))
    assert abs(weights.get(int(women), 0) - weights.get(int(men), 0)) < 0.5
    assert toxicity.toxicity_scores(docs, model).count() == len(DOCS)
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == len(DOCS)
    assert toxicity.drop_toxic(empty, labels).count() == 0


def test_language_model(docs, empty, monkeypatch):
    monkeypatch.setattr(language_model, "VOCABULARY", 20)
    monkeypatch.setattr(language_model, "SHARED_WORDS", 40)
    counts = Counter()
    texts = {d: [*split(lower(t)), None] for d, t in DOCS}
    for doc, words in texts.items():
        if zlib.crc32(str("" if doc is None else doc).encode()) % 7 != 2:
            counts.update(words)
    size = sum(counts.values()) + len(counts) + 1
    for r in language_model.log_likelihoods(docs).collect():
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(words), sum(counts[w] > 0 for w in words), sum(counts.values()))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / size) for w in words), rel_tol=1e-9)
        assert r.score < 0
    assert language_model.log_likelihoods(empty).count() == 0


def test_language_model_learns_from_every_document(spark):
    # one text has its words in a fixed order, and thousands of short ones come before it by the hash of their ids
    ids = [r.id for r in spark.range(4000).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, "w1") for i in ids[:-1]] + [(ids[-1], "w1 w2 w3 w4 w5 w6 w7 w8 " * 40_000)]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(2)
    words = language_model.WordCounts(docs.select("text").mapInArrow(language_model._counts, "code long, n long")
                                      .groupBy("code").agg(F.sum("n").alias("n")))
    text = np.tile(words.look_up(language_model.ta.words(next(language_model.ta.slices(
        language_model.pa.array(["w1 w2 w3 w4 w5 w6 w7 w8"]))), lower=True).code)[1], 40)
    untrained = language_model.Network(words.vocabulary, 1)
    assert language_model.learn(docs, words).score([text])[0] > 0.5 * untrained.score([text])[0]


def test_network_learns_an_order_of_words():
    text = np.tile(np.arange(8, dtype=np.int32), 40)
    network = language_model.Network(np.full(8, 40), 1)
    before = network.score([text])[0]
    network.train([text] * 20, 30)
    assert network.score([text])[0] > 0.5 * before


def test_slopes_of_the_network():
    """Moving all weights a little changes a window's probability as its slopes say."""
    pick = np.random.default_rng(3)
    network = language_model.Network(np.arange(200, 0, -1), 9)
    for w in network.weights.values():
        w += 0.2 * pick.standard_normal(w.shape).astype(np.float32)
    words = pick.integers(0, 201, (6, 12)).astype(np.int32)
    real = np.arange(11) < pick.integers(3, 12, (6, 1))
    start = np.zeros((6, 32), np.float32)
    slopes = {k: np.zeros_like(w) for k, w in network.weights.items()}
    network.add_slopes(words[:, :-1], words[:, 1:], real, start, slopes)
    for name, w in network.weights.items():
        before, move, loss = w.copy(), slopes[name] / np.linalg.norm(slopes[name]), []
        for way in (-0.02, 0.02):
            w[:] = before + np.float32(way) * move
            states = network.states(words[:, :-1], start)[0][1:]
            loss.append(-network.log_probabilities(states[real.T], words[:, 1:].T[real.T])[0].sum(dtype=float))
        w[:] = before
        assert math.isclose((loss[1] - loss[0]) / 0.04, np.linalg.norm(slopes[name]), rel_tol=0.02), name


def test_main_text_of_pages(spark):
    page = ("<title>T</title><div class=menu><a>Home</a></div><div id=content><h1>Bridge &amp; road</h1><p>It opened&nbsp;on "
            "<b>Monday</b>\n after years of work.<script>x='</p>'</script></p><div class=ad>Buy shoes now, they are cheap.</div>"
            "<p>Officials were glad that it was done on time.</p></div><div class=comments><p>I like this bridge very much.</p>"
            "</div><footer>&copy; 2024 Site</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (1, "u", page)],
                                  "page_id long, url string, html string")
    got = html_text.extract_main_text(pages).collect()
    text = "Bridge & road\nIt opened on Monday after years of work.\nOfficials were glad that it was done on time."
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0)]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page, texts", [
    ("<p>one</p><![foo[bar]]><p>two</p>", ["one", "two"]), ("<![ x><p>one</p>", ["one"]), ("<![if !IE]>one<![endif]>", ["one"]),
    ("a<div>" * 100_000 + "</p>" * 50_000 + "b", ["a"] * 100_000 + ["b"])], ids=["unknown", "nameless", "known", "deep"])
def test_blocks_of_odd_pages(page, texts):
    assert [b.text for b in html_text.leaf_blocks(page)] == texts


def test_field_labels_pages_it_has_not_seen():
    pages = html_text.labelled_pages([f"<p>{prose(12)}</p><b>{prose(2)}</b>" for _ in range(40)])
    field = html_text.train(pages[:450])
    right = [label == found for blocks, labels in pages[450:] for label, found in zip(labels, html_text.decode(field, blocks))]
    assert np.mean(right) > 0.97


def test_a_repeated_id_costs_no_text(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, "a"), (2, long + " end", "b"), (2, "a text that stands nowhere else at all", "c"),
            (3, "stored twice, word for word, in full", "d"), (3, "stored twice, word for word, in full", "d"),
            (None, None, "e"), (None, None, "e"), (4, "", "f"), (5, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = near_dedup.keep_one_of_near_copies(docs)
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=str) == sorted(
        docs.where("key <> 'b'").distinct().collect(), key=str)


def test_toxicity_fit_in_blocks(monkeypatch):
    """The fit finds the same however many words it takes at once, and frequent words by their counts."""
    pick = np.random.default_rng(2)
    labels = (pick.random(300) < 0.4).astype(float)
    sets = [np.unique(np.append(pick.integers(0, 90, 12), 100 + int(toxic))) for toxic in labels]
    row, code = np.repeat(np.arange(300), [len(x) for x in sets]), np.concatenate(sets).astype(np.uint64)
    for some in (code, code[:3], code[:0]):
        counts = Counter(some.tolist())
        assert toxicity.frequent(some).tolist() == sorted(w for w, n in counts.items() if n >= toxicity.MIN_DOCUMENTS)
    whole = toxicity.fit(labels, row, code)
    monkeypatch.setattr(toxicity, "BLOCK_WORDS", 100)
    parts = toxicity.fit(labels, row, code)
    assert parts.codes.tolist() == whole.codes.tolist()
    assert np.allclose(parts.weights, whole.weights, atol=1e-5) and math.isclose(parts.bias, whole.bias, abs_tol=1e-5)
