"""The corpus pipeline as a whole, on made-up documents of every kind that a stage removes."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

PICK = random.Random(21)
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ne", "tu") for b in ("ra", "st", "un", "po") for c in ("n", "l", "", "m")]
BAD = ["awful", "nasty", "vile"]  # stand-ins for insults
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, mix_position string"


def line(words: int = 14) -> str:
    return " ".join(PICK.choice(WORDS) for _ in range(words))


def folder(spark, path, documents, labels, benchmark) -> str:
    rows = [(i, t, "en", source, len(t or ""), "own column", None) for i, t, source in documents]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_its_kind(spark, tmp_path):
    clean = {i: "\n".join(line() for _ in range(4)) for i in range(120)}
    toxic = {i: "\n".join(f"{line()} {' '.join(BAD)}" for _ in range(3)) for i in range(200, 280)}
    item = line(30)
    removed = {
        300: clean[3],  # every line stands elsewhere
        301: clean[4].replace("\n", " "),  # other lines, the same words
        302: f"{line()}\n{line(5)} {item} {line(5)}", 303: item.upper(),
        304: "", 305: None}
    partly = {310: f"{clean[5].splitlines()[1]}\n{(rest := line())}"}
    everything = [(i, t, PICK.choice(("a", "b", "b", None))) for i, t in {**clean, **toxic, **removed, **partly}.items()]
    labels = [(i, 1, int(i in toxic)) for i in [*clean, *toxic]]
    source = folder(spark, tmp_path, everything, labels, [("q1", item), ("q2", None)])

    result = corpus_pipeline.run(spark, source)
    rows = {r.doc_id: r for r in result.collect()}
    assert {i for i in rows if i not in (304, 305)} == {*clean, *partly}
    assert all(rows[i].text == text for i, text in clean.items())
    assert rows[310].text == rest and rows[310].n_chars == len(rest)
    assert len({r.mix_position for r in rows.values()}) == len(rows) == result.count()
    assert {r.kept for r in rows.values()} == {"own column"}
    assert set(result.columns) == set(SCHEMA.replace(",", "").split()[::2])


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_no_documents(spark, tmp_path, labels):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [], labels, [])).count() == 0
