"""The whole pipeline on made-up documents: what each stage drops, and that the rest is packed."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "how many apples does the farmer have left when three of the twelve baskets fall from the cart on the way"
SOUNDS = {"xx": ["ba", "lo", "mi", "ka", "re"], "yy": ["str", "ung", "ich", "o", "ert"], "zz": ["qua", "vex", "joy", "wu", "ph"]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(5)

    def prose(lang, n=60):
        return " ".join("".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(n))

    rows = [(i, prose(lang), lang, "a") for i, lang in enumerate(["xx", "yy"] * 200)]
    shared = prose("xx")
    rows += [(500, shared, "xx", "a"), (501, f"{prose('xx')}\n{shared}", "xx", "b"), (502, shared, "xx", "b")]
    near = prose("xx", 400)
    rows += [(510, near, "xx", "a"), (511, near + " ba", "xx", "b")]
    rows += [(520, "12 34", None, "a"), (521, None, None, None), (None, prose("xx"), "xx", None), (522, prose("zz"), None, "a")]
    rows += [(530, f"{prose('xx')} {QUESTION} {prose('xx')}", "xx", "a"), (None, f"{prose('xx')} {QUESTION} {prose('yy')}", "xx", "a")]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*r, 0) for r in rows], DOCS).repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_names_and_keeps_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert known.columns == docs.columns
    gone = {r.doc_id for r in docs.select("doc_id").exceptAll(known.select("doc_id")).collect()}
    assert {520, 521, 522} <= gone <= {520, 521, 522, 530, None}
    lines = {r.doc_id: r.text for r in corpus_pipeline.drop_shared_lines(spark, docs, folder).collect() if r.doc_id}
    assert 502 not in lines and "\n" not in lines[501] and set(range(1, 502)) - set(range(400, 500)) <= set(lines)
    single = {r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder).collect()}
    assert 510 in single and not {502, 511} & single and len(single) >= 400
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert clean.count() == docs.count() - 2 and clean.where(f"text like '%{QUESTION}%'").count() == 0


def test_the_rest_is_packed(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    packed = {p.doc_id for p in pieces}
    assert set(range(1, 400)) <= packed and not {502, 511, 520, 521, 522, 530} & packed
    assert sum(p.length for p in pieces if p.doc_id == 510) == next(p.doc_tokens for p in pieces if p.doc_id == 510)
