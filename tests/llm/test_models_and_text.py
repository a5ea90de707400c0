"""Models on held-out rows, packing as an exact round trip, and text operators by hand-made cases.

All texts, insults and conversations here are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from engagekit.llm import (
    decontamination, language_id, license_scan, packing, preferences, quality, toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n long, window string"


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    sounds = {"xx": ["ba", "lo", "mi", "ka"], "yy": ["str", "ung", "ich", "ö"], "zz": ["да", "не", "то", "ли"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))

    rows = [(i, text(lang, 30), lang, "a", 1, None) for i, lang in enumerate(list(sounds) * 20)]
    model = language_id.train(spark.createDataFrame(rows + [(99, None, "xx", "a", 1, None), (98, "a", None, "a", 1, None)], DOCS))
    held_out = [(text(lang, 8), lang) for lang in list(sounds) * 5] + [(None, "und"), ("", "und"), ("12 ... 3", "und")]
    found = spark.createDataFrame(held_out, "text string, lang string").select(
        "lang", language_id.identify(model, F.col("text")).alias("r"), language_id.is_rejected(F.col("r")).alias("rejected")
    ).collect()
    assert all(r.r.lang_pred == r.lang and 0 <= r.r.score <= 1 and r.rejected == (r.lang == "und") for r in found)
    nobody = language_id.train(spark.createDataFrame([], DOCS))
    assert spark.createDataFrame([("some text",)], "text string").select(
        language_id.identify(nobody, F.col("text"))["lang_pred"]
    ).first()[0] == "und"


def test_a_language_that_was_not_learnt_is_rejected(spark):
    rng = random.Random(9)
    sounds = {"xx": ["ba", "lo", "mi", "ka", "re"], "yy": ["str", "ung", "ich", "o", "ert"], "zz": ["qua", "vex", "joy", "wu", "ph"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))

    def rows(langs, n):
        return spark.createDataFrame([(i, text(lang, rng.choice([4, 30, 90])), lang, "a", 1, None) for i, lang in enumerate(langs * n)], DOCS)

    model = language_id.train(rows(["xx", "yy"], 60))
    limits = language_id.learn_limits(model, rows(["xx", "yy"], 60))
    found = rows(["xx", "yy", "zz"], 40).select("lang", "text", language_id.identify(model, F.col("text")).alias("r"))
    rejected = found.select("lang", language_id.is_rejected(F.col("r"), language_id.limit_of(limits, F.col("r"), F.col("text"))).alias("rejected"))
    assert {tuple(r) for r in rejected.distinct().collect()} == {("xx", False), ("yy", False), ("zz", True)}


def test_limits_are_learnt_from_all_texts(spark):
    """Made-up texts, of which only 40 are long: too few for a limit of their own once some of them are left out."""
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices(["ba", "lo", "mi"], k=3)) for _ in range(n)) for n in [3] * 5000 + [150] * 40]
    docs = spark.createDataFrame([(text, "xx") for text in texts], "text string, lang string")
    limits = language_id.learn_limits(language_id.train(docs), docs)["xx"]
    # 16 characters: short texts have a limit; from 64 on only the long ones count.
    assert limits[3] < limits[1] < language_id.REJECT_BITS_PER_BYTE


@pytest.mark.parametrize("chunk", [1, 4, 1000])
def test_contexts_are_whole_at_the_edges_of_pieces(monkeypatch, chunk):
    monkeypatch.setattr(language_id, "_CHUNK", chunk)
    text = "aé b" * 3
    padded = [256, 256, *text.encode()]
    expected = [(a * 512 + b) * 512 + c for a, b, c in zip(padded, padded[1:], padded[2:])]
    assert [int(code) for codes in language_id.gram_codes(text, 2) for code in codes] == expected
    assert list(language_id.gram_codes("", 2)) == []


def test_code_lengths_do_not_depend_on_neighbouring_texts(monkeypatch):
    import pandas as pd

    grams = pd.DataFrame({"lang": "a", "gram": [((256 * 512 + 256) * 512 + 256) * 512 + 97, ((256 * 512 + 256) * 512 + 97) * 512 + 98], "n": [9, 9]})
    model = language_id.build_trees(grams, min_count=1)
    texts = ["ab", "", "abab", "b", None, "ba" * 40]
    alone = [model.code_lengths(pa.array([t], pa.string()))[0][0, 0] for t in texts]
    monkeypatch.setattr(language_id, "_CHUNK", 7)
    together = model.code_lengths(pa.array(texts, pa.string()))[0][:, 0]
    assert np.allclose(alone, together, rtol=1e-5)
    assert alone[0] < alone[3] + alone[3]


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = [" ".join(rng.choices(["tree", "Größe", "42", "it's", "\n", "  x"], k=rng.randrange(1, 400))) for _ in range(120)]
    texts += [None, "", "word " * 5000, "one<|endoftext|>two <|endoftext|>"]
    rows = [(i, t, "en", rng.choice(["a", "a", "b", "c", None]), 1, None) for i, t in enumerate(texts)]
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack(
        spark.createDataFrame(rows, DOCS).repartition(5), os.path.join(folder, "byte_bpe_50k"), window=256, lane_tokens=256 * 100
    ).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    found, sequences = {i: 0 for i in ids}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert p.start == found[p.doc_id] and p.ids_crc32 == zlib.crc32(own.tobytes()) and p.doc_tokens == len(ids[p.doc_id])
        found[p.doc_id] += p.length
        sequences.setdefault(p.sequence_id, []).append(p)
    assert found == {i: len(x) for i, x in ids.items()}
    total = sum(found.values())
    share = sum(len(ids[r[0]]) for r in rows if r[3] == "a") / total
    for members in sequences.values():
        members.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in members])
        assert [p.offset for p in members] == [0, *ends[:-1]] and ends[-1] <= 256
        if ends[-1] == 256:
            assert abs(sum(p.length for p in members if p.source == "a") - 256 * share) < 70
    assert len(sequences) <= total / 256 + total / (256 * 100) + 2


def test_a_million_spaces_get_the_ids_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    text = "start" + " " * 1_000_000 + "end"
    rows = packing.tokenize(spark.createDataFrame([(1, text, "en", "a", 1, None)], DOCS), vocabulary, "doc_id", "text", "source").collect()
    expected = Tokenizer.from_file(f"{vocabulary}.json").encode(text, add_special_tokens=False).ids
    assert np.frombuffer(rows[0].ids, np.uint16).tolist() == [*expected, 1]


def test_packing_follows_given_targets():
    windows = packing.MixedWindows()
    for source, share in (("a", 0.75), ("b", 0.25)):
        windows.add(source, share, 0.0, source, 10_000)
    for _ in range(20):
        taken = windows.fill(256)
        assert sum(n for source, _, _, n in taken if source == "a") == 192


QUESTION = "Alice has 3 apples and 4 pears and then she gives 3 apples to Bob so how many of them are left over for her"


@pytest.mark.parametrize(("text", "leaks"), [
    (QUESTION, True),
    ("so: " + QUESTION.replace("3", "17").replace("4", "9").replace("Alice", "Carol") + " and more", True),
    (QUESTION.replace("gives 3", "gives 8"), False),
    ("Alice has no apples", False), ("", False), (None, False),
])
def test_reparameterised_questions_leak(spark, text, leaks):
    docs = spark.createDataFrame([(1, text, "en", "a", 1, "w")], DOCS)
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()] == [(1, 7)] * leaks


@pytest.mark.parametrize(("unit", "leaks"), [("km", True), ("miles", False)])
def test_units_must_be_exchanged_consistently(spark, unit, leaks):
    item = "the old road is 3 km long and the new road which goes over the hill is 4 km long"
    docs = spark.createDataFrame([(1, f"the old road is 3 km long and the new road which goes over the hill is 4 {unit} long", "en", "a", 1, "w")], DOCS)
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert decontamination.find_leaks(docs, items).count() == leaks


@pytest.mark.parametrize("change", [str.upper, str.lower, str.title])
def test_questions_copied_in_another_case_leak(spark, change):
    item = "The Museum in Oslo shows old boats and The Guide says that they are from the north where Leif was born"
    docs = spark.createDataFrame([(1, "so " + change(item), "en", "a", 1, "w")], DOCS)
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()] == [(1, 7)]


def test_items_without_a_telling_window_leak_in_the_same_words(spark):
    items = [(1, "What is the capital of France?"), (2, "1 2 3 4 5 6 7 8 9 10"), (3, QUESTION), (4, "?")]
    texts = ["Q: what is the capital of France", "What is the capital of Spain?", "0 1 2 3 4 5 6 7 8 9 10", "2 3 4 5 6 7 8 9 11 12 13"]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, "w") for i, t in enumerate(texts)], DOCS)
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.matched_windows == r.item_windows} == {(0, 1), (2, 2)}


def test_quality_fences_follow_the_group(spark):
    rng = random.Random(3)

    def text(symbols):
        return " ".join(f"{rng.randrange(10**6):06d}" + "#" * symbols for _ in range(40))

    rows = [(i, text(3), "en", "code", 1, None) for i in range(30)] + [(100 + i, text(0), "en", "prose", 1, None) for i in range(30)]
    rows += [(200, text(3), "en", "prose", 1, None), (201, "same words again and again here now " * 9, None, None, 1, None)]
    rows += [(202, None, "en", "prose", 1, None), (203, "few words", "en", "prose", 1, None)]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, DOCS), least_group=20).collect()}
    assert {i for i, r in got.items() if not r.kept} == {200, 201, 202, 203}
    assert (got[201].n_words, got[201].n_repeat_words, got[201].base_failed) == (63, 63, True)
    assert (got[0].n_symbols, got[0].word_chars, got[202].n_words) == (120, 360, 0)
    assert quality.judge_quality(spark.createDataFrame([], DOCS)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)

    def text(toxic):
        words = [rng.choice(["tree", "house", "river", "cloud", "walk", "see"]) for _ in range(40)]
        return " ".join([*words, *(["you", "idiot", "grumpf"] * 2 if toxic else [])])

    rows = [(i, text(i % 3 == 0), "en", "a", 1, None) for i in range(240)]
    docs = spark.createDataFrame([*rows, (999, None, None, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(180)] + [(None, 1), (181, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert "grumpf" in model.learnt
    scores = {r.doc_id: r.score for r in toxicity.score(model, docs, {"doc_id": F.col("doc_id")}).collect()}
    assert len(scores) == 241 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(180, 240)) and scores[999] < 0.5
    untaught = toxicity.train(docs, labels.where("toxic = 0"))
    assert {r.score for r in toxicity.score(untaught, docs, {"doc_id": F.col("doc_id")}).collect()} == {0.0}


def test_licenses_match_in_equivalent_spellings(spark):
    mit = dict(license_scan.TEXTS)["MIT"]
    texts = ["Copyright (c) 2001 Somebody\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence"), "Some text\n* released under the MIT licence!\nmore", mit[:-9], None, ""]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, None) for i, t in enumerate(texts)], DOCS)
    found = license_scan.find_licenses(docs, license_scan.known_licenses(spark)).collect()
    assert sorted((r.doc_id, r.part, r.license_id, r.n) for r in found) == [(0, "document", "MIT", 1), (1, "line", "MIT", 1)]


@pytest.mark.parametrize("width", [60, 78, 100])
def test_whole_licenses_match_however_their_lines_wrap(spark, width):
    texts = [*license_scan.TEXTS, *license_scan.stored_texts()]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"} < {t[0] for t in texts}
    wrapped = ["\n\n".join(textwrap.fill(part, width) for part in text.split("\n\n")) for _, text in texts]
    kept = [i for i, (_, text) in enumerate(texts) if not re.search(r"opyright (\([Cc]\)|\[)", text)]
    docs = spark.createDataFrame([(i, "Copyright 2001 Some Body\n\n" + wrapped[i], "en", "a", 1, None) for i in kept], DOCS)
    found = license_scan.find_licenses(docs, license_scan.known_licenses(spark)).where("part = 'document'").collect()
    assert {(r.doc_id, r.license_id) for r in found} == {(i, texts[i][0]) for i in kept}


def test_preference_pairs_share_their_prompt_once(spark):
    q, a, b, more = ("user", "Q?"), ("assistant", "A."), ("assistant", "B."), ("user", None)
    pairs = spark.createDataFrame(
        [(1, [q, a, q, a], [q, a, q, b]), (2, [q], [q]), (3, [a], [q, b]), (4, None, [q]), (5, [more, a], [more, b, more])],
        "id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>",
    )
    got = {r.id: r for r in preferences.format_preferences(pairs).collect()}
    assert got[1].prompt == "<|user|>\nQ?<|end|>\n<|assistant|>\nA.<|end|>\n<|user|>\nQ?<|end|>\n"
    assert [tuple(s) for s in got[1].chosen] == [("<|assistant|>\n", False), ("A.<|end|>\n", True)]
    assert [tuple(s) for s in got[1].rejected] == [("<|assistant|>\n", False), ("B.<|end|>\n", True)]
    assert got[2].chosen == got[2].rejected == [] and got[3].prompt == got[4].prompt == ""
    assert [s.trained for s in got[5].rejected] == [False, True, False, False]


def test_conversations_are_gathered_in_order(spark):
    turns = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "x"), (2, None, None, None)]
    got = preferences.gather_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got.collect()} == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}
