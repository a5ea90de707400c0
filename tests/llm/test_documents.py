"""Corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from engagekit.llm import components, line_dedup, patience, repeated_text, simhash
from engagekit.llm.bk_tree import linked_to

SCHEMA = "doc_id long, text string, lang string, source string, id string, kept int"


def documents(spark, texts, ids=None):
    """Rows with the given texts; the other columns have names that operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "a", None, 1) for i, t in zip(ids, texts)], SCHEMA)


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_linked_points_equal_all_pairs():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 3)).astype(np.uint64)
    points = np.unique(centres[rng.integers(0, 12, 400)] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    shard = np.sort(rng.integers(0, 3, len(points)))
    near = (np.bitwise_count(points[:, None] ^ points) <= 2) & (shard[:, None] == shard)
    expected = np.arange(len(points))
    while True:
        lower = np.where(near, expected, len(points)).min(axis=1)
        if (lower == expected).all():
            break
        expected = lower
    assert (linked_to(points, shard, 2) == expected).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, 3), (3, 5)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 130)} | {5: 3}


def test_documents_without_an_id_outlast_near_duplicates(spark):
    text = sentence(random.Random(10), 60)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(spark, [text, text, "something else"], [1, 2, None]), "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, text), (None, "something else")}


def majority_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    rng = random.Random(1)
    long_text = sentence(rng, 3000)
    texts = [long_text, None, "", long_text + " end", "One", "one", " \t\n", sentence(rng, 50), "É a b", long_text]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = [majority_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    for i, p in enumerate(prints):
        assert got[i].component_id == min(j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2)
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_patience_blocks_are_equal_ordered_and_complete():
    rng = random.Random(2)
    for _ in range(200):
        a = [rng.randrange(12) for _ in range(rng.randrange(15))]
        b = [rng.randrange(12) for _ in range(rng.randrange(15))]
        at_a = at_b = 0
        for i, j, n in patience.common_blocks(a, b):
            assert i >= at_a and j >= at_b and a[i : i + n] == b[j : j + n]
            at_a, at_b = i + n, j + n
    assert patience.common_blocks(list("abcXdef"), list("abcYdef")) == [(0, 0, 3), (4, 4, 3)]


def test_shared_lines_leave_the_later_document(spark):
    rng = random.Random(3)
    lines = [sentence(rng, 20) for _ in range(8)]
    own = sentence(rng, 20)
    texts = ["\n".join(lines), "\n".join([own, *lines[2:5], "short"]), None, "", "short\nshort", "\n".join(lines), own[:50]]
    rows = documents(spark, texts + ["\n".join(lines)], [*range(7), None])
    got = line_dedup.remove_shared_lines(rows).select("document.*", "n_removed_lines").orderBy("doc_id").collect()
    assert set(rows.columns) < set(got[0].asDict())
    by_id = {r.doc_id: (r.text, r.n_removed_lines) for r in got}
    assert by_id == {
        0: (texts[0], 0), 1: (f"{own}\nshort", 3), 2: (None, 0), 3: ("", 0), 4: (texts[4], 0), 5: ("", 8), 6: (texts[6], 0),
        None: (texts[0], 0),
    }


def lines_left(texts, block_chars=line_dedup.BLOCK_CHARS):
    """Every pair of documents and every pair of places compared."""
    split = [[line.strip() for line in text.split("\n")] for text in texts]
    out = []
    for k, own in enumerate(split):
        gone = set()
        for earlier in split[:k]:
            for i in range(len(own)):
                for j in range(len(earlier)):
                    n = 0
                    while i + n < len(own) and j + n < len(earlier) and own[i + n] == earlier[j + n]:
                        n += 1
                    if sum(map(len, own[i : i + n])) >= block_chars:
                        gone.update(range(i, i + n))
        out.append(([line for i, line in enumerate(texts[k].split("\n")) if i not in gone], len(gone)))
    return [("\n".join(lines), n) for lines, n in out]


def removed(spark, texts):
    got = line_dedup.remove_shared_lines(documents(spark, texts)).orderBy("document.doc_id").collect()
    return [(r.document.text, r.n_removed_lines) for r in got]


def test_shared_blocks_equal_brute_force(spark):
    rng = random.Random(6)
    pool = ["", "", *(sentence(rng, n) for n in (1, 2, 3, 5, 8, 12, 30))]
    passages = [[rng.choice(pool) for _ in range(rng.randrange(2, 12))] for _ in range(8)]
    texts = ["\n".join(sum((rng.choice(passages)[rng.randrange(3) :] for _ in range(3)), [sentence(rng, 4)])) for _ in range(60)]
    assert removed(spark, texts) == lines_left(texts)


def test_later_documents_align_with_the_one_they_overlap_most(spark):
    lines = [f"line {i} of a text made up for this test" for i in range(40)]
    frequent = "a line that every document has"
    texts = [lines[:20], lines[20:], [*lines[:3], *lines[22:40]], ["of its own"]]
    texts += [[f"filler {i}"] for i in range(line_dedup.RARE_HOLDERS)]
    docs = documents(spark, ["\n".join([frequent, *t]) for t in texts])
    pairs = line_dedup.overlapping_documents(line_dedup._sequences(docs, "doc_id", "text")).collect()
    assert [(r.id, r.partner.id) for r in pairs] == [(2, 1)]


def test_aligned_blocks_have_enough_characters():
    a, b, chars = np.array([1, 2, 3, 9, 5]), np.array([1, 2, 3, 8, 5]), np.full(5, 40)
    assert line_dedup.aligned_blocks(a, chars, b, 100) == [(0, 3)]
    assert line_dedup.aligned_blocks(a, chars, None, 100) == []


def test_no_documents_share_no_lines(spark):
    assert line_dedup.remove_shared_lines(documents(spark, [])).count() == 0


def test_copy_goes_though_each_line_occurs_first_elsewhere(spark):
    rng = random.Random(7)
    a, b, c = (sentence(rng, 12) for _ in range(3))
    whole = "\n".join([a, b, c])
    assert removed(spark, [f"{a}\nx", f"{b}\ny", f"{c}\nz", whole, whole])[3:] == [(whole, 0), ("", 3)]


def test_passage_goes_though_it_repeats_in_either_document(spark):
    passage = sentence(random.Random(11), 60)
    twice, once = f"x\n{passage}\ny\n{passage}\nz", f"u\n{passage}\nv"
    assert removed(spark, [once, twice])[1] == ("x\ny\nz", 2)
    assert removed(spark, [twice, once])[1] == ("u\nv", 1)


def test_copy_in_short_lines_goes(spark):
    verse = "\n".join(sentence(random.Random(8), 4) for _ in range(12))
    assert removed(spark, [verse, verse]) == [(verse, 0), ("", 12)]


def expected_cuts(texts, length=repeated_text.LENGTH):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        out.append((len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_text_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    passages = [sentence(rng, rng.randrange(15, 60), 30) for _ in range(5)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, "é" * 120]
    for _ in range(40):
        parts = [rng.choice(passages)[rng.randrange(20) :] if rng.random() < 0.5 else sentence(rng, 12, 500) for _ in range(4)]
        texts.append(" ".join(parts))
    got = repeated_text.remove_repeated_text(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == expected_cuts(texts)


def test_repeated_text_with_repeated_rows_and_null_ids(spark):
    text = sentence(random.Random(4), 60)
    got = repeated_text.remove_repeated_text(documents(spark, [text] * 4, [1, 1, None, 2]))
    assert sorted((r.doc_id or 0, r.n_removed) for r in got.collect()) == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert repeated_text.remove_repeated_text(documents(spark, [])).agg(F.count("*")).first()[0] == 0
