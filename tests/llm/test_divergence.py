"""Divergence of sources against a plain recount, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from engagekit.llm import divergence

DOCS = "doc_id long, text string, lang string, source string, term string, n int"


def plain_audit(rows, least_docs, top):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = []
    for lang, docs in in_docs.items():
        kept = [t for t, n in docs.items() if n >= least_docs]
        sources = [s for other, s in counts if other == lang]
        of_lang = sum((counts[lang, s] for s in sources), Counter())

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(of_lang)
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms, key=lambda r: (-r[0], r[1].encode()))[:top])):
                ranked = sorted(items, key=lambda r: (-r[0], r[1].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize(("seed", "few_sources"), [(1, 1000), (2, 0)])
def test_audit_equals_a_plain_recount(spark, monkeypatch, seed, few_sources):
    monkeypatch.setattr(divergence, "_FEW_SOURCES", few_sources)
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("Wort", "é", "nu", "日本", "zz", "Ka") for b in "abcdefghijk"] + ["x1y", "don't", "A-B"]
    rows = []
    for _ in range(300):
        source = rng.choice(["a", "a", "a", "b", "ü", "c", None])
        own = rng.sample(words, 12) if source == "a" else words
        rows.append((" ".join(rng.choices(own, k=rng.randrange(30))), rng.choice(["en", "en", "de", None]), source))
    rows += [(None, "en", "silent"), ("", "xx", "only"), ("rare", "xx", "other"), ("rare rare", "yy", "one"), *rows[:9] * 3]
    docs = spark.createDataFrame([(i, *r, None, 1) for i, r in enumerate(rows)], DOCS).repartition(4)
    got = sorted(tuple(r) for r in divergence.audit_sources(docs, top=7).collect())
    assert got == plain_audit(rows, 3, 7)
    assert divergence.audit_sources(docs.where("doc_id < 0")).count() == 0


def test_skyband_keeps_what_fewer_dominate(spark):
    rng = random.Random(3)
    rows = sorted({(rng.choice("ab"), f"t{rng.randrange(10**6):06d}"): (rng.randrange(30), rng.randrange(60)) for _ in range(2500)}.items())
    table = spark.createDataFrame([("en", s, t, n, m) for (s, t), (n, m) in rows], "lang string, source string, term string, n long, lang_n long")
    got = {(r.source, r.term) for r in divergence._skyband(table.coalesce(1).sortWithinPartitions("lang", "source", "term"), 5).collect()}
    expected = set()
    for (s, t), (n, m) in rows:
        if sum(s == s2 and t2 < t and n2 >= n and m2 <= m for (s2, t2), (n2, m2) in rows) < 5:
            expected.add((s, t))
    assert got == expected and len(got) < len(rows) / 3
