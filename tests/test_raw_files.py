"""Raw TSV and CSV readers: verbatim fields, only empty is null, declared columns."""

from __future__ import annotations

import pytest

from engagekit.sources.raw_files import read_behaviors_tsv, read_news_tsv


def test_news_tsv_fields_are_verbatim(spark, tmp_path):
    # Made-up catalogue lines: a leading quote, an NA word and an empty abstract.
    lines = [
        'N1\tnews\tworld\t"Quoted" start\tNA\thttp://x/1\t[]\t[]',
        "N2\tsports\t\tPlain title\t\thttp://x/2\t[]\t[]",
    ]
    (tmp_path / "train.tsv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "test.tsv").write_text("N1\tnews\tworld\tOther\tabs\thttp://x/1\t[]\t[]\n", encoding="utf-8")
    df = read_news_tsv(spark, {"train": str(tmp_path / "train.tsv"), "test": str(tmp_path / "test.tsv")})
    rows = {(r.split, r.news_id): r for r in df.collect()}
    assert rows[("train", "N1")].title == '"Quoted" start' and rows[("train", "N1")].abstract == "NA"
    assert rows[("train", "N2")].subcategory is None and rows[("train", "N2")].abstract is None
    assert rows[("test", "N1")].title == "Other"
    assert df.columns[:2] == ["news_id", "split"] and len(df.columns) == 9


def test_behaviors_tsv(spark, tmp_path):
    (tmp_path / "b.tsv").write_text("7\tU1\t3/2/2026 9:05:00 AM\t\tN1-1 N2-0\n", encoding="utf-8")
    row = read_behaviors_tsv(spark, {"val": str(tmp_path / "b.tsv")}).first()
    assert (row.impression_id, row.history, row.impressions, row.split) == (7, None, "N1-1 N2-0", "val")
