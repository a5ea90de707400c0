"""Licence scan by canonical digests.

A text and a known licence that differ only in case, punctuation, spacing,
copyright lines or equivalent spellings have the same canonical form, so whole
texts are matched by one hash join of digests.  Documents are looked up as a
whole and line by line, which finds both licence files and licence notices.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.session import materialize

#: Spellings that count as the same, as (variant, canonical) in lower case.
SPELLINGS = (
    ("licence", "license"), ("sub-license", "sublicense"), ("non-infringement", "noninfringement"),
    ("acknowledgement", "acknowledgment"), ("favour", "favor"), ("organisation", "organization"),
    ("merchantibility", "merchantability"), ("per cent", "percent"),
)
#: Words after "copyright" at the start of a line that belong to a licence's own sentences, wherever they wrap.
_PROSE = (
    "also|and|are|disclaimer|doctrines|holders?|if|interests?|in|is|laws?|licenses?|like|line|notices?|on|or|owners?|ownership"
    "|patent|permission|rights?|statement|status|the software|those|to|treaty"
)
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n]*(?:copyright\b(?![^\p{L}\n(©]*(?:" + _PROSE + r")\b)(?=.*[\p{L}\p{N}©])"
    r"|\(c\)(?! (?:you|under)\b)|©|all rights reserved).*$"
)

#: One-line notices by the licence they name.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Whole licence texts without their copyright lines.
TEXTS = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
{_WARRANTY}"""),
    ("0BSD", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.
{_WARRANTY}"""),
)


def stored_texts() -> list[tuple[str, str]]:
    """(licence, text) of the data file: whole licences, some in several usual forms."""
    lines = Path(__file__).with_name("license_texts.jsonl").read_text(encoding="utf-8").splitlines()
    return [(row["license_id"], row["text"]) for row in map(json.loads, lines)]


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form: lower-case words parted by single spaces; lines without a word are left out."""
    plain = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    for variant, canonical in SPELLINGS:
        plain = F.replace(plain, F.lit(variant), F.lit(canonical))
    lines = F.split(F.regexp_replace(plain, r"[^\p{L}\p{M}\p{N}\n]+", " "), "\n")
    return F.filter(F.transform(lines, lambda line: F.btrim(line)), lambda line: line != "")


def digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def known_licenses(spark, licenses=None) -> DataFrame:
    """(license_id, digest) of the given (licence, text) pairs, or of all notices and texts that are known here."""
    licenses = [*NOTICES, *TEXTS, *stored_texts()] if licenses is None else list(licenses)
    rows = spark.createDataFrame(licenses, "license_id string, text string")
    return rows.select("license_id", digest(F.array_join(canonical_lines(F.col("text")), " ")).alias("digest")).distinct()


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, part, license_id, n): known licences that a document is ('document') or has as a line ('line').

    ``n`` counts the lines.  Null and empty texts match nothing; repeated rows
    of one id are counted together.
    """
    lines = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("lines"))
    whole = F.struct(F.lit("document").alias("part"), digest(F.array_join("lines", " ")).alias("digest"))
    each = F.transform("lines", lambda line: F.struct(F.lit("line").alias("part"), digest(line).alias("digest")))
    parts = lines.where(F.size("lines") > 0).select("id", F.explode(F.concat(F.array(whole), each)).alias("p")).select("id", "p.*")
    found = parts.join(materialize(known, "known-licenses"), "digest")
    return found.groupBy(F.col("id").alias(id_col), "part", "license_id").agg(F.count("*").alias("n"))
