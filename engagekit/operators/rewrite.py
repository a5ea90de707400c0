"""Headline rewrites for whole tables: category mapping, candidate generation
and cleaning, scoring, choice of the best, quality measures and verdicts.

Candidates of one headline live in an array on the headline's own row, so
generating, scoring and choosing are row-local expressions: no shuffle, no
Python, and a hot headline cannot skew anything.  Only the summaries group.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions import text as X
from engagekit.functions.scoring import stand_in_ctr
from engagekit.operators.ordering import running_totals
from engagekit.session import materialize

# User-facing categories mapped to the model's categories; anything else is news.
CATEGORY_MAP = {
    "business": "finance",
    "food": "foodanddrink",
    "culture": "entertainment",
    "technology": "news",
    "science": "news",
    "politics": "news",
    "news": "news",
    "sports": "sports",
    "health": "health",
    "lifestyle": "lifestyle",
    "entertainment": "entertainment",
    "travel": "travel",
}
FALLBACK_CATEGORY = "news"

# Rewrite strategy of candidates 1-4, by position.
STRATEGIES = ["comprehensive", "engagement", "readability", "structure"]
MAX_CANDIDATES = 4

# Reader personas and their keywords, in tie order.
PERSONAS = [
    ("sports_fans", ["sport", "game", "team", "player", "match"]),
    ("business_readers", ["business", "market", "company", "economy", "finance"]),
    ("general_news", ["news", "politics", "world", "society"]),
    ("lifestyle", ["health", "lifestyle", "food", "travel", "entertainment"]),
]

Scorer = Callable[[Column], Column]
Generator = Callable[[DataFrame], DataFrame]


def map_category(col: Column) -> Column:
    """Exact lookup (case and spaces matter); unknown, empty or null -> news."""
    mapping = F.create_map(*[F.lit(x) for kv in CATEGORY_MAP.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col), F.lit(FALLBACK_CATEGORY))


def template_candidates(h: Column) -> Column:
    """Template rewrites of a trimmed headline: array of struct(pos, text).

    0 the headline, 1 'Update: ' + h, 2 h + '?', 3 its first 8 words,
    4 '5 facts: ' + its first 6 words.  Rewrites equal to h are dropped.
    """
    cands = F.array(
        F.struct(F.lit(0).alias("pos"), h.alias("text")),
        F.struct(F.lit(1).alias("pos"), F.concat(F.lit("Update: "), h).alias("text")),
        F.struct(F.lit(2).alias("pos"), F.concat(h, F.lit("?")).alias("text")),
        F.struct(F.lit(3).alias("pos"), X.first_words(h, 8).alias("text")),
        F.struct(F.lit(4).alias("pos"), F.concat(F.lit("5 facts: "), X.first_words(h, 6)).alias("text")),
    )
    return F.filter(cands, lambda c: (c["pos"] == 0) | (c["text"] != h))


def propose_candidates(headlines: DataFrame, generator: Generator | None = None) -> DataFrame:
    """Alternatives for each headline: news_id, pos, candidate; the headline itself is pos 0.

    ``headlines`` has one row per ``news_id`` with its ``headline``; white space
    around it goes, and null reads as empty.  Without a ``generator`` the
    template rewrites are proposed, and none for an empty headline.  A
    generator takes the table and returns ``news_id`` and raw ``response``
    texts, which are cleaned as stored responses are; of several responses to
    one headline the first in text order counts.  Its responses are written
    before use, so they are generated once.
    """
    rows = headlines.select("news_id", X.trim_ws(F.coalesce("headline", F.lit(""))).alias("headline"))
    if generator is None:
        proposed = template_candidates(F.col("headline"))
        kept = F.filter(proposed, lambda c: (c["pos"] == 0) | (F.col("headline") != ""))
        return rows.select("news_id", F.inline(kept)).withColumnRenamed("text", "candidate")
    rows = materialize(rows, "headlines")
    responses = materialize(generator(rows).select("news_id", "response"), "responses")
    first = responses.groupBy("news_id").agg(F.min("response").alias("response"))
    others = F.filter(clean_lines(F.col("response")), lambda c: c["candidate"] != F.col("headline"))
    itself = F.array(F.struct(F.lit(0).alias("pos"), F.col("headline").alias("candidate")))
    return rows.join(first, "news_id", "left").select("news_id", F.inline(F.concat(itself, others)))


def refine_headlines(
    articles: DataFrame, score: Callable[[DataFrame], DataFrame], path: str, generator: Generator | None = None,
    rounds: int = 3, least_gain: float = 0.001,
) -> DataFrame:
    """Rewrite headlines in up to ``rounds`` rounds: news_id, round, headline, est_ctr, chosen.

    ``articles`` has one row per news_id with title, abstract and category.
    ``score`` adds ``estimated_ctr`` to such rows.  Every round asks for alternatives to
    the headline that won the round before, and keeps the best of them.  The
    second round takes articles that gained more than ``least_gain`` in the
    first, and a later one those that gained anything in the one before it.  All alternatives
    are stored with their estimates in ``<path>/round=<n>``.
    """
    spark = articles.sparkSession
    stay = ["abstract", "category"]

    def store(rows: DataFrame, number: int) -> DataFrame:
        scored = score(rows.select("news_id", "pos", "title", *stay))
        scored.select("news_id", "pos", F.col("title").alias("headline"), F.col("estimated_ctr").alias("est_ctr")).write.parquet(
            f"{path}/round={number}"
        )
        written = spark.read.parquet(f"{path}/round={number}")
        # The earliest of equally good alternatives counts.
        best = F.max_by(F.struct("headline", "est_ctr"), F.struct("est_ctr", -F.col("pos")))
        return written.groupBy("news_id").agg(best.alias("best")).select("news_id", "best.*", F.lit(number).alias("round"))

    title = X.trim_ws(F.coalesce("title", F.lit("")))
    entering = store(articles.withColumns({"title": title, "pos": F.lit(0)}), 0)
    won = [entering]
    for number in range(1, rounds + 1):
        alternatives = propose_candidates(entering.select("news_id", "headline"), generator).where("pos > 0")
        texts = alternatives.withColumnRenamed("candidate", "title").join(articles.select("news_id", *stay), "news_id")
        found = store(texts, number)
        won.append(found)
        before = entering.select("news_id", F.col("est_ctr").alias("before"))
        gain = F.col("est_ctr") - F.col("before")
        entering = materialize(found.join(before, "news_id").where(gain > (least_gain if number == 1 else 0)).drop("before"), "next-round")
        if entering.isEmpty():
            break
    every = reduce(DataFrame.unionByName, won)
    first_best = every.groupBy("news_id").agg(F.max_by("round", F.struct("est_ctr", -F.col("round"))).alias("chosen"))
    return every.join(first_best, "news_id").select(
        "news_id", "round", "headline", "est_ctr", (F.col("round") == F.col("chosen")).alias("chosen")
    )


def choose_best(cands: Column, scorer: Scorer = stand_in_ctr) -> Column:
    """The best of an array of struct(pos, text): highest score, lowest pos on ties.

    Returns struct(score, neg_pos, pos, text); ``array_max`` of the scored
    structs orders by score first and by the negated position second.
    """
    scored = F.transform(
        cands,
        lambda c: F.struct(scorer(c["text"]).alias("score"), (-c["pos"]).alias("neg_pos"), c["pos"].alias("pos"), c["text"].alias("text")),
    )
    return F.array_max(scored)


def optimize_headlines(batch: DataFrame, scorer: Scorer = stand_in_ctr) -> DataFrame:
    """Best template rewrite per usable headline with both estimated CTRs.

    ``batch`` is the output of ``read_headline_batch``.
    """
    usable = batch.where(F.col("usable"))
    h = X.trim_ws(F.col("headline"))
    best = choose_best(template_candidates(h), scorer)
    scored = usable.select(
        "upload_id",
        "line_no",
        h.alias("headline"),
        map_category(F.col("category_in")).alias("category"),
        best["text"].alias("best_headline"),
        scorer(h).alias("original_ctr"),
        best["score"].alias("best_ctr"),
        best["pos"].alias("best_pos"),
    )
    return scored.withColumn(
        "change_percent", (F.col("best_ctr") - F.col("original_ctr")) / F.col("original_ctr") * 100.0
    )


def rank_headlines(batch: DataFrame, scorer: Scorer = stand_in_ctr) -> DataFrame:
    """Rank usable headlines within each upload of 2+ of them; winner and runner-up.

    rank = (rows of the upload with a higher score) + (place among the rows
    with the same score, by line_no).  Both terms are bucketed running totals
    (``operators.ordering``), so an upload, or one score within it, holding a
    third of all rows is still ranked by many tasks.
    """
    usable = batch.where(F.col("usable")).select(
        "upload_id", "line_no", scorer(X.trim_ws(F.col("headline"))).alias("est_ctr")
    )
    per_score = usable.groupBy("upload_id", "est_ctr").agg(F.count(F.lit(1)).alias("_n"))
    above = running_totals(per_score, "est_ctr", ["_n"], ["upload_id"], descending=True).select(
        "upload_id", "est_ctr", (F.col("cum__n") - F.col("_n")).alias("_above"), F.col("tot__n").alias("_size")
    )
    within = running_totals(usable.withColumn("_one", F.lit(1)), "line_no", ["_one"], ["upload_id", "est_ctr"])
    ranked = within.join(above, ["upload_id", "est_ctr"]).withColumn(
        "rank", (F.col("_above") + F.col("cum__one")).cast("int")
    )
    role = F.when(F.col("rank") == 1, "winner").when(F.col("rank") == 2, "runner_up")
    return ranked.where(F.col("_size") >= 2).select("upload_id", "line_no", "est_ctr", "rank", role.alias("role"))


def change_verdict(results: DataFrame) -> DataFrame:
    """optimized / alternative / current, and a gain tier, per batch result."""
    changed = F.col("best_headline") != F.col("headline")
    sim = F.coalesce(X.jaccard(X.lower_word_set(F.col("headline")), X.lower_word_set(F.col("best_headline"))), F.lit(1.0))
    change = F.col("change_percent")
    verdict = (
        F.when(changed & (change > 1) & (sim < 0.8), "optimized").when(changed, "alternative").otherwise("current")
    )
    tier = (
        F.when(change > 5, "excellent").when(change > 2, "good").when(change > 0.5, "modest").when(change > -0.5, "neutral").otherwise("worse")
    )
    return results.select("upload_id", "line_no", verdict.alias("verdict"), tier.alias("tier"))


def headline_tips(results: DataFrame, max_tips: int = 3) -> DataFrame:
    """Up to three writing tips when the best rewrite gains less than 2%."""
    h = F.col("headline")
    words = X.word_count(h)
    tips = F.array(
        F.when(~h.rlike(r"\p{Nd}"), F.lit("add_number")),
        F.when(~h.contains("?"), F.lit("add_question")),
        F.when(X.char_length(h) > 75, F.lit("shorten")),
        F.when((words < 6) | (words > 15), F.lit("word_count")),
        F.when(X.reading_ease(h) < 50, F.lit("simplify")),
        F.when(F.col("original_ctr") < 0.03, F.lit("hook")),
        F.when(F.col("original_ctr") < 0.03, F.lit("emotion")),
    )
    chosen = F.slice(F.array_compact(tips), 1, max_tips)
    empty = F.array().cast("array<string>")
    return results.select(
        "upload_id", "line_no", F.when(F.col("change_percent") >= 2, empty).otherwise(chosen).alias("tips")
    )


def batch_summary(results: DataFrame) -> DataFrame:
    return results.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("change_percent") > 0).alias("improved"),
        F.avg("change_percent").alias("mean_change"),
        F.max("change_percent").alias("best_change"),
    )


def format_results(results: DataFrame) -> DataFrame:
    """CTRs as percentages with 2 decimals and change signed with 1 decimal.

    ``round`` rounds the decimal value half away from zero; a fixed-scale
    decimal prints exactly that many places; the plus sign is added by hand.
    """

    def pct(c: Column, places: int) -> Column:
        return F.round(c, places).cast(f"decimal(38,{places})").cast("string")

    change = F.round(F.col("change_percent"), 1)
    sign = F.when(change >= 0, F.lit("+")).otherwise(F.lit(""))
    return results.select(
        "upload_id",
        "line_no",
        "headline",
        "best_headline",
        F.concat(pct(F.col("original_ctr") * 100, 2), F.lit("%")).alias("original_pct"),
        F.concat(pct(F.col("best_ctr") * 100, 2), F.lit("%")).alias("best_pct"),
        F.concat(sign, pct(F.col("change_percent"), 1), F.lit("%")).alias("change"),
    )


# ---------------------------------------------------------------- generator output

_LINE_BREAK = r"\r\n|\n|\r"
_NUMBERING = f"^[0-9]+[.)][{X.WS}]*"
_EDGE_QUOTES = "^[\"“”']+|[\"“”']+$"


def clean_lines(response: Column) -> Column:
    """Candidate lines of one raw response: array of struct(pos, candidate), at most four.

    Each line is trimmed, loses leading ``1.`` / ``1)`` numbering, is trimmed,
    loses straight or curly double quotes and straight single quotes at both
    ends, and is trimmed again; empty lines drop.
    """
    lines = F.split(F.coalesce(response, F.lit("")), _LINE_BREAK)

    def clean(line: Column) -> Column:
        step = X.trim_ws(line)
        step = X.trim_ws(F.regexp_replace(step, _NUMBERING, ""))
        return X.trim_ws(F.regexp_replace(step, _EDGE_QUOTES, ""))

    kept = F.slice(F.filter(F.transform(lines, clean), lambda s: s != ""), 1, MAX_CANDIDATES)
    return F.transform(kept, lambda s, i: F.struct((i + 1).alias("pos"), s.alias("candidate")))


def clean_candidates(responses: DataFrame) -> DataFrame:
    """One row per cleaned candidate: request_id, pos (1-4), candidate."""
    return responses.select("request_id", F.inline(clean_lines(F.col("response"))))


def original_titles(news: DataFrame) -> DataFrame:
    """The title of each article from its first row by split train, val, test.

    An aggregate with ``min_by``, so it combines map-side.
    """
    priority = F.when(F.col("split") == "train", 0).when(F.col("split") == "val", 1).otherwise(2)
    return news.groupBy("news_id").agg(F.min_by(F.col("title"), priority).alias("original"))


def request_candidates(responses: DataFrame, originals: DataFrame) -> DataFrame:
    """Per request: the original title and the cleaned candidates (array of struct(pos, candidate))."""
    return responses.join(originals, "news_id", "left").select(
        "request_id", "news_id", "layer", "original", clean_lines(F.col("response")).alias("cands")
    )


def assign_strategies(requests: DataFrame) -> DataFrame:
    """Label candidates by position; a request without candidates keeps its original at pos 0."""
    fallback = F.array(F.struct(F.lit(0).alias("pos"), F.col("original").alias("candidate")))
    rows = requests.select(
        "request_id", "news_id", "original", F.inline(F.when(F.size("cands") > 0, F.col("cands")).otherwise(fallback))
    )
    names = F.array(*[F.lit(s) for s in STRATEGIES])
    strategy = F.when(F.col("pos") == 0, F.lit(STRATEGIES[0])).otherwise(F.element_at(names, F.col("pos")))
    return rows.withColumn("strategy", strategy)


def best_candidate(requests: DataFrame, scorer: Scorer = stand_in_ctr) -> DataFrame:
    """Per request the best of the original (pos 0) and its differing candidates."""
    original = F.coalesce(F.col("original"), F.lit(""))
    cands = F.concat(
        F.array(F.struct(F.lit(0).alias("pos"), original.alias("text"))),
        F.transform(
            F.filter(F.col("cands"), lambda c: c["candidate"] != original),
            lambda c: F.struct(c["pos"].alias("pos"), c["candidate"].alias("text")),
        ),
    )
    best = choose_best(cands, scorer)
    out = requests.select(
        "request_id",
        "news_id",
        best["pos"].alias("best_pos"),
        best["text"].alias("best"),
        scorer(original).alias("original_ctr"),
        best["score"].alias("best_ctr"),
    )
    gain = F.col("best_ctr") - F.col("original_ctr")
    return out.withColumns(
        {
            "gain": gain,
            "gain_percent": F.when(F.col("original_ctr") > 0, gain / F.col("original_ctr") * 100.0).otherwise(F.lit(0.0)),
        }
    )


def quality_columns(original: Column, candidate: Column) -> dict[str, Column]:
    """Similarity, ease change, heuristic gain and overall quality of a rewrite."""
    o_words = X.word_count(original)
    c_words = X.word_count(candidate)
    shared = F.size(F.array_intersect(X.lower_word_set(original), X.lower_word_set(candidate)))
    both_empty = (o_words == 0) & (c_words == 0)
    sim = F.when(both_empty, F.lit(0.5)).otherwise(shared / F.greatest(o_words, c_words))
    d_ease = X.reading_ease(candidate) - X.reading_ease(original)
    d_words = c_words - o_words
    gain = F.greatest(F.lit(0.0), d_ease / 100.0 * 0.01 - F.abs(d_words) * 0.002)

    def clip01(c: Column) -> Column:
        return F.least(F.lit(1.0), F.greatest(F.lit(0.0), c))

    quality = F.lit(0.4) * F.least(F.lit(1.0), sim) + F.lit(0.3) * clip01(d_ease / 20.0) + F.lit(0.3) * clip01(gain * 100.0)
    return {
        "sim": sim.cast("double"),
        "d_ease": d_ease,
        "d_words": d_words,
        "gain": gain,
        "quality": F.when(both_empty, F.lit(0.5)).otherwise(quality),
    }


def rewrite_rows(requests: DataFrame, scorer: Scorer = stand_in_ctr) -> DataFrame:
    """Changed candidates (pos >= 1, differing from the original) with quality and model gain."""
    labelled = assign_strategies(requests).where(
        (F.col("pos") >= 1) & ~F.col("candidate").eqNullSafe(F.col("original"))
    )
    original = F.coalesce(F.col("original"), F.lit(""))
    q = quality_columns(original, F.col("candidate"))
    return labelled.select(
        "request_id",
        "news_id",
        "pos",
        "strategy",
        "original",
        "candidate",
        *[c.alias(n) for n, c in q.items()],
        scorer(original).alias("original_ctr"),
        scorer(F.col("candidate")).alias("candidate_ctr"),
    ).withColumn("model_gain", F.col("candidate_ctr") - F.col("original_ctr"))


def rewrite_summary(rows: DataFrame, similar: float = 0.85) -> DataFrame:
    key = F.struct(F.col("model_gain"), F.negative("request_id"), F.negative("pos"))
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("request_id").alias("originals"),
        F.countDistinct("strategy").alias("strategies"),
        F.avg("quality").alias("mean_quality"),
        F.avg("d_ease").alias("mean_d_ease"),
        F.avg("gain").alias("mean_gain"),
        F.avg("model_gain").alias("mean_model_gain"),
        F.avg((F.col("sim") >= similar).cast("double")).alias("similar_share"),
        F.count_if(F.col("model_gain") > 0).alias("gains"),
        F.count_if(F.col("model_gain") < 0).alias("losses"),
        F.max("model_gain").alias("best_gain"),
        F.max_by("strategy", key).alias("best_strategy"),
    )


def strategy_performance(rows: DataFrame) -> DataFrame:
    return rows.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("quality").alias("mean_quality"),
        F.avg("d_ease").alias("mean_d_ease"),
        F.avg("model_gain").alias("mean_model_gain"),
    )


def meaningful_rewrites(requests: DataFrame, baseline: float, scorer: Scorer = stand_in_ctr, max_jaccard: float = 0.7, min_margin: float = 0.02) -> DataFrame:
    """Per request: the best candidate different enough and clearly above baseline, else the original."""
    original = F.coalesce(F.col("original"), F.lit(""))
    o_set = X.lower_word_set(original)
    kept = F.filter(
        F.col("cands"),
        lambda c: (c["candidate"] != original)
        & (F.coalesce(X.jaccard(o_set, X.lower_word_set(c["candidate"])), F.lit(1.0)) <= max_jaccard)
        & (scorer(c["candidate"]) >= F.lit(baseline + min_margin)),
    )
    best = choose_best(F.transform(kept, lambda c: F.struct(c["pos"].alias("pos"), c["candidate"].alias("text"))), scorer)
    return requests.select(
        "request_id",
        F.coalesce(best["pos"], F.lit(0)).alias("pos"),
        F.coalesce(best["text"], original).alias("chosen"),
        F.coalesce(best["score"], scorer(original)).alias("est_ctr"),
    )


def assign_persona(df: DataFrame) -> DataFrame:
    """Reader persona by keyword substrings of lower-cased category, title and abstract."""
    text = F.lower(
        F.concat_ws(" ", F.coalesce(F.col("category"), F.lit("")), F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("abstract"), F.lit("")))
    )
    scores = []
    for i, (name, words) in enumerate(PERSONAS):
        hits = sum((text.contains(w).cast("int") for w in words), F.lit(0))
        scores.append(F.struct(hits.alias("score"), F.lit(-i).alias("order"), F.lit(name).alias("persona")))
    best = F.array_max(F.array(*scores))
    persona = F.when(best["score"] > 0, best["persona"]).otherwise(F.lit("general_news"))
    return df.withColumn("persona", persona)
