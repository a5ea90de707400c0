"""Impression logs: validation, one row per shown article, per-article CTR.

The behaviors table is the only large fact table.  The plan is:

1. project away ``history`` (often hundreds of ids) before anything shuffles;
2. drop re-delivered copies with one shuffle on ``impression_id``;
3. split each shown-list into tokens with ``split`` + ``posexplode``
   (a narrow, per-row step, no shuffle);
4. aggregate per ``(split, news_id)``.  Spark's hash aggregate combines on the
   map side first, so the hot articles (a few ids hold ~5% of all tokens) are
   reduced to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions.text import spaced
from engagekit.schemas import LABELLED_SPLITS

TIME_FORMAT = "M/d/yyyy h:mm:ss a"


def parse_log_time(col: Column) -> Column:
    """``M/D/YYYY h:mm:ss AM`` (12-hour clock, no zone); null when unparsable.

    The session time zone is UTC (see ``engagekit.session.use_utc``), so the
    wall-clock value is read as UTC.
    """
    return F.try_to_timestamp(col, F.lit(TIME_FORMAT))


def distinct_impressions(behaviors: DataFrame, *columns: str) -> DataFrame:
    """One row per impression_id; rows equal in impression_id are copies."""
    cols = ["impression_id", *[c for c in columns if c != "impression_id"]]
    return behaviors.select(*cols).dropDuplicates(["impression_id"])


def _tokens(impressions: Column) -> Column:
    return F.array_remove(F.split(spaced(impressions), " "), "")


def _has_label(token: Column) -> Column:
    """Whether a token is ``X-0`` or ``X-1`` with X non-empty."""
    return (F.length(token) > 2) & (token.endswith("-0") | token.endswith("-1"))


def _is_labelled(split: Column) -> Column:
    return split.isin(*LABELLED_SPLITS)


def packed_lists(behaviors: DataFrame) -> DataFrame:
    """One row per impression with all that its tokens need: impression_id, split, time, impressions."""
    return distinct_impressions(behaviors, "split", "time", "impressions")


def all_tokens(behaviors: DataFrame) -> DataFrame:
    """Every token of every distinct impression with its validity, as ``split_tokens`` returns them."""
    return split_tokens(packed_lists(behaviors))


def split_tokens(lists: DataFrame) -> DataFrame:
    """Every token of ``packed_lists`` with its validity; a narrow step.

    Columns: impression_id, pos, split, token, news_id, clicked, ts, valid.
    In train and val a token is valid when it is ``X-0`` or ``X-1`` with X
    non-empty (X may hold hyphens); in test every token is a bare id.
    """
    # In one step with the explode, the time would be parsed anew for every token.
    timed = lists.select("impression_id", "split", parse_log_time(F.col("time")).alias("ts"), "impressions")
    exploded = timed.select("impression_id", "split", "ts", F.posexplode(_tokens(F.col("impressions"))).alias("pos", "token"))
    labelled, token = _is_labelled(F.col("split")), F.col("token")
    shown_id = F.when(_has_label(token), F.substring(token, F.lit(1), F.length(token) - 2)).otherwise(F.lit(""))
    valid = F.when(labelled, _has_label(token)).otherwise(F.lit(True))
    return exploded.select(
        "impression_id",
        F.col("pos").cast("int").alias("pos"),
        "split",
        "token",
        F.when(labelled, shown_id).otherwise(token).alias("news_id"),
        F.when(labelled & _has_label(token), token.endswith("-1").cast("int")).alias("clicked"),
        "ts",
        valid.alias("valid"),
    )


def explode_impressions(behaviors: DataFrame) -> DataFrame:
    """One row per valid shown article: impression_id, pos, split, news_id, clicked, ts.

    ``pos`` is the 0-based place among all tokens of the list, bad ones
    included; a token repeated in one list gives one row per occurrence.
    """
    return shown_articles(all_tokens(behaviors))


def shown_articles(tokens: DataFrame) -> DataFrame:
    """The valid ones of ``tokens``: impression_id, pos, split, news_id, clicked, ts."""
    return tokens.where(F.col("valid")).select("impression_id", "pos", "split", "news_id", "clicked", "ts")


def shown_among(behaviors: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shown articles of ``explode_impressions`` that are ``wanted``: impression_id, news_id, clicked.

    ``wanted`` has pairs of an impression_id and a news_id.  Lists stay packed
    until they meet their pairs, so articles that nobody asks for never become
    rows.  Rows may repeat: a pair or a list that comes twice is not removed.
    """
    pairs = wanted.select("impression_id", "news_id").where("news_id <> ''")
    asked = behaviors.select("impression_id", "split", "impressions").join(pairs, "impression_id")
    labelled, article = _is_labelled(F.col("split")), F.col("news_id")
    sought = F.when(labelled, F.array(F.concat(article, F.lit("-0")), F.concat(article, F.lit("-1")))).otherwise(F.array(article))
    found = asked.select("impression_id", "news_id", "split", F.explode(F.array_intersect(_tokens(F.col("impressions")), sought)).alias("token"))
    return found.select("impression_id", "news_id", F.when(labelled, F.col("token").endswith("-1").cast("int")).alias("clicked"))


def bad_tokens(behaviors: DataFrame) -> DataFrame:
    """The tokens set aside as invalid: impression_id, pos, split, token."""
    return set_aside_tokens(all_tokens(behaviors))


def set_aside_tokens(tokens: DataFrame) -> DataFrame:
    """The invalid ones of ``tokens``: impression_id, pos, split, token."""
    return tokens.where(~F.col("valid")).select("impression_id", "pos", "split", "token")


def validate_impressions(behaviors: DataFrame) -> DataFrame:
    """One validated row per impression: parsed time, token and bad-token counts.

    Columns: impression_id, user_id, ts, split, history, n_tokens, n_bad,
    time_unparsable (a raw time that is present but does not parse), and the raw
    time and impressions.
    The counts come from array expressions on the row itself, so this is one
    shuffle (the de-duplication) and no join.
    """
    rows = distinct_impressions(behaviors, "user_id", "time", "history", "impressions", "split")
    tokens = _tokens(F.col("impressions"))
    labelled = _is_labelled(F.col("split"))
    n_bad = F.when(
        labelled, F.size(F.filter(tokens, lambda t: ~_has_label(t)))
    ).otherwise(F.lit(0))
    ts = parse_log_time(F.col("time"))
    return rows.select(
        "impression_id",
        "user_id",
        ts.alias("ts"),
        "split",
        "history",
        F.size(tokens).cast("int").alias("n_tokens"),
        n_bad.cast("int").alias("n_bad"),
        (F.col("time").isNotNull() & ts.isNull()).alias("time_unparsable"),
        "time",
        "impressions",
    )


def engagement_by_hour(behaviors: DataFrame) -> DataFrame:
    """Page views, impressions, clicks and CTR per labelled split, weekday (Monday 0) and hour.

    Only valid tokens count, and a page view without any counts nowhere.  Page
    views without a readable time form one row per split with a null weekday
    and hour.  A list is counted on its own row instead of being exploded, so
    only a few hundred partial sums per task move after the de-duplication.
    """
    rows = distinct_impressions(behaviors.where(_is_labelled(F.col("split"))), "split", "time", "impressions")
    valid = F.filter(_tokens(F.col("impressions")), _has_label)
    ts = parse_log_time(F.col("time"))
    counted = rows.select(
        "split",
        F.weekday(ts).alias("day_of_week"),
        F.hour(ts).alias("hour"),
        F.size(valid).alias("shown"),
        F.size(F.filter(valid, lambda t: t.endswith("-1"))).alias("clicked"),
    ).where("shown > 0")
    totals = counted.groupBy("split", "day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("page_views"), F.sum("shown").alias("impressions"), F.sum("clicked").alias("clicks")
    )
    return totals.withColumn("ctr", F.col("clicks") / F.col("impressions"))


def _article_totals(shown: DataFrame) -> DataFrame:
    return shown.groupBy("split", "news_id").agg(
        F.coalesce(F.sum("clicked"), F.lit(0)).cast("long").alias("total_clicks"),
        F.count(F.lit(1)).alias("total_impressions"),
        F.min("ts").alias("first_seen"),
    )


def article_ctr(shown: DataFrame) -> DataFrame:
    """Per article and labelled split: clicks, impressions, first sighting, CTR.

    ``shown`` is the output of ``explode_impressions``.  No minimum exposure;
    one click on one impression is a CTR of 1.
    """
    totals = _article_totals(shown.where(_is_labelled(F.col("split"))))
    return totals.withColumn("ctr", F.col("total_clicks") / F.col("total_impressions"))


def article_exposure(shown: DataFrame) -> DataFrame:
    """Per article of the unlabelled test split: impressions, first sighting; clicks 0, CTR null."""
    totals = _article_totals(shown.where(F.col("split") == "test"))
    return totals.select(
        "split",
        "news_id",
        F.lit(0).cast("long").alias("total_clicks"),
        "total_impressions",
        "first_seen",
        F.lit(None).cast("double").alias("ctr"),
    )


def article_engagement(shown: DataFrame) -> DataFrame:
    """``article_ctr`` and ``article_exposure`` in one aggregate over all splits."""
    return _with_ctr(_article_totals(shown))


def add_up_engagement(parts: DataFrame) -> DataFrame:
    """``article_engagement`` of a whole log from those of its parts."""
    return _with_ctr(parts.groupBy("split", "news_id").agg(
        F.sum("total_clicks").alias("total_clicks"),
        F.sum("total_impressions").alias("total_impressions"),
        F.min("first_seen").alias("first_seen"),
    ))


def _with_ctr(totals: DataFrame) -> DataFrame:
    labelled = _is_labelled(F.col("split"))
    return totals.select(
        "split",
        "news_id",
        F.when(labelled, F.col("total_clicks")).otherwise(F.lit(0)).cast("long").alias("total_clicks"),
        "total_impressions",
        "first_seen",
        F.when(labelled, F.col("total_clicks") / F.col("total_impressions")).alias("ctr"),
    )


def bad_token_kind(token: Column) -> Column:
    """Why a labelled-split token was set aside.

    ``missing_id`` (nothing before the last hyphen, as in ``-1``),
    ``missing_label`` (ends in a hyphen, ``N5-``), ``bare_id`` (no hyphen,
    ``N5``) or ``bad_label`` (a label other than 0 or 1, ``N5-2``, ``N5-x``).
    """
    return (
        F.when(token.rlike("^-[^-]*$"), F.lit("missing_id"))
        .when(token.endswith("-"), F.lit("missing_label"))
        .when(~token.contains("-"), F.lit("bare_id"))
        .otherwise(F.lit("bad_label"))
    )


def bad_token_counts(behaviors: DataFrame) -> DataFrame:
    """Set-aside tokens per (split, kind): tokens and distinct impressions affected.

    One aggregate over the narrow filter of bad tokens; the distinct count is
    per (split, kind), a handful of groups, after map-side de-duplication.
    """
    bad = bad_tokens(behaviors).withColumn("kind", bad_token_kind(F.col("token")))
    return bad.groupBy("split", "kind").agg(
        F.count(F.lit(1)).cast("long").alias("tokens"),
        F.countDistinct("impression_id").cast("long").alias("impressions"),
    )
