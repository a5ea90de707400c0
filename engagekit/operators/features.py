"""Per-article headline features: the 23 editorial columns, category codes,
calendar features, category crosses and interactions.

Every feature is a built-in column expression evaluated in the same projection,
so a feature row costs one narrow pass over the catalogue and no shuffle.  The
same functions serve training tables and new headlines to score, so training
and scoring features cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions import text as X
from engagekit.sources.catalog import clean_category

# Editorial thresholds and weights used by the reports and scores.
TARGET_READING_EASE = 60.0
OPTIMAL_WORDS = (8, 12)
MAX_TITLE_LENGTH = 75
READABILITY_WEIGHT = 0.3
HEADLINE_WEIGHT = 0.2

# The editorial feature columns, in model order (category_enc comes last).
EDITORIAL_FEATURES = [
    "title_length",
    "abstract_length",
    "title_word_count",
    "abstract_word_count",
    "title_reading_ease",
    "abstract_reading_ease",
    "avg_word_length",
    "has_question",
    "has_exclamation",
    "has_number",
    "has_colon",
    "has_quotes",
    "has_dash",
    "title_upper_ratio",
    "title_caps_words",
    "has_abstract",
    "title_abstract_ratio",
    "editorial_readability_score",
    "editorial_headline_score",
    "needs_readability_improvement",
    "suboptimal_word_count",
    "too_long_title",
    "category_enc",
]

HEADLINE_FLAGS = ["has_question", "has_exclamation", "has_number", "has_colon", "has_quotes", "has_dash"]
EDITORIAL_FLAGS = ["needs_readability_improvement", "suboptimal_word_count", "too_long_title"]
# The ten traits whose CTR lift the insight report measures.
LIFT_FEATURES = HEADLINE_FLAGS + EDITORIAL_FLAGS + ["has_abstract"]


def text_length_columns(title: Column, abstract: Column) -> dict[str, Column]:
    title_length = X.char_length(title)
    abstract_length = X.char_length(abstract)
    return {
        "title_length": title_length,
        "title_word_count": X.word_count(title),
        "abstract_length": abstract_length,
        "abstract_word_count": X.word_count(abstract),
        "has_abstract": (abstract_length > 0).cast("int"),
        "title_abstract_ratio": title_length / (abstract_length + F.lit(1)),
    }


def flag_columns(title: Column) -> dict[str, Column]:
    return {
        "has_question": X.has_question(title),
        "has_exclamation": X.has_exclamation(title),
        "has_number": X.has_number(title),
        "has_colon": X.has_colon(title),
        "has_quotes": X.has_quotes(title),
        "has_dash": X.has_dash(title),
    }


def shape_columns(title: Column) -> dict[str, Column]:
    return {
        "title_upper_ratio": X.upper_ratio(title),
        "title_caps_words": X.caps_words(title),
        "avg_word_length": X.avg_word_length(title),
    }


def ease_columns(title: Column, abstract: Column) -> dict[str, Column]:
    return {"title_reading_ease": X.reading_ease(title), "abstract_reading_ease": X.reading_ease(abstract)}


def with_text_features(df: DataFrame, title: str = "title", abstract: str = "abstract") -> DataFrame:
    """Add the 22 text-derived editorial features of ``title`` and ``abstract``.

    The abstract may be absent from ``df``; it then reads as empty.
    """
    t = F.col(title)
    a = F.col(abstract) if abstract in df.columns else F.lit(None).cast("string")
    base = df.withColumns({**text_length_columns(t, a), **flag_columns(t), **shape_columns(t), **ease_columns(t, a)})
    return base.withColumns(editorial_flag_columns()).withColumns(editorial_score_columns())


def editorial_flag_columns() -> dict[str, Column]:
    """Warnings for low ease, word count outside 8-12 and titles over 75 characters."""
    lo, hi = OPTIMAL_WORDS
    words = F.col("title_word_count")
    return {
        "needs_readability_improvement": (F.col("title_reading_ease") < TARGET_READING_EASE).cast("int"),
        "suboptimal_word_count": ((words < lo) | (words > hi)).cast("int"),
        "too_long_title": (F.col("title_length") > MAX_TITLE_LENGTH).cast("int"),
    }


def editorial_score_columns() -> dict[str, Column]:
    readability = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("title_reading_ease") / 100.0)) * READABILITY_WEIGHT
    headline = (F.col("has_question") + F.col("has_number") + F.col("has_colon")) / 3.0 * HEADLINE_WEIGHT
    return {
        "editorial_readability_score": readability,
        "editorial_headline_score": headline,
        "editorial_total_score": readability + headline,
    }


def training_categories(catalogue: DataFrame) -> DataFrame:
    """Code of each cleaned training category: its 0-based place in code-point order.

    The result has one row per distinct category, a small table.
    """
    cats = catalogue.where(F.col("split") == "train").select(clean_category(F.col("category")).alias("category")).distinct()
    # Code-point order of strings: Spark compares UTF-8 bytes, which sorts the same way.
    ordered = Window.orderBy("category")
    return cats.select("category", (F.row_number().over(ordered) - 1).cast("int").alias("category_code"))


def encode_category(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the cleaned ``category`` and its ``category_code``.

    A value unseen in training takes the code of 'unknown' when that is a
    training category, else 0.  ``codes`` has one row per distinct training
    category.
    """
    unknown = codes.where(F.col("category") == "unknown").select("category_code").first()
    fallback = F.lit(unknown[0] if unknown is not None else 0)
    cleaned = df.withColumn("category", clean_category(F.col("category")))
    lookup = codes.withColumnRenamed("category_code", "_code")
    joined = cleaned.join(lookup, "category", "left")
    return joined.withColumn("category_code", F.coalesce(F.col("_code"), fallback).cast("int")).drop("_code")


def category_cross_columns() -> dict[str, Column]:
    code = F.col("category_code").cast("long")
    return {
        "length_x_category": F.col("title_length").cast("long") * code,
        "colon_x_category": F.col("has_colon").cast("long") * code,
        "words_x_category": F.col("title_word_count").cast("long") * code,
        "quotes_x_category": F.col("has_quotes").cast("long") * code,
        "title_features_combined": (
            F.col("has_question") + F.col("has_exclamation") + F.col("has_number") + F.col("has_colon") + F.col("has_quotes")
        ).cast("int"),
    }


def interaction_columns(pca0: Column) -> dict[str, Column]:
    """The five products; ``pca0`` is the first reduced title component (0 when absent)."""
    return {
        "question_x_number": (F.col("has_question") * F.col("has_number")).cast("int"),
        "words_x_abstract": (F.col("title_word_count") * F.col("has_abstract")).cast("int"),
        "ease_x_upper": F.col("title_reading_ease") * F.col("title_upper_ratio"),
        "category_x_pca0": F.col("category_code") * F.coalesce(pca0, F.lit(0.0)),
        "wordlen_x_number": F.col("avg_word_length") * F.col("has_number"),
    }


def temporal_columns(ts: Column) -> dict[str, Column]:
    """Calendar features of a UTC timestamp; Monday is day 0."""
    hour = F.hour(ts)
    dow = F.weekday(ts)
    return {
        "hour": hour,
        "day_of_week": dow,
        "month": F.month(ts),
        "day_of_month": F.dayofmonth(ts),
        "is_weekend": F.when(ts.isNotNull(), (dow >= 5).cast("int")),
        "time_of_day": F.floor(hour / 6).cast("int"),
    }
