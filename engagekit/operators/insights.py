"""Insight reports: which headline traits, lengths and categories go with a
higher CTR on the training articles.

Each report is one aggregate over the article table.  Several measures of many
features are computed in one ``agg`` (a single pass with map-side partial
aggregation) and only the small result is reshaped with ``stack``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators.features import LIFT_FEATURES
from engagekit.operators.ordering import exact_quantiles, scalar_quantiles

STRATEGY_FEATURES = ["has_question", "has_number", "has_colon", "has_dash", "has_exclamation"]

# Bin edges of the range report: [lo, hi) bins and the least row count kept.
RANGE_BINS = {
    "words": ("title_word_count", [3, 6, 8, 10, 12, 15, 20], 50),
    "length": ("title_length", [20, 40, 50, 60, 70, 80, 100], 50),
    "ease": ("title_reading_ease", [0, 30, 50, 70, 90, 100], 30),
}
# Defaults of the best ranges when a dimension has no qualifying bin.
DEFAULT_SPECS = {"words": "8-12", "length": "50-70", "ease": "50-70"}
DEFAULT_SPEC_CTR = 0.04

# Reading-ease bands, (lo, hi].
READABILITY_BANDS = [("Very Hard", 0, 30), ("Hard", 30, 50), ("Medium", 50, 70), ("Easy", 70, 90), ("Very Easy", 90, 100)]

# Headline traits grouped by the reader trigger they pull; other traits are CREDIBILITY.
TRIGGERS = {
    "has_number": "URGENCY",
    "has_question": "CURIOSITY",
    "has_colon": "CURIOSITY",
    "has_dash": "CURIOSITY",
    "has_exclamation": "EMOTION",
}


def _stack(df: DataFrame, names: Sequence[str], fields: Sequence[str], name_col: str = "feature") -> DataFrame:
    """Reshape a one-row frame with columns ``<name>__<field>`` into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(name_col), *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names
    ]
    return df.select(F.inline(F.array(*structs)))


def feature_lift(train: DataFrame, features: Sequence[str] = LIFT_FEATURES) -> DataFrame:
    """Mean CTR with and without each 0/1 trait and the relative lift in percent.

    improvement_percent = (with - without) / without * 100 when both means
    exist and without > 0, else 0.
    """
    aggs = []
    for f in features:
        on = F.col(f) == 1
        off = F.col(f) == 0
        aggs += [
            F.avg(F.when(on, F.col("ctr"))).alias(f"{f}__with_feature_ctr"),
            F.avg(F.when(off, F.col("ctr"))).alias(f"{f}__without_feature_ctr"),
            F.count(F.when(on, 1)).alias(f"{f}__sample_size_with"),
            F.count(F.when(off, 1)).alias(f"{f}__sample_size_without"),
        ]
    wide = train.agg(*aggs)
    rows = _stack(wide, features, ["with_feature_ctr", "without_feature_ctr", "sample_size_with", "sample_size_without"])
    w, wo = F.col("with_feature_ctr"), F.col("without_feature_ctr")
    lift = F.when(w.isNotNull() & wo.isNotNull() & (wo > 0), (w - wo) / wo * 100.0).otherwise(F.lit(0.0))
    return rows.select(
        "feature",
        "with_feature_ctr",
        "without_feature_ctr",
        lift.alias("improvement_percent"),
        F.col("sample_size_with").cast("long"),
        F.col("sample_size_without").cast("long"),
    )


def editorial_strategies(train: DataFrame, features: Sequence[str] = STRATEGY_FEATURES) -> DataFrame:
    """Punctuation strategies with positive lift (a fraction), success rate and size."""
    aggs = []
    for f in features:
        on = F.col(f) == 1
        aggs += [
            F.avg(F.when(on, F.col("ctr"))).alias(f"{f}__with_ctr"),
            F.avg(F.when(F.col(f) == 0, F.col("ctr"))).alias(f"{f}__without_ctr"),
            F.avg(F.when(on, F.col("high_engagement").cast("double"))).alias(f"{f}__success_rate"),
            F.count(F.when(on, 1)).alias(f"{f}__sample_size"),
        ]
    rows = _stack(train.agg(*aggs), features, ["with_ctr", "without_ctr", "success_rate", "sample_size"])
    w, wo = F.col("with_ctr"), F.col("without_ctr")
    lift = F.when(w.isNotNull() & wo.isNotNull() & (wo > 0), (w - wo) / wo)
    return rows.select(
        "feature", lift.alias("lift"), "success_rate", F.col("sample_size").cast("long"), "with_ctr", "without_ctr"
    ).where(F.col("lift") > 0)


def baseline_metrics(train: DataFrame) -> DataFrame:
    """One row of CTR baselines over training articles."""
    ctr = F.col("ctr")
    high = F.col("high_engagement") == 1
    low = F.col("high_engagement") == 0
    stats = train.agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg(ctr).alias("mean_ctr"),
        F.stddev_samp(ctr).alias("std_ctr"),
        F.min(ctr).alias("min_ctr"),
        F.max(ctr).alias("max_ctr"),
        F.avg(F.when(high, ctr)).alias("mean_ctr_high"),
        F.count(F.when(high, 1)).alias("n_high"),
        F.avg(F.when(low, ctr)).alias("mean_ctr_low"),
        F.count(F.when(low, 1)).alias("n_low"),
    )
    median = exact_quantiles(train, "ctr", [0.5]).select(F.col("q_0").alias("median_ctr"))
    both = _one_row_join(stats, median)
    return both.select(
        F.col("n_articles").cast("long"),
        "mean_ctr",
        "median_ctr",
        "std_ctr",
        "min_ctr",
        "max_ctr",
        "mean_ctr_high",
        F.col("n_high").cast("long"),
        "mean_ctr_low",
        F.col("n_low").cast("long"),
        F.when(F.col("n_articles") > 0, F.col("n_high") / F.col("n_articles")).alias("positive_rate"),
    )


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``left``.

    The right side is a single row, so it is broadcast and no shuffle happens.
    """
    return left.withColumn("_one", F.lit(1)).join(F.broadcast(right.withColumn("_one", F.lit(1))), "_one", "left").drop("_one")


def _range_rows(train: DataFrame) -> DataFrame:
    """One row per (article, dimension, bin) for the values inside the edges."""
    parts = []
    for dim, (col, edges, _) in RANGE_BINS.items():
        bins = [
            F.when((F.col(col) >= lo) & (F.col(col) < hi), F.struct(F.lit(f"{lo}-{hi}").alias("bin"), F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi")))
            for lo, hi in zip(edges[:-1], edges[1:])
        ]
        parts.append(F.struct(F.lit(dim).alias("dimension"), F.coalesce(*bins).alias("b")))
    exploded = train.select("ctr", "high_engagement", F.explode(F.array(*parts)).alias("d"))
    return exploded.where(F.col("d.b").isNotNull()).select(
        F.col("d.dimension").alias("dimension"),
        F.col("d.b.bin").alias("bin"),
        F.col("d.b.lo").alias("lo"),
        F.col("d.b.hi").alias("hi"),
        "ctr",
        "high_engagement",
    )


def range_performance(train: DataFrame) -> DataFrame:
    """CTR and positive rate per [lo, hi) bin of words, length and ease."""
    rows = _range_rows(train)
    keys = ["dimension", "bin", "lo", "hi"]
    stats = rows.groupBy(*keys).agg(
        F.avg("ctr").alias("mean_ctr"),
        F.count(F.lit(1)).alias("count"),
        F.avg(F.col("high_engagement").cast("double")).alias("positive_rate"),
    )
    medians = exact_quantiles(rows, "ctr", [0.5], keys).withColumnRenamed("q_0", "median_ctr")
    floor = F.lit(None)
    for dim, (_, _, least) in RANGE_BINS.items():
        floor = F.when(F.col("dimension") == dim, F.lit(least)).otherwise(floor)
    return (
        stats.join(medians, keys, "left")
        .where(F.col("count") > floor)
        .select(*keys, "mean_ctr", "median_ctr", F.col("count").cast("long"), "positive_rate")
    )


def optimal_specs(ranges: DataFrame) -> DataFrame:
    """Per dimension the bin with the best mean CTR (ties: lower lo), else the default."""
    best_window = Window.partitionBy("dimension").orderBy(F.desc("mean_ctr"), F.asc("lo"))
    best = ranges.withColumn("_r", F.row_number().over(best_window)).where(F.col("_r") == 1)
    defaults = F.inline(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.lit(b).alias("default_bin")) for d, b in DEFAULT_SPECS.items()])
    )
    base = ranges.sparkSession.range(1).select(defaults)
    joined = base.join(best.select("dimension", "bin", "mean_ctr"), "dimension", "left")
    return joined.select(
        "dimension",
        F.coalesce(F.col("bin"), F.col("default_bin")).alias("bin"),
        F.coalesce(F.col("mean_ctr"), F.lit(DEFAULT_SPEC_CTR)).alias("mean_ctr"),
        F.col("bin").isNull().alias("is_default"),
    )


def category_performance(train: DataFrame, min_count: int = 20) -> DataFrame:
    """Per category with >= min_count articles: CTR mean, median, deviation, p90 and label rates."""
    stats = train.groupBy("category").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("ctr").alias("mean_ctr"),
        F.stddev_samp("ctr").alias("std_ctr"),
        F.avg(F.col("high_engagement").cast("double")).alias("high_rate"),
        F.avg(F.col("needs_rewrite").cast("double")).alias("rewrite_rate"),
    ).where(F.col("count") >= min_count)
    quants = exact_quantiles(train, "ctr", [0.5, 0.9], ["category"])
    return stats.join(quants, "category", "left").select(
        "category",
        F.col("count").cast("long"),
        "mean_ctr",
        F.col("q_0").alias("median_ctr"),
        "std_ctr",
        F.col("q_1").alias("p90_ctr"),
        "high_rate",
        "rewrite_rate",
    )


def category_engagement(train: DataFrame, min_count: int = 50, top: int = 3) -> DataFrame:
    """Per category with >= min_count articles: positive rate, mean CTR, count; top ones marked."""
    stats = train.groupBy("category").agg(
        F.avg(F.col("high_engagement").cast("double")).alias("positive_rate"),
        F.avg("ctr").alias("mean_ctr"),
        F.count(F.lit(1)).alias("count"),
    ).where(F.col("count") >= min_count)
    # One row per category: a small dimension, so a global window is cheap.
    order = Window.orderBy(F.desc("positive_rate"), F.asc("category"))
    return stats.select(
        "category", "positive_rate", "mean_ctr", F.col("count").cast("long"), (F.row_number().over(order) <= top).alias("is_top3")
    )


def high_performers(train: DataFrame, q: float = 0.9, top_titles: int = 10) -> DataFrame:
    """Profile of articles with CTR at or above the q quantile, and their best titles."""
    cutoff = scalar_quantiles(train, "ctr", [q])[0]
    flagged = train.where(F.col("ctr") >= F.lit(cutoff))
    stats = flagged.agg(
        F.lit(cutoff).cast("double").alias("cutoff"),
        F.count(F.lit(1)).alias("count"),
        F.avg("ctr").alias("mean_ctr"),
        F.avg("title_reading_ease").alias("mean_ease"),
        F.avg("has_question").alias("question_rate"),
        F.avg("has_number").alias("number_rate"),
        F.avg("has_colon").alias("colon_rate"),
    )
    medians = exact_quantiles(
        flagged.select(F.lit(1).alias("_g"), "title_word_count", "title_length").unpivot(
            "_g", ["title_word_count", "title_length"], "measure", "value"
        ),
        "value",
        [0.5],
        ["measure"],
    )
    med = medians.agg(
        F.max(F.when(F.col("measure") == "title_word_count", F.col("q_0"))).alias("median_words"),
        F.max(F.when(F.col("measure") == "title_length", F.col("q_0"))).alias("median_length"),
    )
    # Top titles: a bounded top-k (TakeOrderedAndProject keeps k rows per task).
    best = flagged.orderBy(F.desc("ctr"), F.asc("news_id")).limit(top_titles)
    titles = best.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.negative("ctr").alias("k"), F.col("news_id"), F.col("title")))),
            lambda s: s["title"],
        ).alias("top_titles")
    )
    out = _one_row_join(_one_row_join(stats, med), titles)
    return out.select(
        "cutoff",
        F.col("count").cast("long"),
        "mean_ctr",
        F.col("median_words").cast("double"),
        F.col("median_length").cast("double"),
        "mean_ease",
        F.col("question_rate").cast("double"),
        F.col("number_rate").cast("double"),
        F.col("colon_rate").cast("double"),
        "top_titles",
    )


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when undefined.

    Computed from covariance and deviations so a constant column gives null
    instead of an error or NaN.
    """
    both = a.isNotNull() & b.isNotNull()
    x = F.when(both, a.cast("double"))
    y = F.when(both, b.cast("double"))
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when((F.count(x) >= 2) & (denom > 0), F.covar_samp(x, y) / denom)


def correlations_with(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """One row per feature with its Pearson correlation to ``target``."""
    wide = df.agg(*[pearson(F.col(f), F.col(target)).alias(f"{f}__correlation") for f in features])
    return _stack(wide, features, ["correlation"])


def editorial_effectiveness(train: DataFrame) -> DataFrame:
    scores = ["editorial_readability_score", "editorial_headline_score", "editorial_total_score"]
    return correlations_with(train, "ctr", scores).withColumnRenamed("feature", "score")


CORRELATION_COLUMNS = [
    "ctr",
    "title_length",
    "title_word_count",
    "title_reading_ease",
    "has_question",
    "has_number",
    "has_colon",
    "has_exclamation",
    "has_abstract",
]


def correlation_matrix(train: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, each over its complete rows; one pass."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    wide = train.agg(*[pearson(F.col(a), F.col(b)).alias(f"{a}|{b}") for a, b in pairs])
    structs = []
    for a, b in pairs:
        structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"`{a}|{b}`").alias("correlation")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(f"`{a}|{b}`").alias("correlation")))
    return wide.select(F.inline(F.array(*structs)))


def class_balance(labelled: DataFrame) -> DataFrame:
    """Count and share of each label value per split."""
    counts = labelled.groupBy("split", "high_engagement").agg(F.count(F.lit(1)).alias("count"))
    per_split = Window.partitionBy("split")
    return counts.select(
        "split", "high_engagement", F.col("count").cast("long"), (F.col("count") / F.sum("count").over(per_split)).alias("share")
    )


def flag_rates_by_class(train: DataFrame) -> DataFrame:
    return train.where(F.col("high_engagement").isNotNull()).groupBy("high_engagement").agg(
        F.avg("has_question").alias("question_rate"),
        F.avg("has_number").alias("number_rate"),
        F.avg("has_exclamation").alias("exclamation_rate"),
        F.avg("has_colon").alias("colon_rate"),
        F.avg("has_quotes").alias("quotes_rate"),
    )


def equal_width_histogram(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Equal-width counts between min and max; last bin closed; empty bins kept.

    min and max come from one aggregate; the bin of each value is arithmetic,
    so the count is one more aggregate with map-side combining.
    """
    values = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("x"))
    bounds = values.agg(F.min("x").alias("mn"), F.max("x").alias("mx")).first()
    spark = df.sparkSession
    if bounds is None or bounds["mn"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, count bigint")
    mn, mx = float(bounds["mn"]), float(bounds["mx"])
    if mn == mx:
        n = values.count()
        return spark.createDataFrame([(0, mn, mx, n)], "bin int, lo double, hi double, count bigint")
    width = (mx - mn) / bins
    b = F.least(F.floor((F.col("x") - F.lit(mn)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(mn) + F.col("bin") * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.lit(mx)).otherwise(F.lit(mn) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


# Bins of the measures compared between splits, and of those compared between engagement classes.
SPLIT_HISTOGRAMS = {"ctr": 50, "title_length": 30, "title_word_count": 30, "title_reading_ease": 30}
CLASS_HISTOGRAMS = {"editorial_readability_score": 30, "editorial_total_score": 30}


def feature_distributions(rows: DataFrame) -> DataFrame:
    """Equal-width histograms of CTR and headline measures, each series over its own range.

    ``rows`` are labelled articles with their text features.  Series are the
    splits train and val, and for the editorial scores the classes high and low
    of the training articles.  Empty bins are kept; a series with one value has
    one bin, and one without rows has none.
    """
    split = F.when(F.col("split").isin("train", "val"), F.col("split"))
    engaged = F.when(F.col("high_engagement") == 1, "high").when(F.col("high_engagement") == 0, "low")

    def measures(bins: dict[str, int], series: Column) -> list[Column]:
        return [
            F.struct(F.lit(name).alias("feature"), series.alias("series"), F.lit(n).alias("bins"), F.col(name).cast("double").alias("x"))
            for name, n in bins.items()
        ]

    of_class = measures(CLASS_HISTOGRAMS, F.when(F.col("split") == "train", engaged))
    values = rows.select(F.inline(F.array(*measures(SPLIT_HISTOGRAMS, split), *of_class))).where(
        "series is not null and x is not null"
    )
    # Equal values are counted once here, so the range and the bins both read the counts.
    values = values.groupBy("feature", "series", "bins", "x").agg(F.count(F.lit(1)).alias("n"))
    ranges = values.groupBy("feature", "series", "bins").agg(F.min("x").alias("low"), F.max("x").alias("high"))
    ranges = ranges.withColumn("bins", F.when(F.col("low") == F.col("high"), 1).otherwise(F.col("bins")))
    place = F.floor(F.col("bins") * (F.col("x") - F.col("low")) / (F.col("high") - F.col("low")))
    binned = F.when(F.col("bins") == 1, 0).otherwise(F.least(place, F.col("bins") - 1)).cast("int")
    # One row per series, at most twelve.
    found = values.drop("bins").join(F.broadcast(ranges), ["feature", "series"])
    counts = found.groupBy("feature", "series", binned.alias("bin")).agg(F.sum("n").alias("count"))
    every_bin = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)))
    width = (F.col("high") - F.col("low")) / F.col("bins")
    return every_bin.join(counts, ["feature", "series", "bin"], "left").select(
        "feature",
        "series",
        "bin",
        (F.col("low") + F.col("bin") * width).alias("lo"),
        F.when(F.col("bin") == F.col("bins") - 1, F.col("high")).otherwise(F.col("low") + (F.col("bin") + 1) * width).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def ctr_box_stats(train: DataFrame, edges: Sequence[int] = (0, 10, 20, 30, 40, 50)) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outliers of CTR per (lo, hi] word-count bin."""
    words = F.col("title_word_count")
    label = F.lit(None).cast("string")
    for lo, hi in zip(edges[:-1], edges[1:]):
        label = F.when((words > lo) & (words <= hi), F.lit(f"({lo}, {hi}]")).otherwise(label)
    rows = train.select(label.alias("bin"), "ctr").where(F.col("bin").isNotNull() & F.col("ctr").isNotNull())
    quarts = exact_quantiles(rows, "ctr", [0.25, 0.5, 0.75], ["bin"]).select(
        "bin", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3")
    )
    fences = quarts.withColumns(
        {
            "iqr": F.col("q3") - F.col("q1"),
            "_low": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_high": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    # One row per bin: broadcasting it is bounded by the number of bins.
    joined = rows.join(F.broadcast(fences), "bin")
    inside = (F.col("ctr") >= F.col("_low")) & (F.col("ctr") <= F.col("_high"))
    return joined.groupBy("bin", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("ctr"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("ctr"))).alias("whisker_high"),
        F.count(F.when(~inside, 1)).cast("long").alias("outliers"),
        F.count(F.lit(1)).cast("long").alias("count"),
    ).select("bin", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers", "count")


def readability_bands(train: DataFrame) -> DataFrame:
    ease = F.col("title_reading_ease")
    band = F.lit(None).cast("string")
    for name, lo, hi in READABILITY_BANDS:
        band = F.when((ease > lo) & (ease <= hi), F.lit(name)).otherwise(band)
    return (
        train.select(band.alias("band"), "high_engagement")
        .where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(F.count(F.lit(1)).cast("long").alias("count"), F.avg(F.col("high_engagement").cast("double")).alias("positive_rate"))
    )


def null_profile(df: DataFrame, top: int = 10) -> DataFrame:
    """Nulls per column in one pass; the ``top`` worst, ties by name."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in df.columns])
    rows = _stack(wide, df.columns, ["nulls"], name_col="column")
    return rows.orderBy(F.desc("nulls"), F.asc("column")).limit(top).select("column", F.col("nulls").cast("long"))


def top_features(lift: DataFrame, k: int = 8, min_support: int = 100) -> DataFrame:
    """Traits with positive lift and at least ``min_support`` flagged rows, best first."""
    kept = lift.where((F.col("improvement_percent") > 0) & (F.col("sample_size_with") >= min_support))
    order = Window.orderBy(F.desc("improvement_percent"), F.asc("feature"))
    return (
        kept.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "improvement_percent", "sample_size_with")
        .where(F.col("rank") <= k)
    )


def top_correlations(train: DataFrame, target: str, features: Sequence[str], k: int = 10) -> DataFrame:
    corr = correlations_with(train, target, features).where(F.col("correlation").isNotNull())
    order = Window.orderBy(F.desc(F.abs("correlation")), F.asc("feature"))
    return corr.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "correlation").where(F.col("rank") <= k)


def trigger_groups(top: DataFrame, first: int = 3, per_trigger: int = 2) -> DataFrame:
    """The first traits of ``top_features`` grouped by trigger, at most ``per_trigger`` each."""
    trigger = F.lit("CREDIBILITY")
    for feature, name in TRIGGERS.items():
        trigger = F.when(F.col("feature") == feature, F.lit(name)).otherwise(trigger)
    chosen = top.where(F.col("rank") <= first).withColumn("trigger", trigger)
    per = Window.partitionBy("trigger").orderBy("rank")
    return chosen.withColumn("_n", F.row_number().over(per)).where(F.col("_n") <= per_trigger).select("feature", "trigger", "rank")


def proven_starters(top_titles: DataFrame) -> DataFrame:
    """Distinct cleaned first words of the given titles with how many start with each.

    ``top_titles`` has a ``title`` column (the ten best titles).
    """
    from engagekit.functions.text import WS

    first = F.lower(F.regexp_extract(F.coalesce(F.col("title"), F.lit("")), f"^[{WS}]*([^{WS}]+)", 1))
    cleaned = F.regexp_replace(first, r'^[.,!?";]+|[.,!?";]+$', "")
    words = top_titles.select(cleaned.alias("starter"))
    return (
        words.where(F.col("starter").rlike(r"^\p{L}+$") & (F.length("starter") > 2))
        .groupBy("starter")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


# ---------------------------------------------------------------- the report

def _keyed(df: DataFrame, key: str, name: str) -> DataFrame:
    """One row: a map from ``key`` to a struct of the other columns (a small section)."""
    rest = [c for c in df.columns if c != key]
    return df.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(key), F.struct(*rest))))).alias(name))


def insights_report(train: DataFrame, train_median: float | None, threshold: float = 0.05) -> DataFrame:
    """The whole insights report as one row of nested columns.

    Sections: ``baseline_metrics`` (struct), ``feature_improvements`` (map by
    trait), ``top_features_by_impact`` (array, best first),
    ``editorial_strategies`` (map by trait), ``optimal_ranges`` (map by
    dimension of bin arrays), ``category_performance`` (map by category),
    ``high_performers`` (struct), ``patterns`` (struct)
    and ``editorial_effectiveness`` (map by score).  Every section is an aggregate of ``train`` to a handful of rows;
    the sections are glued with one-row joins.
    """
    base = baseline_metrics(train)
    baseline = base.select(
        F.struct(
            F.col("mean_ctr").alias("overall_avg_ctr"),
            F.col("median_ctr").alias("overall_median_ctr"),
            F.lit(train_median).cast("double").alias("training_median_ctr"),
            F.col("mean_ctr_high").alias("high_engagement_avg_ctr"),
            F.col("mean_ctr_low").alias("low_engagement_avg_ctr"),
            F.col("positive_rate").alias("high_engagement_rate"),
            F.lit(threshold).cast("double").alias("ctr_threshold"),
            F.col("std_ctr"),
            F.col("min_ctr"),
            F.col("max_ctr"),
        ).alias("baseline_metrics"),
        F.struct(
            F.col("mean_ctr").alias("overall_avg_ctr"),
            F.col("median_ctr").alias("overall_median_ctr"),
            F.col("n_articles").alias("total_articles"),
            F.col("n_high").alias("high_engagement_count"),
            F.col("n_low").alias("low_engagement_count"),
        ).alias("patterns"),
    )
    lift = feature_lift(train)
    improvements = _keyed(lift, "feature", "feature_improvements")
    top = top_features(lift).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "feature", "improvement_percent", "sample_size_with"))),
            lambda s: s.dropFields("rank"),
        ).alias("top_features_by_impact")
    )
    strategies = _keyed(editorial_strategies(train), "feature", "editorial_strategies")
    ranges = range_performance(train).groupBy("dimension").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("lo", "bin", "hi", "mean_ctr", "median_ctr", "count", "positive_rate"))),
            lambda s: s.dropFields("lo"),
        ).alias("bins")
    )
    optimal = ranges.agg(F.map_from_entries(F.collect_list(F.struct("dimension", "bins"))).alias("optimal_ranges"))
    categories = _keyed(category_performance(train), "category", "category_performance")
    high = high_performers(train).select(F.struct("*").alias("high_performers"))
    effect = editorial_effectiveness(train).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("score", "correlation")))).alias("editorial_effectiveness")
    )
    report = baseline
    for part in (improvements, top, strategies, optimal, categories, high, effect):
        report = _one_row_join(report, part)
    return report.select(
        "baseline_metrics",
        "feature_improvements",
        "top_features_by_impact",
        "editorial_strategies",
        "optimal_ranges",
        "category_performance",
        "high_performers",
        "patterns",
        "editorial_effectiveness",
    )


REQUIRED_SECTIONS = [
    "baseline_metrics",
    "editorial_strategies",
    "top_features_by_impact",
    "optimal_ranges",
    "category_performance",
    "high_performers",
    "patterns",
]
REQUIRED_BASELINE_KEYS = ["overall_avg_ctr", "training_median_ctr", "high_engagement_avg_ctr"]


def missing_sections(report: DataFrame) -> list[str]:
    """Required sections and baseline keys absent from a report's schema (empty when complete)."""
    names = set(report.columns)
    missing = [s for s in REQUIRED_SECTIONS if s not in names]
    if "baseline_metrics" in names:
        fields = set(report.schema["baseline_metrics"].dataType.names)
        missing += [f"baseline_metrics.{k}" for k in REQUIRED_BASELINE_KEYS if k not in fields]
    return missing
