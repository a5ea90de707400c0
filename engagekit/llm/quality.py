"""Quality filtering with thresholds that adapt to each language and source.

Two fixed rules remove texts that are too short or repeat themselves.  All
other measures are compared with what is usual for the document's own language
and source: quantile sketches are built per group, merged per language and over
all documents, and turned into fences, which are joined back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.session import materialize

LEAST_WORDS = 20
REPEAT_WINDOW = 8
#: Most words, in percent, that may lie in a window found twice or more.
MOST_REPEATED_PERCENT = 30
#: Smaller groups use the fences of their language, and smaller languages those of all documents.
LEAST_GROUP = 200
#: A fence lies so many times the distance between the median and the upper quartile above the median.
FENCE_SPREADS = 5.0

#: Measures that are bad when high, each with the least distance from the median that is unusual.
MEASURES = {"symbol_share": 0.05, "dup_line_share": 0.4, "chars_per_word": 4.0}

_SPACE = r"[\x20\x09-\x0D]+"
_SKETCH_SIZE = 200


def _words_in_windows(places: Column) -> Column:
    """How many words lie in the windows that start at the ascending ``places``."""
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, at: F.struct(
            (acc["n"] + at + REPEAT_WINDOW - F.greatest(at, acc["end"])).alias("n"), (at + REPEAT_WINDOW).alias("end")
        ),
        lambda acc: acc["n"].cast("long"),
    )


def text_counts(docs: DataFrame, text_col: str, keep: dict[str, Column]) -> DataFrame:
    """The columns ``keep`` and word, symbol and repetition counts of every text; a null text counts as empty.

    Arrays that a later step looks into more than once are columns of their
    own, so that they are worked out once a text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(
        *[column.alias(name) for name, column in keep.items()],
        F.filter(F.split(text, _SPACE), lambda w: w != "").alias("_words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    last = F.size("_words") - REPEAT_WINDOW + 1
    hashed = parts.select(
        *keep, "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(last > 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("_words", i, REPEAT_WINDOW))))
        .alias("_windows"),
    )
    # Most texts repeat no window; only the others have their windows sorted to find the equal ones.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.array_sort(F.transform("_windows", lambda w, i: F.struct(w.alias("hash"), i.alias("at"))))
    in_order = hashed.withColumn("_sorted", F.when(repeats, placed))
    twins = F.filter(
        "_sorted",
        lambda w, i: F.coalesce(w["hash"] == F.get("_sorted", i - 1)["hash"], F.lit(False))
        | F.coalesce(w["hash"] == F.get("_sorted", i + 1)["hash"], F.lit(False)),
    )
    repeated = _words_in_windows(F.array_sort(F.transform(twins, lambda w: w["at"])))
    return in_order.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0).cast("long"))).drop("_windows", "_sorted")


def fails_base_rules() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def adaptive_fences(measured: DataFrame, least_group: int = LEAST_GROUP) -> DataFrame:
    """(lang, source, <measure>_fence ...): the highest usual value of each measure per language and source.

    One pass builds a quantile sketch per group.  Sketches merge, so those of a
    language and of the whole corpus come from the groups' and not from the rows.
    """
    sketches = materialize(
        measured.groupBy("lang", "source").agg(
            F.count("*").alias("n"),
            *[F.kll_sketch_agg_double(m, F.lit(_SKETCH_SIZE)).alias(m) for m in MEASURES],
        ),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m, F.lit(_SKETCH_SIZE)).alias(m) for m in MEASURES]]

    def fences(level: DataFrame, name: str, *keys: str) -> DataFrame:
        columns = []
        for measure, least in MEASURES.items():
            median, upper = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.5, 0.75))
            columns.append((median + F.greatest(F.lit(least), FENCE_SPREADS * (upper - median))).alias(measure))
        return level.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.struct("n", *columns).alias(name))

    own = fences(sketches, "own", "lang", "source")
    by_lang = fences(sketches.groupBy("lang").agg(*merged), "language", "lang")
    overall = fences(sketches.agg(*merged).where("n > 0"), "overall")
    joined = own.join(by_lang, F.col("own_lang").eqNullSafe(F.col("language_lang"))).crossJoin(overall)
    usual = F.when(F.col("own.n") >= least_group, F.col("own")).when(
        F.col("language.n") >= least_group, F.col("language")
    ).otherwise(F.col("overall"))
    chosen = joined.select("own_lang", "own_source", usual.alias("usual"))
    return chosen.select("own_lang", "own_source", *[F.col("usual")[m].alias(f"{m}_fence") for m in MEASURES])


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    least_group: int = LEAST_GROUP,
) -> DataFrame:
    """(id, counts, measures, fences, base_failed, kept) of every row of ``docs``.

    ``kept`` is false if a base rule fails or a measure lies beyond its fence.
    Null languages and sources form groups of their own.
    """
    keep = {"id": F.col(id_col), "lang": F.col(lang_col), "source": F.col(source_col)}
    counts = text_counts(docs, text_col, keep)
    measured = materialize(
        counts.withColumns({
            "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
            "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "chars_per_word": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
            "base_failed": fails_base_rules(),
        }),
        "quality-measures",
    )
    fences = materialize(adaptive_fences(measured.where("not base_failed"), least_group), "quality-fences")
    same_group = F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source"))
    usual = ~F.greatest(*[F.col(m) > F.col(f"{m}_fence") for m in MEASURES])
    return measured.join(fences, same_group, "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        *MEASURES, *[f"{m}_fence" for m in MEASURES], "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"),
    )
