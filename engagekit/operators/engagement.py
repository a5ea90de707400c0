"""The engagement table: per-article CTR joined to the catalogue, with labels.

Aggregation happens before the join (Catalyst does not push an aggregate below
a join), so the join sees one row per article instead of one per impression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.operators import impressions as imp
from engagekit.operators.ordering import scalar_quantiles
from engagekit.sources.catalog import clean_category, ingest_news

HIGH_ENGAGEMENT_CTR = 0.05
TARGET_CTR_GAIN = 0.05


def engagement_base(shown: DataFrame, news: DataFrame) -> DataFrame:
    """Per (split, news_id): clicks, impressions, first sighting and CTR joined to the article text.

    ``shown`` has a row per valid shown article.  Articles never shown and shown ids missing from the catalogue drop out
    (inner join).  Category is cleaned ('unknown' for null or 'nan').
    """
    totals = imp.article_engagement(shown)
    catalogue = ingest_news(news).select(
        "split", "news_id", clean_category(F.col("category")).alias("category"), "title", "abstract"
    )
    joined = totals.join(catalogue, ["split", "news_id"], "inner")
    return joined.select(
        "split", "news_id", "category", "title", "abstract",
        "total_clicks", "total_impressions", "first_seen", "ctr",
    )


def train_median_ctr(engagement: DataFrame) -> float | None:
    """Exact median CTR of the train rows (mean of the two middle values when even)."""
    return scalar_quantiles(engagement.where(F.col("split") == "train"), "ctr", [0.5])[0]


def with_labels(engagement: DataFrame, median: float | None, threshold: float = HIGH_ENGAGEMENT_CTR) -> DataFrame:
    """high_engagement = ctr >= threshold; needs_rewrite = ctr < train median; null without CTR."""
    ctr = F.col("ctr")
    m = F.lit(median).cast("double")
    return engagement.withColumns(
        {
            "high_engagement": F.when(ctr.isNotNull(), (ctr >= threshold).cast("int")),
            "needs_rewrite": F.when(ctr.isNotNull(), F.coalesce((ctr < m).cast("int"), F.lit(0))),
        }
    )


def ctr_gap_columns(median: float | None, target_gain: float = TARGET_CTR_GAIN) -> dict:
    """How far CTR sits below median + target gain; 0.05 and 0 when CTR is null."""
    ctr = F.col("ctr")
    m = F.lit(median).cast("double")
    return {
        "ctr_gain_potential": F.when(
            ctr.isNull(), F.lit(target_gain)
        ).otherwise(F.greatest(F.lit(0.0), F.lit(target_gain) - (ctr - m))),
        "below_median_ctr": F.when(ctr.isNull(), F.lit(0)).otherwise(F.coalesce((ctr < m).cast("int"), F.lit(0))),
    }
