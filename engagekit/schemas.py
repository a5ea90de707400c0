"""Declared schemas of the raw tables; nothing is inferred."""

from pyspark.sql import types as T

NEWS = T.StructType(
    [
        T.StructField("news_id", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title_entities", T.StringType()),
        T.StructField("abstract_entities", T.StringType()),
    ]
)

BEHAVIORS = T.StructType(
    [
        T.StructField("impression_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("history", T.StringType()),
        T.StructField("impressions", T.StringType()),
        T.StructField("split", T.StringType()),
    ]
)

HEADLINE_BATCH = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("headline", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

USAGE_LOG = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CANDIDATE_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("news_id", T.StringType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("response", T.StringType()),
    ]
)

TITLE_VECTORS = T.StructType(
    [
        T.StructField("news_id", T.StringType()),
        T.StructField("encoder", T.StringType()),
        T.StructField("title_hash", T.StringType()),
        T.StructField("computed_at", T.TimestampType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)

HEADLINE_VARIANTS = T.StructType(
    [
        T.StructField("variant_id", T.LongType()),
        T.StructField("test_id", T.LongType()),
        T.StructField("news_id", T.StringType()),
        T.StructField("headline", T.StringType()),
    ]
)

VARIANT_ASSIGNMENTS = T.StructType(
    [
        T.StructField("impression_id", T.LongType()),
        T.StructField("variant_id", T.LongType()),
    ]
)

# The parsed form of one usage log line.
USAGE_EVENT = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("data", T.MapType(T.StringType(), T.StringType())),
    ]
)

TABLES = {
    "news": NEWS,
    "behaviors": BEHAVIORS,
    "headline_batch": HEADLINE_BATCH,
    "usage_log": USAGE_LOG,
    "candidate_responses": CANDIDATE_RESPONSES,
    "title_vectors": TITLE_VECTORS,
    "headline_variants": HEADLINE_VARIANTS,
    "variant_assignments": VARIANT_ASSIGNMENTS,
}

SPLITS = ("train", "val", "test")
LABELLED_SPLITS = ("train", "val")
