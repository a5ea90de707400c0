"""engagekit: news headline engagement analytics on Spark.

Impression logs and article catalogues go in; click-through rates, headline
features, insight reports, an engagement classifier, similar-article search and
scored headline rewrites come out.  Every job is a DataFrame-in, DataFrame-out
function that Catalyst plans end to end.

Layout:
    sources    readers of the raw tables, validation, sinks
    functions  column expressions (text measures, scorers, vector maths)
    operators  DataFrame -> DataFrame building blocks
    plans      named jobs taking (spark, data_dir) that read the tables
    streaming  incremental forms of the CTR and usage counters
"""

# Stored results of another version are not opened; raise it when their layout or values change.
__version__ = "0.3.0"

__all__ = ["session"]
