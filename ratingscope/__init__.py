"""ratingscope: review analytics on Spark.

Ranks businesses, categories and states from business, review and reviewer
records; follows leaders' ratings year by year; ingests raw JSON feeds in
batch and as streams; and writes reports and chart-ready tables.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
