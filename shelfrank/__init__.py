"""Search relevance for product catalogs on Apache Spark.

The library computes twelve text-match features for each query-product pair, trains models on
human relevance labels, and scores new pairs in batch or streaming mode.
"""

__version__ = "0.1.0"
