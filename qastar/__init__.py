"""qastar: a Spark-native warehouse for question-and-answer community data.

The package lands raw question, answer, user and tag exports as year-sliced and
dated Parquet directories, loads them into a raw layer, keeps the latest
version of every question, and publishes a star schema (two facts, two
dimensions and a question-to-tag bridge) with monthly partitions and sorted
files. On top of the star schema it provides trend, quality, engagement,
answer-performance, data-quality, incremental, streaming, graph and learning
jobs, all expressed as Spark DataFrame plans.
"""

__all__ = ["session", "schemas"]
