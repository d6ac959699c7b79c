"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir) and works on all that the stage
before kept. ``run`` stores every stage's result, so a lost executor costs no
earlier stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.llm import bpe, line_dedup, packing, secrets, simhash, toxicity
from qastar.llm.jobs import BYTE_VOCABULARY
from qastar.session import stored
from qastar.sources.tables import scan_table


def _with_length(docs: DataFrame) -> DataFrame:
    """The same rows, with ``n_chars`` brought up to date where the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the classifier does not call toxic; all, if no label could teach it."""
    model = toxicity.fit_on_labels(docs, scan_table(spark, source_dir, "labels"))
    if not toxicity.has_learned(model):
        return docs
    return docs.where(toxicity.scorer(model)(F.coalesce("text", F.lit(""))) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that much of their source repeats."""
    return _with_length(line_dedup.drop_boilerplate_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id.

    Rows are told apart by a number of their own, so different texts under one
    id all stay, and copies without an id go like any others.
    """
    # Stored, so that every later read sees the same numbers.
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(rows, id_col="__row").select(
        F.col("doc_id").alias("__row"), "component_id"
    )
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = (
        rows.select("__row", "doc_id").join(groups, "__row")
        .groupBy("component_id").agg(F.min(rank).alias("first"))
        .select(F.col("first.__row").alias("__row"))
    )
    return rows.join(first, "__row", "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return _with_length(docs.withColumn("text", secrets.masked("text")))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return packing.pack_documents(docs, bpe.tokenizer_file(BYTE_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = scan_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
