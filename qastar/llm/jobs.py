"""Ready-to-run corpus jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder that holds ``documents``,
``labels`` and ``embeddings`` (each as ``<name>.parquet``), applies one operator
to the whole table and returns its result. Packed ids are summed up here as
checksums; the operators themselves return texts, spans, ids and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qastar.llm import (
    bpe,
    license_scan,
    line_dedup,
    minhash,
    mixing,
    packing,
    resampling,
    secrets,
    simhash,
    token_files,
    toxicity,
    vector_search,
)
from qastar.session import stored
from qastar.sources.tables import scan_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def _id_count(packed: str) -> Column:
    """Number of ids packed into four bytes each."""
    return F.floor(F.octet_length(packed) / 4).cast("long")


def license_paragraphs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence paragraph with its family, calibrated probability and template likeness."""
    return license_scan.scan_licenses(scan_table(spark, source_dir, "documents"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its secrets by kind, and all spans as ``kind:start:end``."""
    found = secrets.scan_secrets(scan_table(spark, source_dir, "documents"))
    text_of = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter("spans", lambda s: s["kind"] != "entropy")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    return found.select(
        "doc_id", *counts,
        F.sha2(F.array_join(F.transform(base, text_of), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", text_of), ",").alias("spans"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(
        scan_table(spark, source_dir, "documents"), bpe.tokenizer_file(BYTE_VOCABULARY), end_id=0
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset",
    )


def token_file_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as token files, and report every document as read back from them."""
    manifest = token_files.write_token_files(
        scan_table(spark, source_dir, "documents"), bpe.tokenizer_file(WORD_VOCABULARY), end_id=2
    )
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", _id_count("ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest_neighbours(
        scan_table(spark, source_dir, "embeddings"), lambda vec_id: vec_id % 20 == 0, k=20
    )


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the near-duplicate group it belongs to."""
    return simhash.near_duplicates(scan_table(spark, source_dir, "documents"))


def tokenizer_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = bpe.round_trip(
        scan_table(spark, source_dir, "documents"), bpe.tokenizer_file(BYTE_VOCABULARY)
    )
    return coded.select(
        "doc_id", _id_count("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def edited_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint likeness of every document to its half-replaced text and to its successor."""
    compared = minhash.compare_with_edited(scan_table(spark, source_dir, "documents"))
    return compared.select(
        "doc_id", "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        minhash.as_hex("print").alias("fingerprint"),
        minhash.as_hex("edited_print").alias("edited_fingerprint"),
        "near_edited", "near_next",
    )


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats, and how many were taken out."""
    return line_dedup.drop_boilerplate_lines(
        scan_table(spark, source_dir, "documents"), removed_col="removed_lines"
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    documents = scan_table(spark, source_dir, "documents")
    model = toxicity.fit_on_labels(documents, scan_table(spark, source_dir, "labels"))
    return toxicity.score(documents, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document go into a mix of one and a half times the corpus.

    Sources, in the order of their names, weigh 3, 1 and 2 in turn, and no
    document is taken more than twice.
    """
    docs = scan_table(spark, source_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")
    )
    docs = stored(docs, "document-sizes")
    # One row a source.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    weights = docs.select("source").distinct().withColumn(
        "weight", F.element_at(F.array(F.lit(2), F.lit(3), F.lit(1)), turn + 1)
    )
    plan = mixing.plan_mix(docs, weights, share=1.5, most=2.0, size=F.col("size"))
    return mixing.with_copies(docs, plan).select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken")
    )


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance weights of all documents towards the benchmark's words, and the tenth drawn."""
    drawn = resampling.resample(
        scan_table(spark, source_dir, "documents"), scan_table(spark, source_dir, "benchmark")
    )
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
