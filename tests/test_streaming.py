"""Streaming jobs against their reference SQL, and a restart from the checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from qastar import schemas
from qastar.reference_sql import reference_sql
from qastar.session import new_run_dir
from qastar.streaming import jobs
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_dir

QUERIES = [
    "stream_latest_questions",
    "stream_fact_answers",
    "stream_first_answer_time",
    "stream_questions_per_tag_month",
    "stream_user_sessions",
]


def _split_files(spark, source_dir, name, parts, folder):
    """The source written as several files, so the stream sees several micro-batches."""
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    bucket = F.pmod(F.xxhash64("id"), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_fact_answers_restart_neither_loses_nor_repeats(spark):
    source = data_dir("odd")
    root = new_run_dir(spark, "test-stream-facts")
    parts = _split_files(spark, source, "posts_answers", 3, f"{root}/in")
    inbox, table, checkpoint = f"{root}/inbox", f"{root}/facts", f"{root}/ckpt"
    for p in parts:
        spark.read.parquet(p).write.mode("append").parquet(inbox)
        stream = jobs.read_stream(spark, inbox, schemas.POSTS_ANSWERS)
        jobs.stream_fact_answers(stream, table, checkpoint)
    expected = duckdb_result(source, reference_sql("fact_answers"))
    assert_same_rows(jobs.read_fact_answers_sink(spark, table), expected)
