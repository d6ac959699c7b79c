"""Streaming deduplication, fact append, per-question state, trend counts with
retraction, and answer sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from qastar import schemas
from qastar.functions import utc_month
from qastar.operators import latest_per_key
from qastar.plans import incremental, marts, staging, trends
from qastar.sources import store
from qastar.sources.store import MONTH, Layout

# Gap that ends an answer session: a session continues while the next answer
# comes at most 30 minutes after the previous one. Spark's session windows end
# exclusively, so the window gap is one microsecond longer.
SESSION_GAP = "1800000001 microseconds"


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under ``path`` (a folder or a glob) as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def stream_latest_questions(
    spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str
) -> StreamingQuery:
    """Keep the newest version of every question in the stored staging table.

    Each micro-batch is merged into the table with the staging version order
    (``incremental.upsert_stg_questions``): rows arriving late still win when
    they are newer, and a replayed batch changes nothing.
    """
    rows = staging.raw_posts(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.upsert_stg_questions(batch.sparkSession, table_path, batch)

    return _run(
        rows.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_fact_answers(source: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append answer fact rows into month partitions with Spark's exactly-once file sink."""
    facts = marts.fact_answers(staging.raw_posts(source)).withColumn(
        MONTH, utc_month("creation_date")
    )
    return _run(
        facts.writeStream.format("parquet")
        .partitionBy(MONTH)
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
        .trigger(availableNow=True)
        .start()
    )


def read_fact_answers_sink(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows the file sink committed, read through its log, without the month column."""
    schema = T.StructType(
        marts.fact_answers(spark.createDataFrame([], schemas.POSTS_ANSWERS)).schema.fields
        + [T.StructField(MONTH, T.DateType())]
    )
    return spark.read.schema(schema).parquet(table_path).drop(MONTH)


FIRST_ANSWER_LAYOUT = Layout(False, ("question_id",))


def stream_first_answer_time(
    spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str
) -> StreamingQuery:
    """Per question: distinct answers received and the first answer (earliest, then smallest id).

    State lives in the streaming aggregation; each micro-batch emits the
    questions whose state changed, and ``foreachBatch`` merges them into the
    stored table, newest state winning.
    """
    answers = staging.raw_posts(source).dropDuplicates(["id"])
    state = answers.groupBy(F.col("parent_id").alias("question_id")).agg(
        F.count(F.lit(1)).alias("answers"),
        F.min(F.struct("creation_date", "id")).alias("first"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        updates = batch.select(
            "question_id",
            "answers",
            F.col("first.id").alias("first_answer_id"),
            F.col("first.creation_date").alias("first_answer_date"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        try:
            current = store.read_table(session, table_path)
            updates = current.unionByName(updates)
        except store.TableMissingError:
            pass
        merged = latest_per_key(updates, ["question_id"], [("batch_id", "desc")])
        store.write_table(session, merged, table_path, FIRST_ANSWER_LAYOUT)

    return _run(
        state.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_first_answer_table(spark: SparkSession, table_path: str) -> DataFrame:
    return store.read_table(spark, table_path).drop("batch_id")


COUNTS_LAYOUT = Layout(False, ("tag_id", "month"))
SOURCE_VERSION = "staging_version"


def stream_questions_per_tag_month(
    spark: SparkSession,
    source: DataFrame,
    dim_tags: DataFrame,
    stg_path: str,
    counts_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Questions per tag and month, kept current as question versions arrive.

    Each micro-batch is first merged into the staging table. The months it
    touches are those where its questions lie now, plus those where they lay
    in the staging version the counts were last computed from; the counts of
    exactly those months are recomputed from the merged staging rows, which
    retracts the counts of replaced versions. A replayed batch recomputes the
    same months and changes nothing.
    """
    rows = staging.raw_posts(source)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counted_from = _counted_staging(session, counts_path, stg_path)
        incremental.upsert_stg_questions(session, stg_path, batch)
        merged_commit = store.latest_commit(session, stg_path)
        merged = store.read_table(session, stg_path)
        ids = batch.select("id").distinct()
        touched = merged.join(ids, "id", "left_semi").select(utc_month("creation_date").alias("m"))
        if counted_from is not None:
            touched = touched.unionByName(
                counted_from.join(ids, "id", "left_semi").select(
                    utc_month("creation_date").alias("m")
                )
            )
        months = [r["m"] for r in touched.distinct().collect() if r["m"] is not None]
        fresh = trends.questions_per_tag_month(
            marts.tagged_questions(store.read_months(session, stg_path, months), dim_tags)
        )
        try:
            kept = read_counts_table(session, counts_path).where(~F.col("month").isin(months))
            counts = kept.unionByName(fresh.select(*kept.columns))
        except store.TableMissingError:
            counts = fresh
        store.write_table(
            session,
            counts.withColumn(SOURCE_VERSION, F.lit(merged_commit.version)),
            counts_path,
            COUNTS_LAYOUT,
        )

    return _run(
        rows.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _counted_staging(spark: SparkSession, counts_path: str, stg_path: str) -> DataFrame | None:
    """The staging version the stored counts were computed from, if any."""
    try:
        counts = store.read_table(spark, counts_path)
    except store.TableMissingError:
        return None
    row = counts.select(SOURCE_VERSION).limit(1).collect()
    if not row:
        return None
    version = store.commit_of(spark, stg_path, row[0][SOURCE_VERSION])
    return store.read_stored(spark, version).drop(MONTH)


def read_counts_table(spark: SparkSession, counts_path: str) -> DataFrame:
    return store.read_table(spark, counts_path).drop(SOURCE_VERSION)


SESSIONS_LAYOUT = Layout(False, ("user_id", "session_start"))


def stream_user_sessions(
    spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str
) -> StreamingQuery:
    """Answer sessions per owner: bursts separated by gaps of more than 30 minutes.

    Built on Spark's session windows over the deduplicated answer stream. No
    watermark is set, so no row is ever dropped as late; without one Spark
    emits session aggregates in complete mode, and each micro-batch replaces
    the stored sessions table with the current result.
    """
    answers = (
        staging.raw_posts(source)
        .where(F.col("owner_user_id").isNotNull())
        .dropDuplicates(["id"])
    )
    sessions = answers.groupBy(
        F.col("owner_user_id").alias("user_id"),
        F.session_window("creation_date", SESSION_GAP).alias("window"),
    ).agg(
        F.min("creation_date").alias("session_start"),
        F.max("creation_date").alias("session_end"),
        F.count(F.lit(1)).alias("answers"),
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        store.write_table(
            batch.sparkSession,
            batch.select("user_id", "session_start", "session_end", "answers"),
            table_path,
            SESSIONS_LAYOUT,
        )

    return _run(
        sessions.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
