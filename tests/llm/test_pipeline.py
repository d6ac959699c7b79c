"""The corpus pipeline keeps what it should, stage by stage."""

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS


def test_stages_keep_columns_and_clean_rows(spark, odd_documents):
    source = data_dir("sf0.001")
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, source)
        assert after.columns == docs.columns, name
        docs = after
    rows = docs.collect()
    assert {None, 1, 5, 6, 7, 8} <= {r.doc_id for r in rows}  # nothing clean is lost
    clean = {text for _, text in ODD_TEXTS if text and text.strip()}
    assert clean <= {r.text for r in rows}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, source).count() > 0


def test_without_usable_labels_all_documents_stay(spark, odd_documents, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, odd_documents, scratch)
    assert kept.count() == odd_documents.count()


def test_near_duplicates_are_dropped_by_row_not_by_id(spark):
    # Made-up rows: a repeated id with different texts, and copies without an id.
    fox, river, ship = "the quick brown fox", "a river runs through the town", "ships leave at noon"
    rows = [(7, fox), (7, river), (3, fox), (None, ship), (None, ship), (None, river), (9, "one more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted(
        [(fox, 3), (river, 7), (ship, None), ("one more", 9)]
    )
