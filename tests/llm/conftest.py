import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Odd rows made up for the tests: NULLs in every column, empty and blank texts,
# a repeated row, a repeated id, wide characters and one very long text.
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog.\nIt didn't stop there."),
    (1, "The quick brown fox jumps over the lazy dog.\nIt didn't stop there."),
    (1, "Another text under the same id"),
    (2, None), (3, ""), (4, " \n\t \n"), (None, "A row without an id"), (None, None),
    (5, "café　漢字 \U0001f600 é <|endoftext|> !!'s  x"),
    (6, "word " * 40_000), (7, "one"), (8, "two words"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with every odd case, and extra columns whose names operators use inside."""
    rows = [(i, t, None, None if i == 4 else "site", None) for i, t in ODD_TEXTS]
    df = spark.createDataFrame(rows, DOCUMENTS)
    for name in ("ids", "key", "bits", "copy", "range", "lines", "spans", "label", "body", "site"):
        df = df.selectExpr("*", f"'clash' AS {name}")
    return df


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
