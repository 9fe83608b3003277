import pytest


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Made-up rows: NULL ids and texts, empty and long texts, repeats, a column whose name clashes."""
    words = " ".join(f"w{i}" for i in range(3000))
    rows = [(1, "one two three four five six seven eight nine ten eleven", "en"), (2, None, None), (None, "", "en"),
            (3, words, "en"), (4, words + " end", "de"), (3, words, "en"), (5, " \n\t", "en"), (6, "x" * 20000, "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "lang AS source", "length(text) AS n_chars", "1 AS label", "'kept' AS component")
