import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, block string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls in every column, empty and long texts, repeated rows, a clashing column name."""
    passage = " ".join(f"shared{k}" for k in range(30))
    rows = [
        (1, "Alpha beta gamma delta " + passage, "en", "a", 1, "x"),
        (2, "other words first " + passage + " and then some", "en", "a", None, None),
        (3, "other words first " + passage + " and then some", None, None, 2, "x"),
        (3, "other words first " + passage + " and then some", None, None, 2, "x"),
        (4, None, "en", "b", None, None), (5, "", "en", "b", 0, None), (6, " \t\n", "en", "b", 3, None),
        (7, "één", "fr", "b", 3, None), (None, "no id but " + passage, "en", "a", 9, None),
        (8, " ".join(f"w{k % 997}" for k in range(60_000)), "en", "a", None, None), (9, "x" * 300_000, "en", "a", 1, None),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
