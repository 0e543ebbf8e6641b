"""The cleaning filters and the token table against hand-written rows, made up for the tests."""

import pytest

from mentionlab.operators import clean, sentiment
from mentionlab.schemas import RAW_COMMENT_COLUMNS, RAW_COMMENT_SCHEMA

COMMENTS = [
    {"id": "a", "author": "ann", "body": "good", "score": 2},
    {"id": "b", "author": "[deleted]", "body": " ", "score": 1},
    {"id": "c", "author": "[Deleted]", "body": "", "score": None},
    {"id": "d", "author": None, "body": None, "score": -5},
    {"id": "a", "author": "ann", "body": "good", "score": 2},
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([tuple(row.get(c) for c in RAW_COMMENT_COLUMNS) for row in COMMENTS], RAW_COMMENT_SCHEMA)


def _ids(rows):
    return sorted(r["id"] for r in rows.collect())


def test_each_filter_keeps_what_its_rule_allows(raw):
    assert _ids(clean.filter_nonempty(raw)) == ["a", "a", "b"]
    assert _ids(clean.filter_live_authors(raw)) == ["a", "a", "c"]
    assert _ids(clean.filter_min_score(raw)) == ["a", "a"]
    assert _ids(clean.filter_min_score(raw, above=0)) == ["a", "a", "b"]


def test_projection_keeps_every_row_and_six_columns(raw):
    rows = clean.project_comments(raw)
    assert rows.columns == ["author", "body", "created_utc", "distinguished", "score", "subreddit"]
    assert sorted(map(str, (r["author"] for r in rows.collect()))) == ["None", "[Deleted]", "[deleted]", "ann", "ann"]


def test_valid_and_quarantined_rows_are_all_rows(spark, raw, tmp_path):
    timed = raw.fillna({"created_utc": "1500000000"})
    clean.write_validated(timed, str(tmp_path / "valid"), str(tmp_path / "rest"))
    assert _ids(spark.read.parquet(str(tmp_path / "valid"))) == ["a", "a"]
    reasons = {r["id"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "rest")).collect()}
    assert reasons == {"b": "deleted_author", "c": "empty_body", "d": "null_author"}


def test_tokens_are_numbered_and_trimmed_to_terms(spark):
    sentences = spark.createDataFrame([(1, 0, "Don't  (PANIC), 42\t...")], "text_id int, sentence_no int, sentence string")
    rows = sorted(sentiment.token_table(sentences).select("token_no", "token", "term").collect())
    assert [tuple(r) for r in rows] == [(0, "Don't", "don't"), (1, "(PANIC),", "panic"), (2, "42", "42"), (3, "...", "")]
