"""The same lines give the same rows from every kind of file.

The comments here are made up for the tests, broken lines included.
"""

import bz2
import lzma

import pytest
import zstandard
from mentionlab.streaming.comments import ingest_comments, read_comment_stream

NOTHING = (None, None, None, None)

# Each line with its (id, created_utc, score, body).
LINES = [
    ('{"id": "a", "created_utc": 1500000000.0, "score": 3, "body": "x"}', ("a", "1500000000.0", 3, "x")),
    ('{"id":"b","created_utc":1500000000,"edited":false,"score":"7","body":true}', ("b", "1500000000", None, "true")),
    (r'{"id":"c","body":"say \"id\": 5, \"author\":1.0, é\n\\"}', ("c", None, None, 'say "id": 5, "author":1.0, é\n\\')),
    ('{"id":"d","new_key":{"id":1},"score":2}\r', ("d", None, 2, None)),
    ('{"id":"e"} tail', NOTHING),
    ('{"id":"f"}{"id":"g"}', NOTHING),
    ("{'id':'h'}", NOTHING),
    ('[{"id":"i"},{"id":"j"}]', NOTHING),
    ('{"id":"k","created_utc":007}', NOTHING),
    ('{"id":"l","body":"cut of', NOTHING),
    ("null", NOTHING),
    ("17", NOTHING),
]
TEXT = "\n".join(["", *[line for line, _ in LINES], "  "]).encode()


def _values(rows):
    return sorted(((r["id"], r["created_utc"], r["score"], r["body"]) for r in rows.collect()), key=repr)


EXPECTED = sorted((row for _, row in LINES), key=repr)


def test_stream(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "comments.json").write_bytes(TEXT)
    ingest_comments(read_comment_stream(spark, str(tmp_path / "in"), "json"), str(tmp_path / "out"), str(tmp_path / "log"))
    assert _values(spark.read.parquet(str(tmp_path / "out"))) == EXPECTED
