"""Spread of product talk: jobs compared with SQL, edges with made-up comments."""

from datetime import datetime

import pytest

from mentionlab.operators import overlap, threads
from tests.oracle import rows_of

MENTIONS = "brand string, product string, id string, link_id string, author string, created_utc string"


def test_overlap_of_many_authors_and_an_added_month(spark, tmp_path):
    # Made-up mentions: 60,000 authors of one brand, 40,000 of the other, 20,000 of both.
    path = str(tmp_path / "sketches")
    months = [spark.range(0, 60_000).selectExpr("2018 year", "1 month", "'A' brand", "string(id) author"),
              spark.range(40_000, 80_000).selectExpr("2018 year", "3 month", "'B' brand", "string(id) author")]
    for some in [*months, months[1]]:
        overlap.store_sketches(some, path)
    rows = rows_of(overlap.audience_overlap(spark.read.parquet(path), 3))
    assert [r[:4] for r in rows] == [(2018, 3, "A", "B")]
    assert abs(rows[0][4] - 80_000) < 4000 and abs(rows[0][5] - 20_000) < 4000
    assert rows_of(overlap.audience_overlap(spark.read.parquet(path), 2)) == []


def test_rings_of_replies(spark):
    # Everyone replies to everyone in a, b, c, d; e and a are partners; f only replies.
    pairs = [(x, y) for x in "abcd" for y in "abcd" if x != y] + [("a", "e"), ("e", "a"), ("f", "a"), ("f", "b")]
    rows = [(f"own_{x}", "t3_x", x) for x in "abcdef"] + [(f"{x}{y}{k}", f"t1_own_{y}", x) for x, y in pairs for k in range(2)]
    found = threads.coordinated_repliers(spark.createDataFrame(rows, "id string, parent_id string, author string"))
    assert sorted(rows_of(found)) == [("a", 4, 3, 0.5), ("b", 3, 3, 1.0), ("c", 3, 3, 1.0), ("d", 3, 3, 1.0)]


def test_sessions_end_after_more_than_the_gap(spark):
    times = [0, 10, 20, 31, 31, 42, -5, 100]
    rows = [("B", "P", f"c{t}", "t3_x", f"u{t % 2}", f" {t}") for t in times] + [("B", "P", None, "t3_x", "u", "3"), ("B", "P", "x", None, "u", "oops")]
    found = threads.discussion_sessions(spark.createDataFrame(rows, MENTIONS), gap=10)
    spans = sorted(((r[3] - datetime(1970, 1, 1)).total_seconds(), *r[5:]) for r in rows_of(found))
    assert spans == [(-5, 4, 2), (31, 1, 1), (42, 1, 1), (100, 1, 1)]


def test_cascades_at_the_edges_of_the_week(spark):
    week = 7 * threads.DAY
    said = [("B", "P", "m", "t3_x", "ann", "1000"), *(("B", "P", f"f{k}", "t3_x", "bob", str(1000 + at)) for k, at in enumerate([-1, 5, 10, week, week + 1])),
            ("B", "Q", "other", "t3_x", "bob", "1020"), ("B", "P", "g", "t3_x", "cat", "1500")]
    replies = [("r1", "t1_m", "bob", "1010"), ("r2", "t1_m", "bob", "1400"), ("r3", "t1_m", "ann", "1010"), ("r4", "t1_m", "[deleted]", "1"),
               ("r5", "t1_m", "cat", "1501"), ("g", "t1_f2", "cat", "1500")]
    found = threads.mention_cascades(spark.createDataFrame(replies, "id string, parent_id string, author string, created_utc string"),
                                     spark.createDataFrame(said, MENTIONS))
    assert sorted((r[2], r[3], r[6]) for r in rows_of(found)) == [("f2", "g", 490), ("m", "f2", 10), ("m", "f3", week)]
