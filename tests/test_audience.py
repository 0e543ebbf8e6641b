"""Bursts, distinctive terms, reactions and forecasts, on small rows made up for the tests."""

import datetime as dt
import math

import pytest

from mentionlab.operators import audience as A
from mentionlab.plans import audience as P
from tests.oracle import assert_same_bag


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bursts_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_bag(P.mention_bursts_job(spark, tables), tables, P.MENTION_BURSTS_SQL)


def test_burst_needs_a_full_window_and_a_strict_excess(spark):
    start = dt.datetime(2018, 1, 1, 12)
    rows = [("b", "p", "a", start + dt.timedelta(days=d)) for d in range(28)]
    rows += [("b", "p", "a", start + dt.timedelta(days=28))]        # as usual
    rows += [("b", "p", x, start + dt.timedelta(days=29)) for x in "aab"]
    rows += [("b", "q", x, start + dt.timedelta(days=5)) for x in "abcdef"]  # too early
    rows += [("b", "p", "a", None)]
    df = spark.createDataFrame(rows, "brand string, product string, author string, created_time timestamp_ntz")
    assert [tuple(r) for r in A.mention_bursts(df).collect()] == [
        ("b", "p", dt.date(2018, 1, 30), 3, 2, 1.0)]


def test_distinctive_terms(spark):
    rows = [("Acme", "Fox", "Acme Fox camera rocks"), ("Acme", "Fox", "Fox's camera of Acme"),
            ("Acme", "Fox", "Fox's camera of Acme"), ("Zed", "Owl", "Zed Owl rocks loudly")]
    df = spark.createDataFrame(rows, "brand string, product string, text string")
    got = {(r.brand, r.rank): r for r in A.distinctive_terms(df).collect()}
    assert [got["Acme", i].term for i in (1, 2)] == ["camera", "of"]
    assert ("Acme", 3) not in got
    first = got["Acme", 1]
    assert (first.texts, first.other_texts) == (2, 0)
    assert first.score == pytest.approx(2 * 2 * math.log(2 / (2 * 2 / 3)))
    assert [got["Zed", i].term for i in (1, 2)] == ["loudly", "rocks"]
    assert A.distinctive_terms(df.where("brand = 'Zed'")).count() == 0


def test_reactions(spark):
    mentions = spark.createDataFrame(
        [("m1", "ann", "Acme", "Fox"), ("m1", "ann", "Acme", "Owl"), ("m2", "bob", "Acme", "Fox")],
        "id string, author string, brand string, product string")
    comments = spark.createDataFrame(
        [("r1", "bob", "Good. Nice.", "t1_m1"), ("r2", "cat", "bad", "t1_m1"), ("r3", "cat", None, "t1_m1"),
         ("r4", "ann", "good", "t1_m1"), ("r5", "[deleted]", "good", "t1_m1"), ("r6", None, "good", "t1_m1"),
         ("r7", "cat", "good", "t3_m2"), ("r8", "dan", "Good. Bad.", "t1_m1")],
        "id string, author string, body string, parent_id string")
    weights = spark.createDataFrame([("good", 5), ("nice", 5), ("bad", -5)], "feature string, weight long")
    got = sorted(tuple(r) for r in A.audience_reaction(mentions, comments, weights).collect())
    assert got == [("ann", "Acme", "Fox", 4, 1, 1, 2), ("ann", "Acme", "Owl", 4, 1, 1, 2)]


def test_forecast_picks_the_decay_that_fits(spark):
    schema = "year int, month int, author string, brand string, product string, score long"
    rows = [(2018, m, "steady", "b", "p", 10) for m in range(1, 13)]
    rows += [(2018, m, "rising", "b", "p", 2 ** m) for m in range(1, 13)]
    rows += [(2018, 12, "new", "b", "p", 7), (None, None, "undated", "b", "p", 9)]
    df = spark.createDataFrame(rows, schema)
    got = {r.author: r for r in A.forecast_author_scores(df).collect()}
    assert set(got) == {"steady", "rising", "new"}
    assert all((r.year, r.month) == (2019, 1) for r in got.values())
    assert (got["steady"].forecast, got["rising"].forecast, got["new"].forecast) == (10, 4096, 7)
    assert (got["rising"].last_score, got["rising"].active_months) == (4096, 12)
    assert A.forecast_author_scores(df.where("false")).count() == 0
