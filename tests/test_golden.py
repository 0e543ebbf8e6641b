"""Hand-written comments whose every stage result is known.

The comments, catalog and weights are made up for the test."""

import pytest
from pyspark.sql import functions as F

from mentionlab.operators import clean as C
from mentionlab.operators import influence as I
from mentionlab.operators import mentions as M
from mentionlab.operators import reports as R
from mentionlab.operators import sentiment as S
from mentionlab.schemas import RAW_COMMENT_COLUMNS, RAW_COMMENT_SCHEMA
from mentionlab.sources.catalog import normalize_catalog

T = "1568548800"  # 2019-09-15 12:00 UTC
GOLDEN = [
    (1, "ann", T, "gadgets", 10, "Acme Rocket is great."),
    (2, "ann", T, "technology", 5, "Acme Rocket is awful."),
    (3, "bob", T, "acme", 12, "Acme Rocket is not good."),
    (4, "cy", T, "rocketpro", 7, "Acme Rocket Pro is great."),
    (5, "dee", T, "gadgets", 4, "Acme Rocket Pro is great. Support is awful."),
    (6, "eve", T, "gadgets", 3, "Acme Rocket is great."),
    (7, "eve", T, "gadgets", 3, "Acme Rocket is awful."),
    (8, "fay", T, "bluepeak", 2, "Blue Peak Tab 2 is good."),
    (9, "fay", T, "bluepeak", 2, "Blue Peak Tab 2 is good."),
    (10, "gus", T, "gadgets", 6, "Zetas sell the Z100."),
    (11, "[deleted]", T, "gadgets", 50, "Acme Rocket is great."),
    (12, None, T, "gadgets", 50, "Acme Rocket is great."),
    (13, "hal", T, "gadgets", 1, "Acme Rocket is great."),
    (14, "hal", T, "gadgets", None, "Acme Rocket is great."),
    (15, "hal", T, "gadgets", 9, ""),
    (16, "hal", T, "gadgets", 9, None),
    (17, "hal", T, "gadgets", 9, "acme rocket is great."),
    (18, "hal", T, "gadgets", 9, "Rocket is great."),
    (19, "hal", T, "Gadgets", 9, "Acme Rocket is great."),
    (20, "ivy", "1567303200", "gadgets", 8, "Acme TV is great. I love it. Remote is bad."),
    (21, "jo", "oops", "gadgets", 9, "Acme Rocket is great."),
]
CATALOG = [("Acme     ", "Rocket"), ("Acme", "Rocket Pro"), ("Acme", "Acme TV"),
           ("Blue Peak", "Tab 2"), ("Zeta", "Z10"), ("Orbit", "Lens"), ("Acme", "Rocket"),
           ("Orbit", " ")]
WEIGHTS = [(f, w) for f, w in (("great", 10**6), ("good", 10**6), ("love", 10**6),
                                ("awful", -10**6), ("bad", -10**6))]
WEIGHTS += [("not_" + f, -w) for f, w in WEIGHTS]

MASTER = {
    ("ann", "Acme", "Rocket", 10, 15, 1, "positive"),
    ("bob", "Acme", "Rocket", 12, 12, 3, "negative"),
    ("cy", "Acme", "Rocket Pro", 7, 7, 4, "positive"),
    ("dee", "Acme", "Rocket", 4, 4, 5, "negative"),
    ("dee", "Acme", "Rocket", 4, 4, 5, "positive"),
    ("dee", "Acme", "Rocket Pro", 4, 4, 5, "negative"),
    ("dee", "Acme", "Rocket Pro", 4, 4, 5, "positive"),
    ("eve", "Acme", "Rocket", 3, 6, 6, "positive"),
    ("eve", "Acme", "Rocket", 3, 6, 7, "negative"),
    ("fay", "Blue Peak", "Tab 2", 2, 4, 8, "positive"),
    ("gus", "Zeta", "Z10", 6, 6, 10, "neutral"),
    ("ivy", "Acme", "Acme TV", 8, 8, 20, "positive"),
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for i, author, ts, sub, score, body in GOLDEN:
        row = dict.fromkeys(RAW_COMMENT_COLUMNS)
        row.update(id=str(i), author=author, created_utc=ts, subreddit=sub, score=score, body=body)
        rows.append(tuple(row[c] for c in RAW_COMMENT_COLUMNS))
    raw = spark.createDataFrame(rows, RAW_COMMENT_SCHEMA)
    catalog = normalize_catalog(spark.createDataFrame(CATALOG, "brand string, product string"))
    weights = spark.createDataFrame(WEIGHTS, "feature string, weight bigint")
    return raw, catalog, weights


def test_stage_counts(golden):
    raw, catalog, _ = golden
    clean = C.clean_comments(raw)
    joined = M.mention_join(clean, catalog)
    mentions = M.find_mentions(clean, catalog)
    scores = I.author_scores(mentions)
    assert (raw.count(), clean.count(), joined.count(), mentions.count()) == (21, 15, 15, 13)
    assert scores.count() == 10 and I.best_comments(mentions).count() == 12
    assert scores.agg(F.sum("score")).first()[0] == 75
    jo = scores.where(F.col("author") == "jo").first()
    assert jo["year"] is None and jo["month"] is None


def test_master_table(golden):
    raw, catalog, weights = golden
    mentions = M.find_mentions(C.clean_comments(raw), catalog)
    top = S.best_comment_sentiment(I.best_comments(mentions), weights)
    master = I.master_join(top, I.author_scores(mentions))
    text_of = {i: body for i, _, _, _, _, body in GOLDEN}
    want = {(a, b, p, m, s, text_of[i], lab) for a, b, p, m, s, i, lab in MASTER}
    got = {(r["author"], r["brand"], r["product"], r["maxScore"], r["score"], r["body"],
            r["sentiment"]) for r in master.collect()}
    assert got == want
    assert master.where((F.col("year") != 2019) | (F.col("month") != 9)).count() == 0
    assert master.count() == len(MASTER)
    report = R.comment_report(master, "Acme", "Rocket", 2019, 9)
    assert [r["score"] for r in report.collect()] == [10, 12, 3, 3, 4, 4]
    leaders = R.top_authors(I.author_scores(mentions), "Acme", "Rocket", 2019, 9,
                            prefix="https://example.invalid/user/")
    assert [(r["author"], r["score"], r["link"]) for r in leaders.collect()] == [
        ("ann", 15, "https://example.invalid/user/ann"),
        ("bob", 12, "https://example.invalid/user/bob"),
        ("eve", 6, "https://example.invalid/user/eve"),
        ("dee", 4, "https://example.invalid/user/dee")]


def test_reporting_zone_moves_month_edge(golden):
    raw, catalog, _ = golden
    mentions = M.find_mentions(C.clean_comments(raw, tz="America/New_York"), catalog)
    ivy = mentions.where(F.col("author") == "ivy").first()
    assert (ivy["year"], ivy["month"]) == (2019, 8)
    with pytest.raises(ValueError):
        C.clean_comments(raw, tz="EDT")
