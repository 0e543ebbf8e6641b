"""Sketch-based jobs stay within their stated error bounds."""

import math

from mentionlab.operators.sketches import heavy_hitters
from mentionlab.plans import analytics, core, estimates
from tests.oracle import sql_rows


def test_distinct_authors_within_bounds(spark, sf001):
    exact = {r[:4]: r[5] for r in sql_rows(sf001, analytics.MONTHLY_BRAND_SUMMARY_SQL)}
    got = {tuple(r[:4]): r["authors_est"]
           for r in estimates.approx_distinct_authors_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 20:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.1 * n


def test_quantiles_within_rank_bounds(spark, sf001):
    totals = {}
    for r in sql_rows(sf001, core.AUTHOR_SCORES_SQL):
        if r[0] is not None and r[1] is not None:
            totals.setdefault((r[0], r[1], r[3], r[4]), []).append(r[5])
    got = estimates.approx_score_quantiles_job(spark, sf001).collect()
    assert len(got) == len(totals)
    for r in got:
        values = sorted(totals[(r["year"], r["month"], r["brand"], r["product"])])
        n = len(values)
        assert r["authors"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf001):
    rows = sql_rows(sf001, f"SELECT author, count(*) FROM ({core.FIND_MENTIONS_SQL}) m GROUP BY author")
    n = sum(c for _, c in rows)
    exact = dict(rows)
    got = {r["author"]: r["mentions_est"] for r in estimates.heavy_hitter_authors_job(spark, sf001).collect()}
    for a, c in exact.items():
        if c >= 0.01 * n:
            assert a in got
    for a, est in got.items():
        assert exact[a] >= 0.009 * n
        assert abs(est - exact[a]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    # Skewed values over many partitions with only ten counters per summary.
    data = [("hot",)] * 3000 + [(f"v{i % 700}",) for i in range(7000)]
    df = spark.createDataFrame(data, "v string").repartition(13)
    got = {r["v"]: r["mentions_est"] for r in heavy_hitters(df, "v", 0.2, 0.1).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 1000


def test_sample_fraction(spark, sf001):
    n = len(sql_rows(sf001, core.FIND_MENTIONS_SQL))
    k = estimates.mention_sample_job(spark, sf001, fraction=0.1, seed=7).count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.1 * n) + 1
