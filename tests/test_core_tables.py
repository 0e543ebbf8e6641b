"""Core jobs over the shared tables, checked against independent SQL."""

import pytest

from mentionlab.plans import core
from tests.oracle import assert_same_bag

CASES = [
    ("project_comments", core.project_comments_job, None),
    ("epoch_to_time", core.epoch_to_time_job, core.EPOCH_TO_TIME_SQL),
    ("clean_comments", core.clean_comments_job, core.CLEAN_COMMENTS_SQL),
    ("catalog_load", core.catalog_load_job, core.CATALOG_SQL),
    ("community_slug", core.community_slug_job, core.COMMUNITY_SLUG_SQL),
    ("mention_join", core.mention_join_job, core.MENTION_JOIN_SQL),
    ("filter_communities", core.filter_communities_job, core.FILTER_COMMUNITIES_SQL),
    ("find_mentions", core.find_mentions_job, core.FIND_MENTIONS_SQL),
    ("author_scores", core.author_scores_job, core.AUTHOR_SCORES_SQL),
    ("best_comments", core.best_comments_job, core.BEST_COMMENTS_SQL),
    ("distinct_brands", core.distinct_brands_job, core.DISTINCT_BRANDS_SQL),
    ("distinct_products", core.distinct_products_job, core.DISTINCT_PRODUCTS_SQL),
    ("filter_slice", core.filter_slice_job, core.FILTER_SLICE_SQL),
    ("profile_link", core.profile_link_job, core.PROFILE_LINK_SQL),
    ("leaderboards_all_slices", core.leaderboards_all_slices_job,
     core.LEADERBOARDS_ALL_SLICES_SQL),
    ("validate_comments", core.validate_comments_job, core.VALIDATE_COMMENTS_SQL),
]

ORDERED = [
    ("score_distribution", core.score_distribution_job, core.SCORE_DISTRIBUTION_SQL),
    ("top_authors", core.top_authors_job, core.TOP_AUTHORS_SQL),
]


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[2]], ids=[c[0] for c in CASES if c[2]])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_bag(job(spark, tables), tables, sql)


@pytest.mark.parametrize("name,job,sql", ORDERED, ids=[c[0] for c in ORDERED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ordered_matches_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    n = assert_same_bag(job(spark, tables), tables, sql, ordered=True)
    if which == "sf001":
        assert n > 0


def test_split_valid_matches_reasons(spark, odd):
    from pyspark.sql import functions as F

    from mentionlab.operators.clean import split_valid
    from mentionlab.plans.tables import read_comments

    raw = read_comments(spark, odd)
    valid, quarantine = split_valid(raw)
    reasons = core.validate_comments_job(spark, odd)
    assert valid.count() == reasons.where(F.col("reason").isNull()).count()
    assert quarantine.count() == reasons.where(F.col("reason").isNotNull()).count()
    assert valid.count() + quarantine.count() == raw.count()
