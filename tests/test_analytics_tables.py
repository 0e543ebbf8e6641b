"""Summary and audit jobs over the shared tables, checked against SQL."""

import pytest

from mentionlab.plans import analytics as A
from tests.oracle import assert_same_bag

CASES = [
    ("monthly_brand_summary", A.monthly_brand_summary_job, A.MONTHLY_BRAND_SUMMARY_SQL),
    ("pair_score_trend", A.pair_score_trend_job, A.PAIR_SCORE_TREND_SQL),
    ("author_rank_change", A.author_rank_change_job, A.AUTHOR_RANK_CHANGE_SQL),
    ("new_influencers", A.new_influencers_job, A.NEW_INFLUENCERS_SQL),
    ("author_brand_breadth", A.author_brand_breadth_job, A.AUTHOR_BRAND_BREADTH_SQL),
    ("author_lifetime_scores", A.author_lifetime_scores_job, A.AUTHOR_LIFETIME_SCORES_SQL),
    ("community_mention_share", A.community_mention_share_job, A.COMMUNITY_MENTION_SHARE_SQL),
    ("unmentioned_pairs", A.unmentioned_pairs_job, A.UNMENTIONED_PAIRS_SQL),
    ("brand_cooccurrence", A.brand_cooccurrence_job, A.BRAND_COOCCURRENCE_SQL),
    ("late_rows_by_month", A.late_rows_by_month_job, A.LATE_ROWS_BY_MONTH_SQL),
    ("months_to_rerun", A.months_to_rerun_job, A.MONTHS_TO_RERUN_SQL),
    ("raw_quality_report", A.raw_quality_report_job, A.RAW_QUALITY_REPORT_SQL),
    ("score_histogram", A.score_histogram_job, A.SCORE_HISTOGRAM_SQL),
    ("bot_share", A.bot_share_job, A.BOT_SHARE_SQL),
    ("thread_influence", A.thread_influence_job, A.THREAD_INFLUENCE_SQL),
    ("recrawl_upsert", A.recrawl_upsert_job, A.RECRAWL_UPSERT_SQL),
    ("current_author_scores", A.current_author_scores_job, A.CURRENT_AUTHOR_SCORES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_bag(job(spark, tables), tables, sql)
