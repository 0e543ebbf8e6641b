"""Reports read from stored tables equal the reports computed from raw rows,
and a slice read prunes to one month's partition."""

import io
from contextlib import redirect_stdout

from mentionlab.plans import core, dashboard, etl, text
from mentionlab.session import scratch_path
from tests.oracle import rows_of


def test_stored_reports_match_direct(spark, sf001):
    target = scratch_path(spark, "dash")
    etl.influencer_etl_job(spark, sf001, target=target)
    args = ("Norvik", "Pulse", 2018, 6)
    assert rows_of(dashboard.top_authors(spark, target, *args)) == rows_of(
        core.top_authors_job(spark, sf001))
    assert rows_of(dashboard.score_distribution(spark, target, *args)) == rows_of(
        core.score_distribution_job(spark, sf001))
    assert rows_of(dashboard.comment_report(spark, target, *args)) == rows_of(
        text.comment_report_job(spark, sf001))
    buf = io.StringIO()
    with redirect_stdout(buf):
        dashboard.top_authors(spark, target, *args).explain(mode="formatted")
    plan = buf.getvalue()
    assert "PartitionFilters" in plan and "year" in plan.split("PartitionFilters")[1].split("\n")[0]
    assert "EqualTo(brand,Norvik)" in plan
    brands = [r["brand"] for r in dashboard.brand_options(spark, target).collect()]
    assert brands == sorted(brands) and "Norvik" in brands
    from mentionlab.sources.tables import create_table_as, table_exists
    name = "dash_scores_check"
    assert not table_exists(spark, name)
    create_table_as(dashboard.stored_scores(spark, target), name, scratch_path(spark, name))
    assert table_exists(spark, name)
