"""The stored-table jobs: full build, single-month rerun, named tables."""

import pytest
from pyspark.sql import functions as F

from mentionlab.functions.time import epoch_to_time
from mentionlab.plans import etl, text
from mentionlab.plans.tables import read_catalog, read_comments, read_model
from mentionlab.schemas import AUTHOR_SCORE_COLUMNS, MASTER_COLUMNS
from mentionlab.session import scratch_path
from tests.oracle import rows_of


def _bag(df):
    return sorted(rows_of(df), key=repr)


@pytest.fixture(scope="module")
def built(spark, sf001):
    target = scratch_path(spark, "etl-test")
    master = etl.influencer_etl_job(spark, sf001, target=target)
    return target, _bag(master)


def test_master_equals_join_and_rerun_is_stable(spark, sf001, built):
    target, master = built
    assert master == _bag(text.master_join_job(spark, sf001))
    assert all(r[3] <= r[4] and r[3] >= 2 for r in master)
    again = etl.influencer_etl_job(spark, sf001, target=target)
    assert _bag(again) == master
    scores = etl.read_result(spark, etl.table_dir(target, etl.SCORES), AUTHOR_SCORE_COLUMNS)
    assert scores.where(F.col("year").isNull()).count() > 0


def test_rerun_month_replaces_only_that_month(spark, sf001):
    raw, catalog, model = read_comments(spark, sf001), read_catalog(spark, sf001), read_model(spark, sf001)
    target = scratch_path(spark, "rerun-test")
    etl.influencer_etl(spark, raw, catalog, model, target)
    before = {n: _bag(etl.read_result(spark, etl.table_dir(target, n), cols)) for n, cols in
              ((etl.SCORES, AUTHOR_SCORE_COLUMNS), (etl.MASTER, MASTER_COLUMNS))}
    # Late rows: drop half of the rows, as if the month's archive were replaced.
    changed = raw.where(F.pmod(F.xxhash64("id"), F.lit(2)) == 0)
    got = etl.rerun_month(spark, changed, catalog, model, target, 2018, 6)
    fresh_target = scratch_path(spark, "rerun-fresh")
    fresh = etl.influencer_etl(spark, changed, catalog, model, fresh_target)
    in_month = (F.col("year") == 2018) & (F.col("month") == 6)
    assert _bag(got) == _bag(fresh.where(in_month))
    after = _bag(etl.read_result(spark, etl.table_dir(target, etl.SCORES), AUTHOR_SCORE_COLUMNS))
    others = [r for r in before[etl.SCORES] if (r[0], r[1]) != (2018, 6)]
    fresh_scores = etl.read_result(spark, etl.table_dir(fresh_target, etl.SCORES),
                                   AUTHOR_SCORE_COLUMNS).where(in_month)
    assert after == sorted(others + _bag(fresh_scores), key=repr)
    # Twice gives the same tables.
    etl.rerun_month(spark, changed, catalog, model, target, 2018, 6)
    assert _bag(etl.read_result(spark, etl.table_dir(target, etl.SCORES),
                                AUTHOR_SCORE_COLUMNS)) == after


def test_rerun_clears_a_month_without_mentions(spark, odd):
    raw, catalog, model = read_comments(spark, odd), read_catalog(spark, odd), read_model(spark, odd)
    target = scratch_path(spark, "rerun-empty")
    etl.influencer_etl(spark, raw, catalog, model, target)
    created = epoch_to_time("created_utc")
    june = (F.year(created) == 2018) & (F.month(created) == 6)
    emptied = raw.where(~F.coalesce(june, F.lit(False)))
    in_month = (F.col("year") == 2018) & (F.col("month") == 6)
    before = etl.read_result(spark, etl.table_dir(target, etl.SCORES), AUTHOR_SCORE_COLUMNS)
    assert before.where(in_month).count() > 0
    others = _bag(before.where(~in_month | F.col("year").isNull()))
    assert etl.rerun_month(spark, emptied, catalog, model, target, 2018, 6).count() == 0
    for name, cols in ((etl.SCORES, AUTHOR_SCORE_COLUMNS), (etl.TOP, etl.TOP_COMMENT_COLUMNS),
                       (etl.MASTER, MASTER_COLUMNS)):
        stored = etl.read_result(spark, etl.table_dir(target, name), cols)
        assert stored.where(in_month).count() == 0
    after = etl.read_result(spark, etl.table_dir(target, etl.SCORES), AUTHOR_SCORE_COLUMNS)
    assert _bag(after) == others


def test_named_tables_fail_when_name_exists(spark, odd):
    first = etl.create_table_as_job(spark, odd)
    assert first.count() > 0
    from mentionlab.sources.tables import create_table_as
    name = [t.name for t in spark.catalog.listTables() if t.name.startswith("author_scores_")][0]
    with pytest.raises(Exception):
        create_table_as(first, name, scratch_path(spark, "dup"))
    assert spark.table(name).count() == first.count()
