"""Erasing deleted names and texts, and replacing tables across a stop.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from mentionlab.operators import recrawl
from mentionlab.operators.recrawl import deleted_ids, erase_deleted, upsert_current
from mentionlab.plans import upkeep
from mentionlab.schemas import RAW_COMMENT_SCHEMA
from mentionlab.session import scratch_path
from mentionlab.sources import replace


def _raw(spark, rows):
    names = RAW_COMMENT_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], RAW_COMMENT_SCHEMA)


def test_erase_deleted(spark):
    rows = [
        dict(id="a", retrieved_on=1, author="ann", author_flair_text="vip", body="hello"),
        dict(id="a", retrieved_on=2, author="[deleted]", body="hello"),
        dict(id="b", retrieved_on=None, author="[deleted]", body="old"),
        dict(id="b", retrieved_on=1, author="bob", body="[deleted]"),
        dict(id="c", retrieved_on=1, author="cat", body="[removed]"),
        dict(id="d", retrieved_on=1, author="dan", body="one"),
        dict(id="d", retrieved_on=1, author="[deleted]", body="two"),
        dict(id=None, retrieved_on=1, author="eve", body="three"),
        dict(id="a", retrieved_on=1, author="ann", author_flair_text="vip", body="hello"),
    ]
    raw = _raw(spark, rows)
    purged = erase_deleted(raw, deleted_ids(raw))
    assert purged.columns == raw.columns
    got = sorted(((r.id, r.author, r.author_flair_text, r.body) for r in purged.collect()), key=repr)
    assert got == sorted([
        ("a", "[deleted]", None, "hello"), ("a", "[deleted]", None, "hello"), ("a", "[deleted]", None, "hello"),
        ("b", "[deleted]", None, "[deleted]"), ("b", "bob", None, "[deleted]"), ("c", "cat", None, "[removed]"),
        ("d", "[deleted]", None, "one"), ("d", "[deleted]", None, "two"), (None, "eve", None, "three"),
    ], key=repr)
    assert erase_deleted(purged, deleted_ids(purged)).exceptAll(purged).count() == 0


def test_a_stop_while_replacing_loses_no_rows(spark, monkeypatch):
    path = scratch_path(spark, "replaced")
    schema = "k int, v string"
    replace.replace_table(spark.createDataFrame([(1, "a"), (2, "b")], schema), path, ["k"])
    new = spark.createDataFrame([(2, "c")], schema)
    finish = replace.finish_replace
    calls = []

    def stopped(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped before the move")
        finish(*args)

    monkeypatch.setattr(replace, "finish_replace", stopped)
    with pytest.raises(RuntimeError):
        replace.replace_table(new, path, ["k"], only_given=True)
    assert {(r.k, r.v) for r in spark.read.parquet(path).collect()} == {(1, "a"), (2, "b")}
    for _ in range(2):
        finish(spark, path, ["k"], True)
        assert {(r.k, r.v) for r in spark.read.parquet(path).collect()} == {(1, "a"), (2, "c")}


def test_results_follow_a_purge(spark):
    from mentionlab.plans.etl import influencer_etl, read_result, table_dir
    from mentionlab.schemas import AUTHOR_SCORE_COLUMNS

    common = dict(subreddit="gadgets", score=5, body="Acme Fox is good", created_utc="1527811200")
    raw = _raw(spark, [
        dict(common, id="a", retrieved_on=1, author="ann"),
        dict(common, id="a", retrieved_on=2, author="[deleted]"),
        dict(common, id="b", retrieved_on=1, author="bob", created_utc="1530403200"),
        dict(common, id="c", retrieved_on=1, author="cat", created_utc="oops"),
        dict(common, id="c", retrieved_on=2, author="[deleted]", created_utc="oops"),
    ])
    catalog = spark.createDataFrame([("Acme", "Fox")], "brand string, product string")
    weights = spark.createDataFrame([("good", 5)], "feature string, weight long")
    path, target = scratch_path(spark, "raw"), scratch_path(spark, "results")
    raw.write.parquet(path)
    influencer_etl(spark, raw, catalog, weights, target)

    def authors():
        return {r.author for r in read_result(spark, table_dir(target, "author_scores"),
                                              AUTHOR_SCORE_COLUMNS).collect()}

    assert authors() == {"ann", "bob", "cat"}
    assert upkeep.purge_deleted_comments(spark, path, catalog, weights, target).count() == 5
    assert authors() == {"bob"}


@pytest.mark.parametrize("job", ["purge", "refresh"])
def test_texts_are_not_checkpointed(spark, monkeypatch, job):
    # Spark writes checkpoints uncompressed; texts belong in stored tables.
    raw = _raw(spark, [dict(id="a", subreddit="gadgets", score=5, body="Acme Fox is good", created_utc="1527811200",
                            retrieved_on=1, author="ann")])
    catalog = spark.createDataFrame([("Acme", "Fox")], "brand string, product string")
    weights = spark.createDataFrame([("good", 5)], "feature string, weight long")
    path, target = scratch_path(spark, "raw"), scratch_path(spark, "results")
    raw.write.parquet(path)
    columns, checkpoint = set(), type(raw).checkpoint

    def noted(df, *args):
        columns.update(df.columns)
        return checkpoint(df, *args)

    monkeypatch.setattr(type(raw), "checkpoint", noted)
    if job == "purge":
        upkeep.purge_deleted_comments(spark, path, catalog, weights, target)
    else:
        current = scratch_path(spark, "current")
        upsert_current(spark, raw, current)
        crawl = raw.withColumns({"retrieved_on": F.lit(2).cast("long"), "score": F.lit(7).cast("long")})
        upkeep.refresh_after_crawl(spark, crawl, current, catalog, weights, target)
    assert not columns & {"body", "text"}


def test_refresh_compares_only_crawled_ids(spark, monkeypatch):
    common = dict(subreddit="gadgets", score=5, body="Acme Fox is good", created_utc="1527811200", retrieved_on=2)
    raw = _raw(spark, [dict(common, id=i, author=f"a{i}") for i in "abcd"])
    # A newer version, an older one, a repeated new comment and a row without an id.
    crawl = _raw(spark, [dict(common, id="a", author="[deleted]", retrieved_on=3), dict(common, id="b", author="old", retrieved_on=None),
                         dict(common, id="e", author="ae"), dict(common, id="e", author="ae"), dict(common, author="none")])
    catalog = spark.createDataFrame([("Acme", "Fox")], "brand string, product string")
    weights = spark.createDataFrame([("good", 5)], "feature string, weight long")
    current, target = scratch_path(spark, "current"), scratch_path(spark, "results")
    upsert_current(spark, raw, current)
    compared, latest = [], recrawl.latest_versions

    def noted(rows, *args):
        compared.extend(rows.inputFiles())
        return latest(rows, *args)

    monkeypatch.setattr(recrawl, "latest_versions", noted)
    for _ in range(2):
        master = upkeep.refresh_after_crawl(spark, crawl, current, catalog, weights, target)
        assert sorted(r.author for r in master.collect()) == ["ab", "ac", "ad", "ae"]
        stored = recrawl.read_current(spark, current).collect()
        assert sorted((r.id, r.author) for r in stored) == [("a", "[deleted]"), ("b", "ab"), ("c", "ac"), ("d", "ad"), ("e", "ae")]
    # The stored table is large: its other rows go through no comparison of versions.
    table = current.rpartition("/")[2]
    assert compared and not [file for file in compared if table in file]
