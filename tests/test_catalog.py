"""Catalog loading and matching with catalogs over the broadcast bound."""

import os

from mentionlab.operators import clean as C
from mentionlab.operators import mentions as M
from mentionlab.plans import core
from mentionlab.plans.tables import read_catalog, read_comments
from mentionlab.session import scratch_path
from mentionlab.sources.catalog import catalog_load
from tests.oracle import assert_same_bag, rows_of


def test_large_catalog_gives_the_same_mentions(spark, sf001):
    clean = C.clean_comments(read_comments(spark, sf001))
    catalog = read_catalog(spark, sf001)
    matched = M.find_mentions(clean, catalog, max_pairs=3)
    assert_same_bag(matched, sf001, core.FIND_MENTIONS_SQL)
    joined = M.mention_join(clean, catalog, max_pairs=2)
    assert_same_bag(joined, sf001, core.MENTION_JOIN_SQL)


def test_large_catalog_on_odd_rows(spark, odd):
    clean = C.clean_comments(read_comments(spark, odd))
    catalog = read_catalog(spark, odd)
    found = M.find_mentions(clean, catalog, max_pairs=3)
    assert_same_bag(found, odd, core.FIND_MENTIONS_SQL)
    joined = M.mention_join(clean, catalog, max_pairs=2)
    assert_same_bag(joined, odd, core.MENTION_JOIN_SQL)


def test_large_catalog_matches_blank_null_and_repeated_names_alike(spark):
    # Made-up catalog rows as they come before normalisation.
    catalog = spark.createDataFrame(
        [("Quell", "Q5"), ("Quell", "Q50"), ("Quell", "Q5"), ("", "Q5"), (None, "Q5"), ("Norvik", None)],
        "brand string, product string")
    clean = spark.createDataFrame(
        [(1, "Quell Q50 beats Q5", "gadgets"), (2, "Norvik Hub", "gadgets"), (3, None, "gadgets")],
        "id int, body string, subreddit string")
    whole = sorted(rows_of(M.mention_join(clean, catalog)))
    assert len(whole) == 4
    assert sorted(rows_of(M.mention_join(clean, catalog, max_pairs=1))) == whole


def test_csv_catalog(spark, odd):
    path = scratch_path(spark, "catalog-csv")
    local = path.replace("file://", "").replace("file:", "")
    os.makedirs(local, exist_ok=True)
    # A made-up catalog file with padding, a repeat and a blank product.
    with open(os.path.join(local, "brand_product.csv"), "w", encoding="utf-8") as f:
        f.write("brand,product\nAcme     ,Rocket\nAcme,Rocket\nCafé Nube,Brew Mini \nOrbit,\n")
    got = sorted(rows_of(catalog_load(spark, path, fmt="csv")))
    assert got == [("Acme", "Rocket"), ("Café Nube", "Brew Mini")]
    raw = sorted(rows_of(catalog_load(spark, path, normalize=False, fmt="csv")), key=repr)
    assert len(raw) == 4
