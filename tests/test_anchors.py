"""Catalogs too large to compare every comment with every pair."""

import random
from collections import Counter

from mentionlab.operators.anchors import match_anchored
from mentionlab.operators.mentions import find_mentions, mention_join
from mentionlab.schemas import MENTION_COLUMNS

CLEAN = "year int, month int, author string, body string, score bigint, subreddit string"


def test_a_hundred_thousand_pairs_equal_brute_force(spark):
    pick = random.Random(5)
    letters = "abcdefghij QX-é漢"

    def name(longest):
        return "".join(pick.choices(letters, k=pick.randint(1, longest))).strip()

    # Made-up names, some of one letter, contained in others, repeated or missing.
    pairs = [(name(9), name(7)) for _ in range(100_000)] + [("a", "b"), ("a", "b"), ("", "cde"), (None, "a"), ("a", None)]
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 60))) for _ in range(60)]
    texts += [" ".join(x or "" for x in pick.choice(pairs)) + "\n end" for _ in range(60)] + [texts[3], None, "", "😀😀 a b"]
    comments = [(2018, 6, f"u{k % 7}", x, k, pick.choice(["gadgets", "ab", "x"])) for k, x in enumerate(texts)]
    wanted = Counter((row, b, p) for row in comments if row[3] is not None
                     for b, p in pairs if b is not None and p is not None and b in row[3] and p in row[3])
    df, catalog = spark.createDataFrame(comments, CLEAN), spark.createDataFrame(pairs, "brand string, product string")
    found = Counter((tuple(r)[:6], r["brand"], r["product"]) for r in mention_join(df, catalog).collect())
    assert found == wanted and len(found) > 1000
    kept = Counter(tuple(r) for r in find_mentions(df, catalog).select(*MENTION_COLUMNS).collect())

    def near(row, pair):
        return row[5] == "gadgets" or row[5] in [x.replace(" ", "").lower() for x in pair]

    assert kept == Counter({(*row[:5], *pair): n for (row, *pair), n in wanted.items() if near(row, pair)})


def test_anchored_catalog_in_parts(spark):
    pairs = [("Norvik", f"Pulse {k}") for k in range(50)] * 2
    df = spark.createDataFrame([("Norvik Pulse 7 and Pulse 41",), ("Pulse 3",), (None,)], "body string")
    catalog = spark.createDataFrame(pairs, "brand string, product string")
    for most in (30, 1000):
        found = match_anchored(df, catalog, max_pairs=most).collect()
        assert Counter(r["product"] for r in found) == {"Pulse 7": 2, "Pulse 4": 2, "Pulse 41": 2}
    assert match_anchored(df, catalog.limit(0)).count() == 0
