"""How talk about products spreads between the authors of a thread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlab.functions.time import epoch_seconds, epoch_to_time
from mentionlab.operators.clean import TOMBSTONE
from mentionlab.operators.replies import author_links
from mentionlab.session import checkpoint_root

PAIR = ["brand", "product"]
DAY = 86_400


def coordinated_repliers(current: DataFrame) -> DataFrame:
    """Authors in rings of three who have all replied to each other.

    ``author``, ``partners`` (authors with replies in both directions),
    ``rings`` and ``density``, the share of the partners' pairs that are
    partners themselves.  Each pair of partners is kept at the author with
    fewer partners, so that even one with very many has a short list there,
    and each ring is found once, from its least connected author."""
    checkpoint_root(current.sparkSession)
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    partners = (author_links(current).select("src", "dst").distinct()
                .groupBy(a.alias("a"), b.alias("b")).count().where("count = 2").select("a", "b").checkpoint())
    counts = partners.select(F.explode(F.array("a", "b")).alias("author")).groupBy("author").agg(
        F.count("*").alias("partners"))
    ends = [F.struct(F.col(f"n_{x}").alias("n"), F.col(x).alias("author")) for x in ("a", "b")]
    kept = (partners.join(counts.toDF("a", "n_a"), "a").join(counts.toDF("b", "n_b"), "b")
            .select(F.least(*ends)["author"].alias("at"), F.greatest(*ends)["author"].alias("to")))
    both = kept.join(kept.withColumnRenamed("to", "other"), "at").where("to < other")
    rings = both.join(partners, (F.col("to") == F.col("a")) & (F.col("other") == F.col("b")))
    found = rings.select(F.explode(F.array("at", "to", "other")).alias("author")).groupBy("author").agg(
        F.count("*").alias("rings"))
    pairs = F.col("partners") * (F.col("partners") - 1) / 2
    return found.join(counts, "author").select("author", "partners", "rings", (F.col("rings") / pairs).alias("density"))


def discussion_sessions(mentions: DataFrame, gap: int = DAY) -> DataFrame:
    """Bursts of talk about a pair within a thread, from mentions with ``id``,
    ``link_id`` and ``created_utc``.

    A session ends when the pair is not mentioned for more than ``gap``
    seconds.  ``started`` and ``ended`` are its first and last mention,
    ``mentions`` and ``authors`` count distinct ones.  Mentions in the same
    stretch of ``gap`` seconds always belong together, so only one row for each
    stretch is put in order, however busy the thread is."""
    key = ["link_id", *PAIR]
    rows = (mentions.withColumn("at", epoch_seconds("created_utc"))
            .where("id is not null and link_id is not null and at is not null")
            .select(*key, "id", "author", "at", F.floor(F.col("at") / gap).alias("stretch")))
    ordered = Window.partitionBy(*key).orderBy("stretch")
    stretches = rows.groupBy(*key, "stretch").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    begins = F.coalesce(F.col("first") - F.lag("last").over(ordered) > gap, F.lit(True))
    numbered = (stretches.withColumn("begins", begins.cast("int"))
                .select(*key, "stretch", F.sum("begins").over(ordered).alias("session")))
    return (rows.join(numbered, [*key, "stretch"]).groupBy(*key, "session")
            .agg(F.min("at").alias("started"), F.max("at").alias("ended"),
                 F.count_distinct("id").alias("mentions"), F.count_distinct("author").alias("authors"))
            .select(*key, *(epoch_to_time(F.col(x).cast("string")).alias(x) for x in ("started", "ended")),
                    "mentions", "authors"))


def mention_cascades(current: DataFrame, mentions: DataFrame, days: int = 7) -> DataFrame:
    """Mentions that led someone who replied to them to mention the same pair.

    ``current`` has one row per comment, ``mentions`` (with ``id`` and
    ``created_utc``) those that mention a pair.  A follow-up is written by the
    replier, no earlier than the reply and the first mention, and at most
    ``days`` after the first mention.  Follow-ups are looked up by author, pair
    and the stretch of ``days`` that they fall into, and so only near ones are
    compared."""
    span = days * DAY
    said = mentions.select(*PAIR, "id", "author", epoch_seconds("created_utc").alias("at")).where("at is not null")
    replies = current.select(F.col("parent_id"), F.col("author").alias("replier"), epoch_seconds("created_utc").alias("replied")).where(
        F.col("parent_id").startswith("t1_") & (F.col("replier") != TOMBSTONE) & F.col("replied").isNotNull())
    answered = (said.withColumn("parent_id", F.concat(F.lit("t1_"), "id")).join(replies, "parent_id")
                .where("replier != author")
                .groupBy(*PAIR, "id", "author", "at", "replier").agg(F.min("replied").alias("replied"))
                .withColumn("since", F.greatest("at", "replied")).where(F.col("since") <= F.col("at") + span))
    stretches = F.sequence(F.floor(F.col("since") / span), F.floor((F.col("at") + span) / span))
    wanted = answered.select(*PAIR, F.col("id").alias("source_id"), F.col("author").alias("source_author"), "at", "since",
                             F.col("replier").alias("followup_author"), F.explode(stretches).alias("stretch"))
    later = said.select(*PAIR, F.col("id").alias("followup_id"), F.col("author").alias("followup_author"),
                        F.col("at").alias("followed"), F.floor(F.col("at") / span).alias("stretch"))
    return (wanted.join(later, [*PAIR, "followup_author", "stretch"])
            .where((F.col("followed") >= F.col("since")) & (F.col("followed") <= F.col("at") + span))
            .select(*PAIR, "source_id", "followup_id", "source_author", "followup_author",
                    (F.col("followed") - F.col("at")).alias("delay")))
