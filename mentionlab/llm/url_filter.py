"""URL filter: host and path rules first, then two character language models.

A URL that a rule fits gets that rule's verdict.  The others are judged by how
much better a character model of accepted URLs predicts them than one of
rejected URLs does: the difference of log-likelihoods for each character.  The
models are Markov models of variable order: a context that was seen often
speaks for itself, a rare one leans on the next shorter one.  The threshold is
calibrated on URLs that the models did not learn from.

Both models live in one table of hashed counts whose size is fixed, so what
reaches the driver and the executors does not grow with the data.  A null URL,
or one without ``://``, has an empty host and path and is judged as empty text.
Without accepted or without rejected URLs to learn from, the verdict is allow.
Equal URLs have equal verdicts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.llm.words import mix, pieces, utf8
from mentionlab.session import ship_package

ORDER = 5
_BITS = 18
_TRUST = 2.0
_ENDS = (2, 3)

RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"),
)


def after_scheme(url: Column | str) -> Column:
    """What follows the first ``://``; empty without it or for a null URL."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    rest = after_scheme(url)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...], value: int) -> Column:
    """The longest fitting rule's text (value 1) or verdict (value 0); null if none fits."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule[1].partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        chosen = F.when(fits, F.lit(rule[value])).otherwise(chosen)
    return chosen


class UrlModel(NamedTuple):
    """Counts of (rejected, accepted) URLs for hashed contexts and for contexts with their next character."""

    contexts: np.ndarray
    nexts: np.ndarray
    threshold: float


def _slots(column: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """For each order, the slots of every character's context and of both together; where texts start."""
    start, end = (chr(x) for x in _ENDS)
    folded = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(column, "")), "[0-9]", "0")
    padded = pc.binary_join_element_wise(start * ORDER, folded, end, "")
    data, starts = utf8(padded)
    value = data.astype(np.uint64)
    context, contexts, nexts = np.zeros(len(data), np.uint64), [], []
    for order in range(ORDER + 1):
        if order:
            before = np.concatenate([np.zeros(order, np.uint64), value[:-order]])
            context = mix(context + before * np.uint64(0x9E3779B97F4A7C15) + np.uint64(order))
        contexts.append((mix(context) >> np.uint64(64 - _BITS)).astype(np.int64))
        nexts.append((mix(context * np.uint64(3) + value + np.uint64(1)) >> np.uint64(64 - _BITS)).astype(np.int64))
    return contexts, nexts, starts


def _scored(column: pa.Array, model: UrlModel) -> np.ndarray:
    """Log-likelihood difference for each character: above 0, more like accepted URLs."""
    found = []
    for first, last in pieces(column):
        contexts, nexts, starts = _slots(column.slice(first, last - first))
        chance = np.full((2, len(contexts[0])), 1 / 256)
        for context, following in zip(contexts, nexts):
            chance = (model.nexts[:, following] + _TRUST * chance) / (model.contexts[:, context] + _TRUST)
        gain = np.log(chance[1]) - np.log(chance[0])
        place = np.arange(len(gain)) - np.repeat(starts[:-1], np.diff(starts))
        gain[place < ORDER] = 0
        found.append(np.add.reduceat(gain, starts[:-1]) / (np.diff(starts) - ORDER))
    return np.concatenate(found) if found else np.empty(0)


def _url_score(spark: SparkSession, model: UrlModel, url: Column | str) -> Column:
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def of(column: pa.Array) -> pa.Array:
        return pa.array(_scored(column, shared.value), pa.float64())

    return of(url)


def _counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << _BITS

    def of(batches):
        total = np.zeros((2, 2 * size), np.int64)
        for batch in batches:
            accepted = np.array(batch["accepted"].to_pylist(), bool)
            for first, last in pieces(batch["url"]):
                contexts, nexts, starts = _slots(batch["url"].slice(first, last - first))
                place = np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))
                kind = np.repeat(accepted[first:last], np.diff(starts))
                for side in (0, 1):
                    real = (place >= ORDER) & (kind == side)
                    for context, following in zip(contexts, nexts):
                        total[side] += np.bincount(context[real], minlength=2 * size)
                        total[side] += np.bincount(following[real] + size, minlength=2 * size)
        slots = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (slots, total[0, slots], total[1, slots])],
                                         ["slot", "rejected", "accepted"])

    sums = (rows.mapInArrow(of, "slot long, rejected long, accepted long")
            .groupBy("slot").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")).toArrow())
    dense = np.zeros((2, 2 * size))
    for side, name in enumerate(("rejected", "accepted")):
        dense[side, sums["slot"].to_numpy()] = sums[name].to_numpy()
    return dense[:, :size], dense[:, size:]


def fit_urls(labelled: DataFrame) -> UrlModel:
    """Learn from rows of (url, accepted boolean); a fifth of the URLs only sets the threshold."""
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.coalesce("url", F.lit("")).alias("url"), "accepted").filter("accepted is not null")
    aside = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    model = UrlModel(*_counts(rows.filter(~aside)), 0.0)
    if not model.contexts.any(axis=1).all():
        return model._replace(threshold=-np.inf)
    score = F.round(_url_score(spark, model, "url"), 2)
    scored = (rows.filter(aside).groupBy(score.alias("score"))
              .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
              .orderBy("score").toPandas())
    if not (scored["yes"].sum() and scored["no"].sum()):
        return model
    # Allowing scores from a step on: accepted URLs kept plus rejected URLs turned away.
    right = 1 - (scored["yes"].cumsum() - scored["yes"]) / scored["yes"].sum()
    right += (scored["no"].cumsum() - scored["no"]) / scored["no"].sum()
    best = scored["score"][right == right.max()]
    return model._replace(threshold=float(best.iloc[abs(best).argmin()]) - 0.005)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Add host, path, rule, score and verdict to rows with a ``url``; the rules label what the models learn from."""
    spark = pages.sparkSession
    host, path = host_and_path(pages["url"])
    text = after_scheme(pages["url"])
    labelled = pages.select(text.alias("url"), (fitting_rule(host, path, rules, 0) == "allow").alias("accepted"))
    model = fit_urls(labelled)
    score = _url_score(spark, model, text)
    judged = pages.withColumns({"host": host, "path": path, "score": score})
    host, path = F.col("host"), F.col("path")
    by_model = F.when(F.col("score") >= model.threshold, "allow").otherwise("block")
    return judged.withColumns({
        "rule": fitting_rule(host, path, rules, 1),
        "verdict": F.coalesce(fitting_rule(host, path, rules, 0), by_model),
    })


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
