"""Repeat rates that bring the domains of a corpus to target shares of its words.

A document may belong to several domains in part.  A classifier trained on labelled
documents gives the probability of each.  Projected gradient steps then fit a rate per
document, never negative, so that the expected words of every domain come to its target.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import checkpointed

BUCKETS = 4096
# A long document has no more say in its classification than this many independent words.
EVIDENCE_WORDS = 30


def _buckets(text: str) -> Column:
    """A hash from 0 to ``BUCKETS`` - 1 for each word of the text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def _sum_of(log: Column) -> Column:
    return F.aggregate("buckets", F.lit(0.0), lambda total, bucket: total + F.get(log, bucket))


def word_table(examples: DataFrame, domains: list[str]) -> dict[str, list[float]]:
    """Per domain the log probability of each word hash, from columns ``text`` and ``domain``.

    The table has ``BUCKETS`` numbers per domain, whatever the number of examples.
    """
    words = examples.where(F.col("domain").isin(domains)).select("domain", F.explode(_buckets("text")).alias("bucket"))
    counts = {(r.domain, r.bucket): r.n for r in words.groupBy("domain", "bucket").agg(F.count("*").alias("n")).collect()}
    table = {}
    for domain in domains:
        seen = [counts.get((domain, b), 0) + 0.5 for b in range(BUCKETS)]
        table[domain] = [round(math.log(n / sum(seen)), 5) for n in seen]
    return table


def domain_shares(docs: DataFrame, table: dict[str, list[float]], id_col: str, text_col: str) -> DataFrame:
    """``row``, ``id``, ``words`` and ``shares``: the probability of each domain of ``table``."""
    hashed = docs.select(
        F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("id"), _buckets(text_col).alias("buckets")
    )
    # As one JSON literal, because thousands of literals slow the optimiser.
    logs = [F.from_json(F.lit(json.dumps(column)), "array<double>") for column in table.values()]
    sums = [_sum_of(log) for log in logs]
    weight = F.least(F.lit(1.0), F.lit(float(EVIDENCE_WORDS)) / F.greatest("words", F.lit(1)))
    return (
        hashed.select("row", "id", F.size("buckets").cast("long").alias("words"), F.array(*sums).alias("sums"))
        .withColumn("odds", F.transform("sums", lambda s: F.exp((s - F.array_max("sums")) * weight)))
        .withColumn("all", F.aggregate("odds", F.lit(0.0), lambda s, x: s + x))
        .select("row", "id", "words", F.transform("odds", lambda x: x / F.col("all")).alias("shares"))
    )


def fit_rates(
    docs: DataFrame,
    examples: DataFrame,
    targets: dict[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    tolerance: float = 0.001,
    max_steps: int = 40,
) -> DataFrame:
    """``row``, the id, ``words``, ``domains`` (a map of probabilities), ``rate`` and ``copies``.

    ``targets`` gives each domain's weight.  ``examples`` has columns ``text`` and ``domain``;
    it is read once for a table of fixed size.  The corpus grows just far
    enough that no domain has to shrink.  The fit is a least-squares one over the relative errors
    of the domains and ends when all are within ``tolerance`` or after ``max_steps``.
    ``copies`` is the rate rounded up or down by a hash of the document, so that the expected number is
    the rate.  ``row`` is a hash of the id and text.

    Null and empty texts have no words: they belong to all domains alike and don't affect the fit.
    A domain without words stays without.  An empty table gives an empty result.
    """
    names = list(targets)
    soft = checkpointed(domain_shares(docs, word_table(examples, names), id_col, text_col))
    share = [F.get("shares", F.lit(k)) for k in range(len(names))]

    def totals(rate: Column) -> list[float]:
        return [x or 0.0 for x in soft.agg(*(F.sum(F.col("words") * s * rate) for s in share)).first()]

    have = totals(F.lit(1.0))
    weights = [targets[name] / sum(targets.values()) for name in names]
    size = max((h / w for h, w in zip(have, weights) if w > 0), default=0.0)
    rate, now = F.lit(1.0), have
    for _ in range(max_steps):
        off = [(n - w * size) / h if h else 0.0 for n, w, h in zip(now, weights, have)]
        if max(map(abs, off), default=0.0) <= tolerance:
            break
        # Errors relative to the domain's words, and documents weighted by theirs, make one a safe step.
        step = reduce(Column.__add__, [s * o for s, o in zip(share, off)])
        rate = F.greatest(F.lit(0.0), rate - step)
        now = totals(rate)
    luck = F.pmod("row", F.lit(1_000_000)) / 1_000_000
    domains = F.map_from_arrays(F.array(*map(F.lit, names)), F.col("shares"))
    return soft.select("row", F.col("id").alias(id_col), "words", domains.alias("domains"), rate.alias("rate")).withColumn(
        "copies", F.floor(F.col("rate") + luck)
    )


def repeat_to_targets(docs: DataFrame, examples: DataFrame, targets: dict[str, float]) -> DataFrame:
    """The documents, each as often as :func:`fit_rates` says and once at least."""
    copies = fit_rates(docs, examples, targets).groupBy("row").agg(F.max("copies").alias("copies"))
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    times = F.sequence(F.lit(1), F.greatest(F.col("copies").cast("int"), F.lit(1)))
    return packed.join(copies, "row").select("doc", F.explode(times)).select("doc.*")
