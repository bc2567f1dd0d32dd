"""Quality rules judged by host: a site whose pages mostly break a rule loses all of them.

Every document is measured and checked by rules of its own.  A host's share of documents
that break a rule says more than one document does, but little where a host has few.  So
the shares are drawn towards the share of the whole corpus, by a beta prior whose strength comes from
how much the hosts differ.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from strata.llm.groups import checkpointed
from strata.operators.joins import broadcast_if_small

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
# A prior worth more documents than this counts as certain.
MOST_CERTAIN = 1e6

# What a document breaks, by its measures.  The first two also reject the document itself.
RULES = {
    "short": f"n_words < {MIN_WORDS}",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def measures(docs: DataFrame, text_col: str, keep: list[Column]) -> DataFrame:
    """``keep`` and the ``MEASURES`` of every whole text; null texts have no words.

    Words are runs of anything but ASCII white space.  ``n_lines`` counts lines with a word, and
    ``n_dup_lines`` those equal to an earlier line.  ``n_repeat_words`` counts the words in
    windows of three that occur twice or more in the text.
    """
    kept = [f"_{k}" for k in range(len(keep))]
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(*(c.alias(k) for c, k in zip(keep, kept)), text.alias("text"))
    split = texts.select(
        *kept,
        F.array_remove(F.split("text", BLANK), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.translate(line, " \t\x0b\x0c\r", "") != "").alias("lines"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    n_words = F.size("words")
    next_word = lambda i: F.get("words", i)
    windows = F.transform(
        F.slice("words", 1, F.greatest(n_words - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, next_word(i + 1), next_word(i + 2)),
    )
    counted = split.select(
        *kept,
        n_words.cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Equal windows lie side by side once sorted.  Most texts repeat none, and skip the sorting.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    ordered = counted.withColumn("placed", F.when(repeats, placed))
    window = lambda i: F.get("placed", i)["window"]
    again = F.filter("placed", lambda x, i: (x["window"] == F.when(i > 0, window(i - 1))) | (x["window"] == window(i + 1)))
    covered = F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    n_repeat_words = F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")
    return ordered.select(*kept, *MEASURES[:-1], F.when(F.col("placed").isNull(), 0).otherwise(n_repeat_words).alias(MEASURES[-1]))


def _prior(sums: Row, rule: str) -> tuple[float, float]:
    """The corpus's share of failures, and the documents that the prior is worth.

    By the method of moments: hosts whose shares differ no more than chance allows make
    a certain prior, and hosts that differ a lot a weak one.
    """
    docs, hosts, failed = sums["docs"] or 0, sums["hosts"], sums[rule] or 0
    mean = failed / docs if docs else 0.0
    room = docs - (sums["squares"] or 0) / docs - (hosts - 1) if docs else 0.0
    if not 0 < mean < 1 or room <= 0:
        return mean, MOST_CERTAIN
    spread = (sums[f"{rule}_squares"] - docs * mean**2) / (mean * (1 - mean))
    alike = min(max((spread - (hosts - 1)) / room, 1 / (1 + MOST_CERTAIN)), 1.0)
    return mean, 1 / alike - 1


def host_rates(judged: DataFrame) -> DataFrame:
    """``host``, ``docs`` and per rule the share of its documents that break it, drawn to the corpus's share.

    ``judged`` has a column ``host`` and one of booleans per rule.  Rows without a host are left out.
    """
    counts = checkpointed(
        judged.where("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("docs"), *(F.count_if(rule).alias(rule) for rule in RULES))
    )
    n = F.col("docs").cast("double")
    sums = counts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("docs").alias("docs"),
        F.sum(n * n).alias("squares"),
        *(F.sum(rule).alias(rule) for rule in RULES),
        *(F.sum(F.col(rule) * F.col(rule) / n).alias(f"{rule}_squares") for rule in RULES),
    ).first()
    rates = []
    for rule in RULES:
        mean, worth = _prior(sums, rule)
        rates.append(((F.col(rule) + mean * worth) / (n + worth)).alias(rule))
    return counts.select("host", "docs", *rates)


def judge_by_host(
    docs: DataFrame,
    max_rate: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """One row per document: its id, ``host``, the ``MEASURES``, ``base_failed``, ``host_failed`` and ``kept``.

    ``base_failed`` marks documents of under 50 words and those mostly made of repeated phrases.
    ``host_failed`` marks all documents of a host where more than ``max_rate`` of them break
    one of the ``RULES``, after the host's share was drawn towards the corpus's.
    ``kept`` is true if neither holds.

    Null and empty texts have no words and fail.  Documents without a host are judged by
    themselves alone.  Repeated rows each count.  Other columns don't matter and aren't returned.
    An empty table gives an empty result.
    """
    measured = measures(docs, text_col, [F.col(id_col), F.col(host_col).cast("string")])
    judged = checkpointed(
        measured.select(
            F.col("_0").alias("id"), F.col("_1").alias("host"), *MEASURES, *(F.expr(r).alias(rule) for rule, r in RULES.items())
        )
    )
    worst = F.greatest(*RULES)
    failed = host_rates(judged).where(worst > max_rate).select("host", F.lit(True).alias("host_failed"))
    base_failed = F.col("short") | F.col("repetitive")
    host_failed = F.coalesce("host_failed", F.lit(False))
    return judged.join(broadcast_if_small(failed), "host", "left").select(
        F.col("id").alias(id_col),
        "host",
        *MEASURES,
        base_failed.alias("base_failed"),
        host_failed.alias("host_failed"),
        (~base_failed & ~host_failed).alias("kept"),
    )
