"""Text quality from a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of character 4-grams.  Its
counts stay in a distributed table.  The most frequent n-grams, a fixed number, go
to every task with their log probabilities.  All other n-grams of the documents are
looked up by a join with the count table.  A document is rejected if its perplexity
is above a quantile of the trusted documents of its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import checkpointed
from strata.operators.joins import broadcast_if_small

ORDER = 4
CHAR_BITS = 12
HEAD_GRAMS = 262_144


def char_grams(text: str) -> np.ndarray:
    """One integer per character and one for the end: it and the three before it.

    Code points are folded to 12 bits.  A line break stands before and after the text.
    """
    codes = np.frombuffer(("\n" * (ORDER - 1) + text + "\n").encode("utf-32-le"), dtype="<u4").astype(np.int64)
    codes = (codes ^ (codes >> CHAR_BITS)) & ((1 << CHAR_BITS) - 1)
    n = len(codes) - ORDER + 1
    return reduce(lambda grams, k: (grams << CHAR_BITS) | codes[k : k + n], range(ORDER), np.zeros(n, dtype=np.int64))


def _last(gram: Column, chars: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << CHAR_BITS * chars) - 1))


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram`` and ``n`` over the column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Counts of some documents at a time keep the arrays small.
            for start in range(0, batch.num_rows, 512):
                grams = [char_grams(t) for t in batch.column("text").slice(start, 512).to_pylist() if t]
                if grams:
                    gram, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.record_batch({"gram": pa.array(gram), "n": pa.array(n)})

    return texts.select("text").mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


class KneserNey:
    """Log probabilities of n-grams under the counts of ``texts``.

    ``table`` has a row per n-gram and per context of every order: ``kind`` is twice the order,
    plus one for contexts.  ``mass`` is an n-gram's discounted count or a context's total, and
    ``back`` what its discounts leave for the next lower order.
    """

    def __init__(self, texts: DataFrame):
        counts = checkpointed(count_grams(texts))
        self.frequent = counts.orderBy(F.desc("n"), "gram").limit(HEAD_GRAMS).select("gram")
        parts = []
        for order in range(ORDER, 0, -1):
            discount = self._discount(counts)
            kept = counts.select("gram", "n", discount.alias("d"))
            contexts = kept.groupBy(F.shiftright("gram", CHAR_BITS).alias("key")).agg(
                F.sum("n").cast("double").alias("mass"), F.sum("d").alias("back")
            )
            grams = kept.select(F.col("gram").alias("key"), (F.col("n") - F.col("d")).alias("mass"), F.lit(0.0).alias("back"))
            parts.append(grams.select(F.lit(2 * order).alias("kind"), "*"))
            if order > 1:
                parts.append(contexts.select(F.lit(2 * order + 1).alias("kind"), "*"))
                # Lower orders count how many characters an n-gram follows.
                counts = counts.groupBy(_last(F.col("gram"), order - 1).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
            else:
                whole = contexts.first()
                self.total, self.back = (whole.mass, whole.back) if whole else (1.0, 1.0)
                self.characters = counts.count() + 1
        self.table = checkpointed(reduce(DataFrame.unionByName, parts))

    @staticmethod
    def _discount(counts: DataFrame) -> Column:
        """What is taken off counts of one, two and more, from how many n-grams occur one to four times."""
        once, twice, thrice, four = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
        y = once / (once + 2 * twice) if once else 0.5
        ratios = [twice / once if once else 0.5, thrice / twice if twice else 0.5, four / thrice if thrice else 0.5]
        one, two, more = (min(max(k - (k + 1) * y * r, 0.1 * k), 0.9 * k) for k, r in enumerate(ratios, 1))
        return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)

    def log_probabilities(self, grams: DataFrame) -> DataFrame:
        """``gram`` and ``logp`` for distinct ``gram`` values, seen in the counts or not."""
        gram = F.col("gram")
        keys = []
        for order in range(1, ORDER + 1):
            keys.append(F.struct(F.lit(2 * order).alias("kind"), _last(gram, order).alias("key")))
            if order > 1:
                context = F.shiftright(_last(gram, order), CHAR_BITS)
                keys.append(F.struct(F.lit(2 * order + 1).alias("kind"), context.alias("key")))
        wanted = grams.select("gram", F.explode(F.array(*keys)).alias("k")).select("gram", "k.kind", "k.key")
        of = lambda column, kind: F.max(F.when(F.col("kind") == kind, F.col(column)))
        found = (
            wanted.join(self.table, ["kind", "key"], "left")
            .groupBy("gram")
            .agg(
                *(of("mass", 2 * k).alias(f"gram{k}") for k in range(1, ORDER + 1)),
                *(of("mass", 2 * k + 1).alias(f"total{k}") for k in range(2, ORDER + 1)),
                *(of("back", 2 * k + 1).alias(f"back{k}") for k in range(2, ORDER + 1)),
            )
        )
        p = (F.coalesce("gram1", F.lit(0.0)) + F.lit(self.back / self.characters)) / F.lit(self.total)
        for k in range(2, ORDER + 1):
            # A context that was never seen says nothing, and the lower order stands.
            seen = (F.coalesce(f"gram{k}", F.lit(0.0)) + F.col(f"back{k}") * p) / F.col(f"total{k}")
            found = found.withColumn(f"p{k}", F.coalesce(seen, p))
            p = F.col(f"p{k}")
        return found.select("gram", F.log(p).alias("logp"))


def perplexities(docs: DataFrame, model: KneserNey, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """``row``, ``id``, ``lang`` and ``perplexity`` per character; null for texts without characters.

    ``row`` is a hash of the id and text, which tells rows of equal ids apart.
    """
    head = model.log_probabilities(model.frequent).orderBy("gram").collect()
    known = np.array([r.gram for r in head], dtype=np.int64)
    logs = np.array([r.logp for r in head])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chars, sums, grams, counts = [], [], [], []
            for text in batch.column("text"):
                text = text.as_py()
                own = char_grams(text) if text else np.empty(0, dtype=np.int64)
                at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
                hit = known[at] == own if len(known) else np.zeros(len(own), dtype=bool)
                rare, n = np.unique(own[~hit], return_counts=True)
                chars.append(len(own))
                sums.append(float(logs[at[hit]].sum()))
                grams.append(rare)
                counts.append(n)
            yield pa.record_batch(
                {
                    "row": batch.column("row"),
                    "id": batch.column("id"),
                    "lang": batch.column("lang"),
                    "chars": pa.array(chars, pa.int64()),
                    "logp": pa.array(sums, pa.float64()),
                    "grams": pa.array(grams, pa.list_(pa.int64())),
                    "counts": pa.array(counts, pa.list_(pa.int64())),
                }
            )

    source = docs.select(
        F.xxhash64(id_col, text_col).alias("row"),
        F.col(id_col).cast("long").alias("id"),
        F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).alias("text"),
    )
    partial = checkpointed(
        source.mapInArrow(
            scored, "row long, id long, lang string, chars long, logp double, grams array<long>, counts array<long>"
        )
    )
    rare = partial.select("row", F.explode(F.arrays_zip("grams", "counts")).alias("g")).select(
        "row", F.col("g.grams").alias("gram"), F.col("g.counts").alias("n")
    )
    # Rows that repeat an id and text repeat their n-grams, so each counts once.
    rare = rare.groupBy("row", "gram").agg(F.first("n").alias("n"))
    logp = model.log_probabilities(rare.select("gram").distinct())
    sums = rare.join(logp, "gram").groupBy("row").agg(F.sum(F.col("n") * F.col("logp")).alias("rare_logp"))
    whole = F.col("logp") + F.coalesce("rare_logp", F.lit(0.0))
    return partial.join(sums, "row", "left").select(
        "row", "id", "lang", F.when(F.col("chars") > 0, F.exp(-whole / F.col("chars"))).alias("perplexity")
    )


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    quantile: float = 0.998,
    held_out: int = 2,
) -> DataFrame:
    """``row``, the id, ``lang``, ``perplexity``, ``limit`` and ``accepted`` of every document.

    ``trusted`` holds the ids of good documents.  The model learns the text of all but one in ``held_out``.
    Those left out read to it like any other document, so the limit is the given quantile of their perplexity in the
    same language.  A language without any, null too, uses those of all languages.
    ``row`` is a hash of the id and text.

    Texts without characters have no perplexity and are rejected.  Without left-out
    documents there is no limit, and every text with characters is accepted.
    """
    trusted = trusted.select(F.col(id_col).cast("long").alias("id")).where("id IS NOT NULL").distinct()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    left_out = F.pmod(F.xxhash64("id"), F.lit(held_out)) == 0
    model = KneserNey(texts.join(broadcast_if_small(trusted.where(~left_out)), "id", "left_semi"))
    scores = checkpointed(perplexities(docs, model, id_col, text_col, lang_col))
    limit = F.percentile_approx("perplexity", quantile, 10000).alias("limit")
    known = scores.join(broadcast_if_small(trusted.where(left_out)), "id", "left_semi")
    general = known.agg(limit).first()[0]
    limits = known.where("lang IS NOT NULL").groupBy("lang").agg(limit)
    bound = F.coalesce("limit", F.lit(general).cast("double"), F.lit(float("inf")))
    return scores.join(broadcast_if_small(limits), "lang", "left").select(
        "row",
        F.col("id").alias(id_col),
        "lang",
        "perplexity",
        bound.alias("limit"),
        F.coalesce(F.col("perplexity") <= bound, F.lit(False)).alias("accepted"),
    )


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that :func:`judge_quality` accepts, with their columns."""
    rejected = judge_quality(docs, trusted).where("NOT accepted").select("row")
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    return packed.join(broadcast_if_small(rejected), "row", "left_anti").select("doc.*")
