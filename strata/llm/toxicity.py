"""Harmful text by a chain of linear classifiers.

Each category has a logistic model.  A model also reads the log odds that the earlier
categories' models give.  In training these come from models that did not see the
document, so later models learn how far earlier ones can be relied on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 5
STEMS_PER_CATEGORY = 64
_WORD = re.compile(r"[^\W\d_]+")


def stems(text: str) -> set[str]:
    """The first four and five letters of every word, in lower case."""
    words = set(_WORD.findall(text.lower()))
    return {w[:4] for w in words} | {w[:5] for w in words}


def style(text: str) -> list[float]:
    """Shares of capitals, of marks and of distinct words, and the length."""
    words = text.split()
    size = max(len(text), 1)
    marks = size - sum(map(len, _WORD.findall(text))) - text.count(" ")
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [capitals / size, marks / size, len(set(words)) / max(len(words), 1), np.log1p(len(words)) / 10]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, by Newton steps with a quadratic penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def best_limit(scores: np.ndarray, y: np.ndarray) -> float:
    """The score from which calling a document positive gives the best F1; infinity without positives."""
    order = np.argsort(-scores)
    hits = np.cumsum(y[order])
    if not len(y) or not hits[-1]:
        return float("inf")
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + hits[-1])
    k = int(f1.argmax())
    after = scores[order[k + 1]] if k + 1 < len(y) else scores[order[k]] - 1
    return float((scores[order[k]] + after) / 2)


@dataclass
class Chain:
    """Fitted models, one per category, in the order in which they feed each other."""

    categories: list[str]
    vocabulary: dict[str, int]
    weights: list[np.ndarray]
    limits: list[float]

    def features(self, text: str) -> np.ndarray:
        x = np.zeros(len(self.vocabulary) + 5)
        x[[k for s in stems(text) if (k := self.vocabulary.get(s)) is not None]] = 1
        x[-5:] = [*style(text), 1]
        return x

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """One column per category; each model sees the columns before its own."""
        out = np.zeros((len(x), 0))
        for w in self.weights:
            out = np.column_stack([out, np.clip(np.column_stack([x, out]) @ w, -10, 10)])
        return out


def _telling_stems(examples: DataFrame, categories: list[str]) -> dict[str, int]:
    """The stems that differ most between the documents in and outside a category."""
    names = [f"n{k}" for k in range(len(categories) + 1)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = [[True] * batch.num_rows, *(batch.column(c).to_pylist() for c in categories)]
            counts = [Counter() for _ in names]
            for k, text in enumerate(batch.column("text").to_pylist()):
                found = stems(text)
                for count, label in zip(counts, labels):
                    if label[k]:
                        count.update(found)
            every = list(counts[0])
            columns = [pa.array(every, pa.string()), *(pa.array([c[s] for s in every], pa.int64()) for c in counts)]
            yield pa.record_batch(columns, ["stem", *names])

    schema = "stem string, " + ", ".join(f"{n} long" for n in names)
    sums = examples.mapInArrow(counted, schema).groupBy("stem").agg(*(F.sum(n).alias(n) for n in names))
    totals = examples.agg(F.count("*"), *(F.count_if(c) for c in categories)).first()
    chosen: set[str] = set()
    for k in range(1, len(names)):
        share = totals[k] / max(totals[0], 1)
        expected = F.col("n0") * share
        gap = (F.col(names[k]) - expected) ** 2 / (expected * (1.001 - F.col("n0") / max(totals[0], 1)) + 0.5)
        chosen |= {r.stem for r in sums.where("n0 > 2").orderBy(gap.desc(), "stem").limit(STEMS_PER_CATEGORY).collect()}
    return {stem: k for k, stem in enumerate(sorted(chosen))}


def train_chain(examples: DataFrame, categories: list[str]) -> Chain:
    """Fit the chain to ``examples``: ``id``, ``text`` and a boolean column per category.

    All examples are used and their features, a few hundred numbers each, brought to the
    driver, so pass a sample of bounded size (see :func:`sample_labels`).
    """
    examples = examples.select("id", F.coalesce("text", F.lit("")).alias("text"), *(F.coalesce(c, F.lit(False)).alias(c) for c in categories))
    chain = Chain(categories, _telling_stems(examples, categories), [], [])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [chain.features(t).astype(np.float32) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([*batch.select(["id", *categories]).columns, pa.array(x, pa.list_(pa.float32()))], ["id", *categories, "x"])

    schema = "id long, " + ", ".join(f"{c} boolean" for c in categories) + ", x array<float>"
    rows = examples.mapInArrow(described, schema).toArrow().sort_by("id")
    x = np.array(rows["x"].to_pylist(), dtype=np.float64).reshape(rows.num_rows, len(chain.vocabulary) + 5)
    fold = np.arange(len(x)) % FOLDS
    earlier = np.zeros((len(x), 0))
    for category in categories:
        y = rows[category].to_numpy().astype(float)
        seen = np.column_stack([x, earlier])
        unseen = np.zeros(len(x))
        for k in range(FOLDS):
            unseen[fold == k] = np.clip(seen[fold == k] @ fit_logistic(seen[fold != k], y[fold != k]), -10, 10)
        chain.weights.append(fit_logistic(seen, y))
        chain.limits.append(best_limit(unseen, y))
        earlier = np.column_stack([earlier, unseen])
    return chain


def sample_labels(labels: DataFrame, max_rows: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``max_rows`` labelled rows, chosen by a hash of their id."""
    return labels.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(max_rows)


def score_toxicity(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, and for each category whether it applies and ``p_<category>``.

    Null and empty texts are scored as texts without words.  Categories without a positive
    example never apply.  Repeated rows are scored alike.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([chain.features(t.as_py() or "") for t in batch.column("text")])
            odds = chain.log_odds(x.reshape(batch.num_rows, len(chain.vocabulary) + 5))
            applies = [pa.array(odds[:, k] > limit) for k, limit in enumerate(chain.limits)]
            chances = [pa.array(p) for p in (1 / (1 + np.exp(-odds))).T]
            yield pa.record_batch(
                [batch.column("id"), *applies, *chances], ["id", *chain.categories, *(f"p_{c}" for c in chain.categories)]
            )

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    columns = [f"{c} boolean" for c in chain.categories] + [f"p_{c} double" for c in chain.categories]
    return source.mapInArrow(scored, ", ".join(["id long", *columns])).withColumnRenamed("id", id_col)
