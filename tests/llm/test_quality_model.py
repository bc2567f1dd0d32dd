"""The n-gram model's probabilities against its definition, worked out with strings and counters."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from strata.llm.quality import CHAR_BITS, KneserNey, judge_quality


def discounts(counts: Counter) -> list[float]:
    """What is taken off a count of one, two and more."""
    n = Counter(counts.values())
    y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
    ratio = lambda a, b: n[a] / n[b] if n[b] else 0.5
    raw = [1 - 2 * y * ratio(2, 1), 2 - 3 * y * ratio(3, 2), 3 - 4 * y * ratio(4, 3)]
    return [min(max(d, 0.1 * k), 0.9 * k) for k, d in enumerate(raw, 1)]


class Plain:
    def __init__(self, texts: list[str]):
        counts = Counter()
        for text in texts:
            padded = f"\n\n\n{text}\n"
            counts.update(padded[k : k + 4] for k in range(len(padded) - 3))
        self.orders = {}
        for order in (4, 3, 2, 1):
            if order < 4:  # how many characters an n-gram follows
                counts = Counter(gram[1:] for gram in counts)
            off = discounts(counts)
            total, back = Counter(), defaultdict(float)
            for gram, n in counts.items():
                total[gram[:-1]] += n
                back[gram[:-1]] += off[min(n, 3) - 1]
            self.orders[order] = counts, off, total, back

    def probability(self, gram: str) -> float:
        if not gram:
            return 1 / (len(self.orders[1][0]) + 1)
        counts, off, total, back = self.orders[len(gram)]
        lower = self.probability(gram[1:])
        if not total[gram[:-1]]:
            return lower
        n = counts[gram]
        return ((n - off[min(n, 3) - 1] if n else 0) + back[gram[:-1]] * lower) / total[gram[:-1]]


def test_probabilities_follow_the_definition(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("aabcd e", k=rng.randint(1, 60))) for _ in range(60)]
    model = KneserNey(spark.createDataFrame([(t,) for t in texts], "text string"))
    plain = Plain(texts)
    grams = sorted({*plain.orders[4][0], *("".join(rng.choices("abcdez \n", k=4)) for _ in range(200))})
    coded = {sum(ord(c) << CHAR_BITS * k for k, c in enumerate(reversed(gram))): gram for gram in grams}
    found = model.log_probabilities(spark.createDataFrame([(k,) for k in coded], "gram long")).collect()
    assert len(found) == len(grams)
    assert all(math.isclose(r["logp"], math.log(plain.probability(coded[r["gram"]])), abs_tol=1e-9) for r in found)


def test_perplexity_of_a_document(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("aabcd e", k=50)) for _ in range(40)] + ["", None]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    trusted = docs.select("doc_id").where("doc_id < 20")
    left_out = {r["doc_id"] for r in trusted.where("pmod(xxhash64(doc_id), 2) = 0").collect()}
    plain = Plain([t for k, t in enumerate(texts[:20]) if k not in left_out])
    expected = {}
    for k, text in enumerate(texts[:40]):
        padded = f"\n\n\n{text}\n"
        grams = [padded[i : i + 4] for i in range(len(padded) - 3)]
        expected[k] = math.exp(-sum(math.log(plain.probability(g)) for g in grams) / len(grams))
    found = {r["doc_id"]: r for r in judge_quality(docs, trusted).collect()}
    assert all(math.isclose(found[k]["perplexity"], p, rel_tol=1e-9) for k, p in expected.items())
    # The limit is that of the worst text that the model hasn't seen.
    limit = max(expected[k] for k in left_out)
    assert all(found[k]["accepted"] == (p <= limit * (1 + 1e-9)) for k, p in expected.items())
    assert not found[40]["accepted"] and not found[41]["accepted"]
