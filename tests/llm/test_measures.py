"""Host rules, phrases and tokenizer alignment against plain loops over small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import alignment, hosts, phrases
from strata.llm.hot_keys import join_counted

# The names after "source" are ones that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, id string, words int, text_key int, n int, host string, shard int"
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "règle", "plain", "text", "x\x0by", "a,", "b.", "日本", "it's", "12", "#&"]
    return "".join(rng.choice(vocabulary) + rng.choice([" "] * 9 + ["\n", "\t", "  ", " \n "]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    odd = [None, "", " ", "\n\n", "▁ mark", "  two  spaces  ", "one", "<|endoftext|> </s>", "\x00    x", "a b c a b c", "no break"]
    return [prose(k, 80) for k in range(30)] + odd + [prose(90, 20_000)] + [prose(3, 80)] * 40


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 5 else None, f"s{k % 3}" if k % 7 else None, "i", 1, 2, 3, "h", 4) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA).repartition(3)


def test_measures_of_texts(docs, texts):
    found = {r["doc_id"]: r for r in hosts.judge_by_host(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected = (len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[k][m] for m in hosts.MEASURES) == expected, k
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert found[k]["base_failed"] == failed and not (failed and found[k]["kept"])


def test_bad_hosts_lose_all_their_documents(spark):
    sound = " ".join(f"word{k}" for k in range(60))
    hosts_of = {"good": [0] * 40, "bad": [1] * 38 + [0] * 2, "fair": [0] * 30 + [1] * 10}
    rows = [(sound + " #" * 20 * broken, host) for host, marks in hosts_of.items() for broken in marks] + [(sound, None)]
    df = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, source string")
    kept = Counter((r["host"], r["kept"]) for r in hosts.judge_by_host(df).collect())
    assert kept == {("good", True): 40, ("bad", False): 40, ("fair", True): 40, (None, True): 1}


def test_prior_follows_how_much_hosts_differ(spark):
    def rate_of_new_host(shares: list[int]) -> float:
        rows = [(f"h{h}", k < share) for h, share in enumerate(shares) for k in range(100)] + [("new", True)]
        df = spark.createDataFrame(rows, "host string, symbols boolean")
        df = df.select("host", *(F.col("symbols").alias(rule) for rule in hosts.RULES))
        return next(r["symbols"] for r in hosts.host_rates(df).collect() if r["host"] == "new")

    assert rate_of_new_host([20] * 10) < 0.25
    assert rate_of_new_host([0] * 8 + [100] * 2) > 0.7


def expected_phrases(rows: list[tuple[str | None, str | None]], support: int) -> list[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, all_counts in counts.items():
        f = {p: a for p, a in all_counts.items() if a >= support}
        longer = Counter()
        for p, a in f.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        best = []
        for p, a in f.items():
            if len(p) > 1 and longer[p] < a:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best), 1)]
    return out


@pytest.mark.parametrize("support", [3, 40])
def test_phrases(docs, support):
    found = phrases.collocations(docs, support=support, top=10**6).collect()
    expected = expected_phrases([(r["text"], r["lang"]) for r in docs.collect()], support)
    assert len(expected) > 10 and sorted(map(tuple, found)) == sorted(expected)
    top = phrases.collocations(docs, support=support, top=4).collect()
    assert sorted(map(tuple, top)) == sorted(r for r in expected if r[1] <= 4)


def test_phrase_fragments_give_way_to_nearly_as_frequent_ones(spark):
    rows = [(k, "new york city" if k < 9 else "new york", "en") for k in range(10)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    names = lambda percent: {r["phrase"] for r in phrases.collocations(df, support=5, percent=percent).collect()}
    assert names(100) == {"new york", "new york city"} and names(90) == {"new york city"}


def test_scores_beyond_64_bits(spark):
    n = 4 * 10**12
    rows = [("en", None, 0, n), ("en", "a", 1, n // 4), ("en", "b", 1, n // 5), ("en", "a b", 2, n // 8)]
    row = phrases.scored(spark.createDataFrame(rows, "lang string, phrase string, size int, n long")).first()
    assert row["score"] == 1000 * (n // 8) * n // ((n // 4) * (n // 5))


def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned(text: str | None, both: alignment.Tokenizers) -> tuple[list, list, list[str], list] | None:
    """Both tokenizations of the whole text, its groups and its links, by stepping along both."""
    if not text:
        return None
    a, b = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
    ends = []
    for ids, table in ((a, both.a_bytes), (b, both.b_bytes)):
        parts = [table[i] for i in ids]
        if b"".join(parts) != (" " + text).encode():
            return None
        ends.append([sum(map(len, parts[: k + 1])) for k in range(len(parts))] if len(parts) < 2000 else list(running(parts)))
    groups, links, i, j, first = [], [], 0, 0, (0, 0)
    while i < len(a):
        links.append((a[i], b[j]))
        x, y = ends[0][i], ends[1][j]
        if x == y:
            groups.append(",".join(map(str, a[first[0] : i + 1])) + "|" + ",".join(map(str, b[first[1] : j + 1])))
            first = (i + 1, j + 1)
        i, j = i + (x <= y), j + (y <= x)
    return a, b, groups, links


def running(parts: list[bytes]):
    total = 0
    for part in parts:
        total += len(part)
        yield total


@pytest.mark.parametrize("head", [alignment.HEAD_PAIRS, 5])
def test_alignment(docs, monkeypatch, head):
    monkeypatch.setattr(alignment, "HEAD_PAIRS", head)
    both = alignment.Tokenizers(*paths())
    rows = [(r["doc_id"], aligned(r["text"], both)) for r in docs.collect()]
    counts = Counter(pair for _, found in rows if found for pair in set(found[3]))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    expected = []
    for k, found in rows:
        if found is None:
            expected.append((k, 0, 0, 0, 0, 0, 0, ""))
            continue
        a, b, groups, links = found
        usual = sum(counts[p] == best[p[0]] for p in links)
        written = sha256(";".join(groups).encode()).hexdigest()
        expected.append((k, len(a), len(b), len(groups), len(links), usual, sum(counts[p] for p in links), written))
    assert sorted(map(tuple, alignment.align_tokenizers(docs, *paths()).collect())) == sorted(expected)


def test_rows_of_frequent_keys_keep_their_matches(spark):
    rows = spark.createDataFrame([(k, None if k % 3 == 0 else 1 if k % 3 == 1 else k) for k in range(3000)], "id long, key long")
    table = rows.where("key IS NOT NULL AND key != 5").groupBy("key").agg(F.count("*").alias("n")).withColumn("twice", F.col("key") * 2)
    found = {r["id"]: r["twice"] for r in join_counted(rows, table, "key", "n").collect()}
    assert found == {k: None if k % 3 == 0 or k == 5 else 2 if k % 3 == 1 else 2 * k for k in range(3000)}


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (hosts.judge_by_host(none), phrases.collocations(none), alignment.align_tokenizers(none, *paths())):
        assert result.count() == 0
