"""The queries over stored tables, and the corpus pipeline, on small made-up tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from strata.llm import queries


def prose(seed: int, words: int, letters: str = "aeinrst") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


NOTICE = prose(999, 55)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """300 pages of prose, of which 0 to 39 end with one notice, then copies, junk and odd texts."""
    pages = [prose(k, 90) + (f"\n{NOTICE}" if k < 40 else "") for k in range(300)]
    junk = [prose(k, 90, "QXZ#!$") for k in range(5)]
    return pages + pages[100:110] + [pages[120]] * 30 + junk + [None, "", "\n", "▁ x"]


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, "en", f"s{k % 20}", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, 0) for k in range(40, 300, 2)] + [(340, 0, 1), (341, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    vectors = np.random.default_rng(4).normal(size=(120, 8))
    vectors[100:] = vectors[:20] * 3
    spark.createDataFrame(
        [(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>"
    ).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def independent_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark, root, texts):
    found = {r["doc_id"]: r for r in queries.near_duplicate_documents(spark, root).collect()}
    prints = [independent_fingerprint(t) for t in texts]
    assert [found[k]["fingerprint"] for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [found[k]["component_id"] for k in range(len(texts))] == group


def test_shards_are_balanced(spark, root, texts):
    rows = queries.document_shards(spark, root).collect()
    size = {k: len((t or "").encode()) + 16 for k, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == size
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    assert set(shards) == set(range(40)) and {r["law"] for r in rows} == {"bytes"}
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in shards.values())
    totals = [sum(r["size"] for r in own) for own in shards.values()]
    assert max(totals) - min(totals) <= 2 * max(size.values())


def test_piece_digests(spark, root, texts):
    model = SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    for r in queries.piece_digests(spark, root).collect():
        ids = model.encode(texts[r["doc_id"]] or "")
        digests = [sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), model.decode(ids))]
        assert [r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]] == [len(ids), *digests]


def test_vectors(spark, root):
    near = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in queries.near_duplicate_vectors(spark, root).collect()}
    assert near == {k: (1, k % 100) if k < 20 or k >= 100 else (0, k) for k in range(120)}
    asked = {r["query_id"] for r in queries.nearest_embeddings(spark, root).collect()}
    assert asked == set(range(0, 120, 20))


def test_chat_digests(spark):
    # Made-up turns; the second looks like another template's marks.
    said = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok"), (1, 2, "assistant", "<|end|>"), (2, 0, "user", None)]
    found = {r["conv_id"]: r for r in queries.chat_digests(spark.createDataFrame(said, "conv_id long, turn int, role string, text string")).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert found[1]["turns_sha256"] == digest("user\nhi\nassistant\n</s>[INST] ok\nassistant\n<|end|>\n")
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[1]["loss_sha256"]) == (3, 20, digest("</s>[INST] ok<|end|>"))
    assert (found[2]["n_turns"], found[2]["loss_chars"], found[2]["loss_sha256"]) == (1, 0, digest(""))


def test_scores_keep_every_document(spark, root, texts):
    for query in (queries.document_quality, queries.language_mix, queries.toxic_documents, queries.documents_by_host_rules, queries.tokenizer_agreement):
        assert sorted(r["doc_id"] for r in query(spark, root).select("doc_id").collect()) == list(range(len(texts)))
    assert {r["phrase"] for r in queries.frequent_phrases(spark, root).collect()} == set()


def test_corpus(spark, root, texts):
    rows = corpus_pipeline.run(spark, root).collect()
    kept = {r["doc_id"] for r in rows}
    # Junk and empty texts go; of copies, the first stays.
    assert not kept & {*range(300, 349)} and len(kept) >= 285
    for r in rows:
        assert NOTICE not in r["text"] and r["n_chars"] == len(r["text"]) and r["decoded"] == r["text"]
