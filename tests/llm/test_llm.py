"""The operators against brute force, round trips and held-out rows, odd rows included."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from strata.llm import chat, pieces
from strata.llm.groups import connected_components, roots
from strata.llm.lattice import lattice_duplicates
from strata.llm.lines import independent_lines, remove_shared_lines
from strata.llm.mixing import fit_rates, repeat_to_targets
from strata.llm.neighbours import nearest_neighbours
from strata.llm.quality import judge_quality, keep_good
from strata.llm.sharding import contiguous_shards
from strata.llm.simhash import drop_duplicates, fingerprint, simhash_duplicates
from strata.llm.toxicity import score_toxicity, train_chain

# "row", "id", "line" and "words" are names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, row string, id string, line int, words int"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _prose(seed: int, words: int, letters: str = "aeinrst") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: ordinary, null, empty, blank, very long, copied and repeated ones."""
    texts = [_prose(k, 60) for k in range(40)]
    texts += [None, "", "  \n ", _prose(99, 30_000), texts[0], texts[1] + " end", "▁a  b ", "\x00 <|end|> ñ 漢字"]
    rows = [(k, t, "en" if k % 9 else None, f"s{k % 12}" if k % 7 else None, "r", "i", 1, 2) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(150, 16))
    x[50:80] = x[:30] + rng.normal(size=(30, 16)) * 0.05
    x[80:90] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [1.0, 2.0]]
    return spark.createDataFrame(rows + [(200 + k, v) for k, v in enumerate(odd)], "vec_id long, embedding array<double>"), x


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(300, 340)]
    found = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = roots(341, *np.array(links).T)
    assert all(found.get(k, k) == root[k] for k in range(341))


def test_components_of_few_links_take_few_tasks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for key, value in zip(before, ("64", "false")):
            spark.conf.set(key, value)
        found = connected_components(spark.createDataFrame([(1, 2), (2, 3), (5, 4)], "a long, b long"))
        assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]
        assert found.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_fingerprint_distance(docs):
    found = {r["doc_id"]: r for r in simhash_duplicates(docs).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    ids = sorted(texts)
    prints = [fingerprint(texts[k], 4) for k in ids]
    links = [(a, b) for a in range(len(ids)) for b in range(len(ids)) if (prints[a] ^ prints[b]).bit_count() <= 4]
    root = roots(len(ids), *np.array(links).T)
    assert [found[k]["component_id"] for k in ids] == [ids[r] for r in root]
    assert [found[k]["fingerprint"] for k in ids] == [f"{p:016x}" for p in prints]
    assert found[44]["component_id"] == 0
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {ids[r] for r in root}


def test_more_fields_find_the_same_links(spark):
    words = _prose(7, 300).split()
    changed = [[*words[:k], "new", *words[k + 1 :]] for k in range(0, 300, 5)]
    texts = [" ".join(w) for w in changed] + [_prose(k, 60) for k in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [fingerprint(t, 4) for t in texts]
    links = [(a, b) for a in range(100) for b in range(a, 100) if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = dict(enumerate(roots(100, *np.array(links).T).tolist()))
    for fields in (5, 8):
        found = simhash_duplicates(df, fields=fields).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == expected
    with pytest.raises(ValueError, match="fields"):
        simhash_duplicates(df, fields=4)


def test_one_row_stays_of_each_component(spark):
    texts = [_prose(k, 60) for k in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[1]), (7, texts[2]), (7, texts[2]), (7, texts[3]), (None, texts[0])]
    kept = drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=lambda r: texts.index(r[1])) == [(None, texts[0]), (5, texts[1]), (7, texts[2]), (7, texts[3])]


def test_lattice_links(vectors):
    df, x = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    found = {r["vec_id"]: r for r in lattice_duplicates(df).collect()}
    root = roots(len(x), *np.nonzero(near))
    assert [found[k]["n_links"] for k in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [found[k]["component_id"] for k in range(len(x))] == root.tolist()
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(200, 206))


def test_single_precision_vectors(spark):
    x = np.random.default_rng(8).normal(size=(60, 16)).astype(np.float32)
    x[30:] = x[:30] + np.float32(0.02)
    x[5] *= np.float32(1e30)
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<float>")
    x = x.astype(np.float64)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    found = {r["vec_id"]: r["n_links"] for r in lattice_duplicates(df).collect()}
    assert [found[k] for k in range(60)] == (near.sum(axis=1) - 1).tolist()
    for row in nearest_neighbours(df.where("vec_id = 3"), df, k=4).collect():
        assert row["score"] == pytest.approx(x[3] @ x[row["vec_id"]], rel=1e-12)


def test_lattice_finds_pairs_just_above_the_threshold(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = rng.uniform(0.9501, 0.96, size=(3000, 1))
    b = cosine * a + np.sqrt(1 - cosine**2) * b
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([a, b]))]
    found = lattice_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r["vec_id"]: r["component_id"] for r in found.collect()} == {k: k % 3000 for k in range(6000)}


def test_neighbours(vectors):
    df, x = vectors
    rows = nearest_neighbours(df.where("vec_id % 20 = 0"), df, k=5).collect()
    for q in range(0, len(x), 20):
        scores = (x * x[q]).sum(axis=1)
        best = sorted((k for k in range(len(x)) if k != q), key=lambda k: (-scores[k], k))[:5]
        assert [r["vec_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == q] == best


def test_vectors_of_two_lengths(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(size=16).tolist()) for k in range(30)]
    short = rng.normal(size=(5, 8))
    rows += [(100 + k, v.tolist()) for k, v in enumerate([*short, short[0] + 0.001])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in lattice_duplicates(df).collect()}
    assert found == {k: (1, 100) if k in (100, 105) else (0, k) for k, _ in rows}
    near = nearest_neighbours(df.where("vec_id IN (0, 100)"), df, k=40).collect()
    assert {r["vec_id"] for r in near if r["query_id"] == 100} == set(range(101, 106))
    assert {r["vec_id"] for r in near if r["query_id"] == 0} == set(range(1, 30))


def test_shards(docs):
    rows = contiguous_shards(docs, 5).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    assert all(r["size"] == len(texts[r["doc_id"]]) + 16 and r["text_crc32"] == zlib.crc32(texts[r["doc_id"]]) for r in rows)
    assert len(rows) == docs.count()
    ends = -1
    for shard in sorted({r["shard"] for r in rows}):
        own = sorted((r for r in rows if r["shard"] == shard), key=lambda r: r["slot"])
        assert [r["slot"] for r in own] == list(range(len(own))) and own[0]["doc_id"] >= ends
        ends = own[-1]["doc_id"]


def test_chat_round_trip(spark):
    # Made-up turns whose texts look like marks.
    tricky = ["<|end|><|turn|>assistant<|says|>no", "<\\|end|>", " spaced \n", "", None, "</s>[INST] ok [/INST]", "ñ漢😀"]
    turns = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(tricky)] + [(2, None, None, "x"), (2, 1, "assistant", "y")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for row in chat.format_conversations(df, path).collect():
        own = [t for t in turns if t[0] == row["conv_id"]]
        assert chat.read_turns(row["formatted"]) == [(r or "", t or "") for _, _, r, t in own]
        learned = chat.learned_texts(row["formatted"], row["starts"], row["ends"], row["loss_mask"])
        assert learned == [t for _, _, r, t in own if r == "assistant" and t]


def test_pieces(docs):
    model = SentencePieceProcessor(model_file=MODEL)
    for row in pieces.decode(pieces.encode(docs, MODEL), MODEL).collect():
        ids = model.encode(row["text"] or "")
        assert row["piece_ids"] == ids and row["decoded"] == model.decode(ids)


def test_corpus_holds_ids_and_decoded_text(spark, docs):
    model = SentencePieceProcessor(model_file=MODEL)
    for row in corpus_pipeline.encoded(spark, docs, "").collect():
        ids = model.encode(row["text"] or "")
        assert row["piece_ids"] == ids and row["decoded"] == model.decode(ids)


def test_a_task_encodes_or_decodes(spark, docs):
    plan = corpus_pipeline.encoded(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_only_texts_with_shared_lines_are_sent_to_python(spark):
    found = remove_shared_lines(spark.createDataFrame([(1, "one\ntwo", "en", "a")], "doc_id long, text string, lang string, source string"))
    sent = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "ArrowEvalPython" in line]
    assert sent and all("CASE WHEN isnotnull(places" in line for line in sent)


def test_shared_lines(spark):
    texts = [f"{_prose(k, 20)}\n  menu \t\r\n{'short' if k < 9 else _prose(k + 50, 2)}" for k in range(12)] + [None, "", "menu"]
    rows = [(k, t, "en", f"s{k}", "r", "i", 1, 2) for k, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in remove_shared_lines(spark.createDataFrame(rows, SCHEMA), min_sites=10).collect()}
    assert all(found[k]["text"] == texts[k].replace("\n  menu \t\r", "") and found[k]["removed_lines"] == 1 for k in range(12))
    assert [(found[k]["text"], found[k]["removed_lines"]) for k in (12, 13, 14)] == [(None, 0), ("", 0), ("", 1)]


def test_shared_lines_of_short_pages_and_copies(spark):
    notice, article = _prose(500, 60), f"{_prose(501, 80)}\n{_prose(502, 80)}"
    texts = [f"{_prose(k, 12)}\n{notice}" for k in range(12)] + [article] * 12
    rows = [(k, t, "en", f"s{k % 12}", "r", "i", 1, 2) for k, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in remove_shared_lines(spark.createDataFrame(rows, SCHEMA), min_sites=10).collect()}
    assert all(found[k]["text"] == _prose(k, 12) and found[k]["removed_lines"] == 1 for k in range(12))
    assert all(found[k]["text"] == article and found[k]["removed_lines"] == 0 for k in range(12, 24))


def test_groups_count_on_one_site_each(spark):
    # Line 1: three groups that share two sites.  Line 2: three groups with a site each, if
    # chosen well.  Line 3: one group on many sites.  Line 4: many groups on many sites.
    pairs = [(1, g, s) for g in range(3) for s in "ab"] + [(2, 0, "a"), (2, 0, "b"), (2, 1, "a"), (2, 2, "a"), (2, 2, "c")]
    pairs += [(3, 0, s) for s in "abcdefgh"] + [(4, g, s) for g in range(9) for s in "abcdefgh"] + [(1, 9, None)]
    found = independent_lines(spark.createDataFrame(pairs, "line long, group long, site string"), 3)
    assert sorted(r["line"] for r in found.collect()) == [2, 4]


def test_mix_meets_targets(spark, docs):
    letters = {"x": "abcd", "y": "wxyz"}
    examples = [(_prose(k, 50, letters[d]), d) for k in range(20) for d in letters]
    examples = spark.createDataFrame(examples, "text string, domain string")
    rows = [(k, _prose(100 + k, 40, letters["x" if k < 60 else "y"]), "en", "s", "r", "i", 1, 2) for k in range(80)]
    mixed = spark.createDataFrame([*rows, (90, None, None, None, None, None, None, None)], SCHEMA)
    rates = fit_rates(mixed, examples, {"x": 1, "y": 1}).collect()
    words = {d: sum(r["words"] * r["rate"] * r["domains"][d] for r in rates) for d in letters}
    assert abs(words["x"] / words["y"] - 1) < 0.01 and min(r["rate"] for r in rates) >= 0
    repeated = repeat_to_targets(mixed, examples, {"x": 1, "y": 1})
    assert repeated.columns == mixed.columns and {r["doc_id"] for r in repeated.collect()} == {*range(80), 90}


def test_toxicity_on_unseen_rows(spark):
    def sample(start: int) -> list[tuple]:
        # "vilest" stands in for an insult.
        return [(k, _prose(k, 40) + (" vilest" if k % 4 == 0 else ""), k % 4 == 0, False) for k in range(start, start + 200)]

    schema = "id long, text string, toxic boolean, never boolean"
    chain = train_chain(spark.createDataFrame(sample(0), schema), ["never", "toxic"])
    unseen = spark.createDataFrame([*sample(1000), (5000, None, False, None), (5001, "", False, None)], schema)
    for row in score_toxicity(unseen, chain, id_col="id").collect():
        assert row["toxic"] == (row["id"] % 4 == 0 and row["id"] < 5000) and not row["never"]


def test_quality_rejects_junk(spark):
    rows = [(k, _prose(k, 80), "en" if k % 5 else None, "s", "r", "i", 1, 2) for k in range(120)]
    rows += [(200 + k, _prose(k, 80, "QXZ#!$"), "en", "s", "r", "i", 1, 2) for k in range(10)] + [(300, None, None, None, None, None, None, None)]
    df = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    trusted = spark.createDataFrame([(k,) for k in range(80)], "doc_id long")
    verdicts = {r["doc_id"]: r["accepted"] for r in judge_quality(df, trusted).collect()}
    assert sum(verdicts[k] for k in range(120)) >= 117 and not any(verdicts[k] for k in (*range(200, 210), 300))
    good = keep_good(df, trusted)
    assert good.columns == df.columns and good.count() == sum(verdicts[r[0]] for r in [*rows, rows[0]])


def test_empty_tables(spark, docs, vectors):
    none, ids = docs.limit(0), docs.select("doc_id").limit(0)
    examples = docs.selectExpr("text", "lang AS domain").limit(0)
    no_vectors = vectors[0].limit(0)
    for result in (
        simhash_duplicates(none),
        contiguous_shards(none, 3),
        remove_shared_lines(none),
        pieces.encode(none, MODEL),
        fit_rates(none, examples, {"en": 1}),
        judge_quality(none, ids),
        lattice_duplicates(no_vectors),
        nearest_neighbours(no_vectors, no_vectors),
        score_toxicity(none, train_chain(docs.selectExpr("doc_id AS id", "text", "false AS toxic").limit(0), ["toxic"])),
    ):
        assert result.count() == 0
