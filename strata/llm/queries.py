"""The operators applied to the stored tables, with the settings used in production."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import chat, pieces
from strata.llm.alignment import align_tokenizers
from strata.llm.hosts import judge_by_host
from strata.llm.lattice import lattice_duplicates
from strata.llm.lines import remove_shared_lines
from strata.llm.mixing import fit_rates
from strata.llm.neighbours import nearest_neighbours
from strata.llm.phrases import collocations
from strata.llm.quality import judge_quality
from strata.llm.sharding import contiguous_shards
from strata.llm.simhash import simhash_duplicates
from strata.llm.toxicity import sample_labels, score_toxicity, train_chain

# Labelled documents that classifiers learn from.
MAX_EXAMPLES = 20_000
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, on the driver and executors alike."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_ids(spark: SparkSession, root: str) -> DataFrame:
    """Documents labelled as good and harmless."""
    return _table(spark, root, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")


def language_examples(spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    """Text and language of up to ``MAX_EXAMPLES`` good documents."""
    ids = sample_labels(trusted_ids(spark, root), MAX_EXAMPLES).select("doc_id")
    return docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Documents with their perplexity and whether it is normal for their language."""
    return judge_quality(_table(spark, root, "documents"), trusted_ids(spark, root)).drop("row")


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often to repeat each document for the target mix of languages."""
    docs = _table(spark, root, "documents")
    return fit_rates(docs, language_examples(spark, root, docs), LANGUAGE_TARGETS).drop("row")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the chance of being junk and of being toxic."""
    docs = _table(spark, root, "documents")
    labels = sample_labels(_table(spark, root, "labels"), MAX_EXAMPLES).select(
        "doc_id", (F.col("quality") == 0).alias("junk"), (F.col("toxic") == 1).alias("toxic")
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").withColumnRenamed("doc_id", "id")
    return score_toxicity(docs, train_chain(examples, ["junk", "toxic"]))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with the number of near copies and the group of each."""
    return lattice_duplicates(_table(spark, root, "embeddings"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with their fingerprint and the group of near copies each belongs to."""
    return simhash_duplicates(_table(spark, root, "documents"), shingle_words=4, max_bits=4)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document and its place there; sizes are balanced."""
    return contiguous_shards(_table(spark, root, "documents"), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formatted conversations as digests of what can be read back from them."""

    def digest(parts: list[str]) -> str:
        return sha256("".join(parts).encode()).hexdigest()

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, formatted, _, starts, ends, mask in zip(*batch.columns):
                whole = formatted.as_py()
                said = chat.read_turns(whole)
                spans = (x.values.to_numpy(zero_copy_only=False) for x in (starts, ends, mask))
                learned = chat.learned_texts(whole, *spans)
                rows.append(
                    {
                        "conv_id": conv_id.as_py(),
                        "n_turns": len(said),
                        "turns_sha256": digest([f"{role}\n{text}\n" for role, text in said]),
                        "loss_chars": sum(map(len, learned)),
                        "loss_sha256": digest(learned),
                        "formatted_chars": len(whole),
                    }
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return chat.format_conversations(turns, tokenizer_file("byte_bpe_50k.json")).mapInArrow(
        read_back,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Documents as SentencePiece ids and back, with digests of the ids and the decoded text."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode(docs, model).select("doc_id", "piece_ids")
    return pieces.decode(encoded, model).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that ten sites or more share."""
    return remove_shared_lines(_table(spark, root, "documents")).select("doc_id", "text", "removed_lines")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth embedding the twenty others with the largest inner product."""
    vectors = _table(spark, root, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def documents_by_host_rules(spark: SparkSession, root: str) -> DataFrame:
    """Documents with their measures and whether they and their host pass the quality rules."""
    return judge_by_host(_table(spark, root, "documents"))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's phrases that stand out most among those found a hundred times."""
    return collocations(_table(spark, root, "documents"), support=100, top=2000)


def tokenizer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut each document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return align_tokenizers(_table(spark, root, "documents"), *files)
