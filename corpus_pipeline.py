"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, root)``: the session, the documents that the stage
before it kept, and the folder of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import pieces, queries
from strata.llm.groups import stored
from strata.llm.lines import remove_shared_lines
from strata.llm.mixing import repeat_to_targets
from strata.llm.quality import keep_good
from strata.llm.simhash import drop_duplicates


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose perplexity is normal for their language."""
    return keep_good(docs, queries.trusted_ids(spark, root))


def without_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that many sites share; ``n_chars`` follows the text."""
    cleaned = remove_shared_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_duplicates(docs, shingle_words=4, max_bits=4)


def mixed_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated so that the languages come to their target shares of words."""
    return repeat_to_targets(docs, queries.language_examples(spark, root, docs), queries.LANGUAGE_TARGETS)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the SentencePiece ids of their text, and the text that the ids give back.

    The ids are written in between, so a task has one Python process at a time and not two.
    """
    model = queries.tokenizer_file("piece_bpe_32k.model")
    return pieces.decode(stored(pieces.encode(docs, model)), model)


STAGES = [
    ("quality", good_documents),
    ("shared lines", without_shared_lines),
    ("near copies", without_near_copies),
    ("language mix", mixed_languages),
    ("pieces", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents; each stage's result is written before the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
