"""How two tokenizers cut the same text: which of their tokens overlap, and how usual that is.

Each distinct text is tokenised and aligned once, and counts for all its copies.  Both tokenizers
cut a text before the spaces that end a word, so it falls into chunks that can be aligned
alone, and each distinct chunk of some megabytes of text is.

The pairs of overlapping tokens are counted over the corpus.  The most frequent ones, a fixed
number, go to every task; all others are looked up by a join.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm.batches import text_slices
from strata.llm.groups import checkpointed, stored
from strata.llm.hot_keys import join_counted

MARK = "▁"
HEAD_PAIRS = 1 << 19
# Chunks that are encoded as one text.
JOINED = 2000
SPACED = re.compile(r"\s ")
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def chunks(text: str) -> list[str]:
    """The text after a space, cut before every space that follows anything but white space.

    Each chunk thus begins with a space, which is left out here.
    """
    if not text:
        return []
    if text[0] == " " or SPACED.search(text):
        return [chunk[1:] for chunk in re.split(r"(?<=\S)(?= )", f" {text}")]
    return text.split(" ")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_level: str, pieces: str):
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        byte = _byte_of_character()
        words = sorted(self.a.get_vocab().items(), key=lambda item: item[1])
        self.a_bytes = {i: bytes(byte[c] for c in word) for word, i in words if all(c in byte for c in word)}
        self.b_size = self.b.get_piece_size()
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b_size)]
        self.mark = self.b.piece_to_id(MARK)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode()

    def encode(self, words: list[str]) -> Iterator[tuple[list[int], list[int], list[int], list[int], list[bool]]]:
        """Ids of both for some chunks that follow each other, the bytes in each token, and which chunks keep theirs.

        A chunk that a tokenizer changes can't be aligned; one token on either side stands for it.
        """
        text = " ".join(words)
        a = self.a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids
        b = self.b.encode(text) or [self.mark]
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        raw = f" {text}".encode()
        if b"".join(a_parts) == raw == b"".join(b_parts):
            yield a, b, list(map(len, a_parts)), list(map(len, b_parts)), [True] * len(words)
        elif len(words) == 1:
            yield [0], [0], [len(raw)], [len(raw)], [False]
        else:
            yield from self.encode(words[: len(words) // 2])
            yield from self.encode(words[len(words) // 2 :])


def blocks(words: list[str]) -> Iterator[list[str]]:
    """Runs of chunks that can be encoded as one text: none but the last ends with white space."""
    start = 0
    for k, word in enumerate(words, 1):
        if k - start == JOINED or k == len(words) or not word or word[-1].isspace():
            yield words[start:k]
            start = k


@lru_cache(maxsize=2)
def _tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizers(byte_level, pieces)


class ChunkTable:
    """Distinct chunks, aligned.

    Per chunk: ``whole`` tells whether both tokenizers keep its bytes, ``counts`` has a column for each of the
    ``MEASURES``, ``groups`` is the written form, and ``pairs`` from ``starts`` on are its links, each as
    a number made of both ids.
    """

    def __init__(self, words: list[str], both: Tokenizers):
        encoded = [part for block in blocks(words) for part in both.encode(block)]
        a_ids, b_ids, a_sizes, b_sizes, whole = (
            np.fromiter(chain.from_iterable(part), np.int64) for part in (zip(*encoded) if encoded else [()] * 5)
        )
        self.whole = whole.astype(bool)
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        chunk_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # Between two ends of either side lies one token of each, and every overlapping pair has one such stretch.
        stretches = np.union1d(a_ends, b_ends)
        self.pairs = a_ids[np.searchsorted(a_ends, stretches)] * both.b_size + b_ids[np.searchsorted(b_ends, stretches)]
        upto = np.array([np.searchsorted(ends, chunk_ends, side="right") for ends in (a_ends, b_ends, common, stretches)])
        self.counts = np.diff(upto, axis=1, prepend=0).T
        self.starts = upto[3] - self.counts[:, 3]
        self.groups = self._written(a_ids, b_ids, np.searchsorted(common, a_ends), np.searchsorted(common, b_ends), upto[0] + upto[1])

    @staticmethod
    def _written(a_ids, b_ids, a_group, b_group, ends) -> list[str]:
        """Groups as ``a1,a2|b1;a3|b2``, the ids of one side before those of the other."""
        group = np.concatenate([a_group, b_group])
        second = np.repeat([False, True], [len(a_ids), len(b_ids)])
        order = np.lexsort((second, group))
        ids, group, second = np.concatenate([a_ids, b_ids])[order], group[order], second[order]
        last = np.diff(group * 2 + second, append=-1) != 0
        marks = np.where(last, np.where(second, ";", "|"), ",").tolist()
        parts = [f"{i}{mark}" for i, mark in zip(ids.tolist(), marks)]
        return ["".join(parts[start:end])[:-1] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]


def align_texts(texts: list[str], both: Tokenizers) -> pa.RecordBatch:
    """``MEASURES``, ``groups_sha256``, and the distinct ``pairs`` of each text with how often it has them (``times``)."""
    table: dict[str, int] = {}
    codes = [np.array([table.setdefault(c, len(table)) for c in chunks(text)], dtype=np.int64) for text in texts]
    known = ChunkTable(list(table), both)
    codes = [c if known.whole[c].all() else c[:0] for c in codes]
    owner = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    flat = np.concatenate(codes)
    counts = np.zeros((len(texts), len(MEASURES)), dtype=np.int64)
    np.add.at(counts, owner, known.counts[flat])
    links = known.counts[flat, 3]
    place = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
    pairs = known.pairs[np.repeat(known.starts[flat], links) + place]
    most = int(pairs.max(initial=0)) + 1
    keys, times = np.unique(np.repeat(owner, links) * most + pairs, return_counts=True)
    offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * most), pa.int32())
    written = [";".join([known.groups[k] for k in c]) for c in codes]
    return pa.record_batch(
        [
            *(pa.array(column) for column in counts.T),
            pa.array([sha256(w.encode()).hexdigest() if w else "" for w in written]),
            pa.ListArray.from_arrays(offsets, pa.array(keys % most)),
            pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
        ],
        [*MEASURES, "groups_sha256", "pairs", "times"],
    )


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair``, ``n`` (the documents that hold it) and ``best`` (no pair of the same first id has more)."""
    counts = checkpointed(
        aligned.select(F.explode("pairs").alias("pair"), "copies").groupBy("pair").agg(F.sum("copies").alias("n"))
    )
    first = F.floor(F.col("pair") / b_size).alias("a")
    # As many rows as the first vocabulary has entries at most.
    most = counts.groupBy(first).agg(F.max("n").alias("most"))
    return counts.select("*", first).join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def usual_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` without its pairs, plus ``n_best`` and ``count_sum`` over its links."""
    head = counts.orderBy(F.desc("n"), "pair").limit(HEAD_PAIRS).toArrow().sort_by("pair")
    known, n, best = (head[c].to_numpy() for c in ("pair", "n", "best"))
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pairs")
            pairs, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("pairs", "times"))
            owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
            sums = np.zeros((2, len(lists)), dtype=np.int64)
            np.add.at(sums[0], owner[hit], times[hit] * best[at[hit]])
            np.add.at(sums[1], owner[hit], times[hit] * n[at[hit]])
            ends = pa.array(np.searchsorted(owner[~hit], np.arange(len(lists) + 1)), pa.int32())
            rare = [pa.ListArray.from_arrays(ends, pa.array(x[~hit])) for x in (pairs, times)]
            yield pa.record_batch(
                [*(batch.column(c) for c in kept), *map(pa.array, sums), *rare], [*kept, "n_best", "count_sum", "pairs", "times"]
            )

    schema = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"), "pairs", "times").schema
    partial = checkpointed(aligned.mapInArrow(summed, schema))
    rare = partial.select("text_key", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("text_key", "p.pairs", "p.times")
    more = (
        rare.join(counts, F.col("pairs") == F.col("pair"))
        .groupBy("text_key")
        .agg(F.sum(F.col("times") * F.col("best").cast("int")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
    )
    zero = F.lit(0).cast("long")
    return partial.join(more, "text_key", "left").select(
        *kept,
        (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", zero)).alias("count_sum"),
    )


def align_tokenizers(
    docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id and how a byte-level tokenizer (a) and a SentencePiece one (b) cut its text.

    ``n_a`` and ``n_b`` count tokens.  Places where tokens of both end cut them into ``n_groups`` groups, whose
    written form ``a1,a2|b1;a3|b2`` gives ``groups_sha256``.  ``n_links`` counts overlapping pairs of tokens.  A pair
    of ids is as usual as the number of documents that hold it; ``count_sum`` adds that up over the links, and
    ``n_best`` counts links with a pair that is the most usual one of its first id, ties included.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: all counts are zero and the
    digest is empty.  Repeated rows each count.  Other columns don't matter.  An empty table gives an empty
    result.  Every executor must be able to open both files.
    """
    # Two hashes of 64 bits each, the second from another start.
    key = F.struct(F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), F.col("text")).alias("y")).alias("text_key")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    distinct = source.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(byte_level_path, pieces_path)
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            found = align_texts(batch.column("text").to_pylist(), both)
            yield pa.record_batch(
                [batch.column("text_key"), batch.column("copies"), *found.columns], ["text_key", "copies", *found.schema.names]
            )

    counts = ", ".join(f"{c} long" for c in MEASURES)
    table = stored(
        distinct.select(key, "copies", "text").mapInArrow(
            aligned,
            f"text_key struct<x: long, y: long>, copies long, {counts}, groups_sha256 string, pairs array<long>, times array<int>",
        )
    )
    b_size = SentencePieceProcessor(model_file=pieces_path).get_piece_size()
    measured = usual_links(table, checkpointed(pair_counts(table, b_size)))
    rows = source.select("id", F.when(F.col("text") != "", key).alias("text_key"))
    names = [*MEASURES, "n_best", "count_sum"]
    return join_counted(rows, measured, "text_key", "copies").select(
        F.col("id").alias(id_col),
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in names),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )
