"""Phrases whose words keep company more often than chance: collocations, per language.

Frequent phrases are found by partitioning.  Documents are dealt into a fixed number of shards,
and a phrase that is frequent in the corpus must reach its part of the support in one shard at
least.  Each shard is mined completely at that lower support, words first, then pairs of
frequent words, then longer phrases made of frequent pairs.  A last pass counts the
phrases of all shards exactly.

Because the number of shards doesn't grow, nor does the share of rare phrases that pass
for frequent ones.  Shards are no tasks: Spark spreads each of them over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import text_slices
from strata.llm.groups import checkpointed
from strata.operators.joins import broadcast_if_small

SHARDS = 8
LONGEST = 5
NO_LANGUAGE = "und"
# A key is the first 44 bits of the phrase's hash, then the shard, then zeros, which compress well in the shuffle.
# Phrases that share a key can only add candidates, and these are counted exactly.
SHARD_PLACE = np.uint64(16)
HASHED = np.uint64(2**64 - 2**20)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# A filter has one bit for each value of this many leading bits of a hash: 16 MB in all.
FILTER_BITS = 27

# Bytes as they count for phrases: A-Z in lower case, a space between words, a line feed between pieces.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
FOLDED[ord("\t")] = ord(" ")
FOLDED[list(b".,;:!?\n\x0b\x0c\r")] = ord("\n")


class Words:
    """The words of some texts of one language, one after another.

    ``known`` holds the distinct words, ``code`` which of them each word is, ``piece`` the piece of
    text it stands in and ``text`` the text's number.
    """

    def __init__(self, texts: list[bytes | None], lang: str):
        texts = [t or b"" for t in texts]
        data = FOLDED[np.frombuffer(b"\n".join(texts), dtype=np.uint8)]
        cut = data == ord("\n")
        inside = ~cut & (data != ord(" "))
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])]
        ).dictionary_encode()
        self.known = words.dictionary
        self.code = words.indices.to_numpy()
        self.piece = np.cumsum(cut)[starts] if len(starts) else starts
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        self.text = np.searchsorted(begins, starts, side="right") - 1
        seed = xxhash.xxh32_intdigest(lang)
        hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.known.to_pylist()], dtype=np.uint64)
        self.hashes = hashes[self.code]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: the hash of the phrase at every word, and whether it lies in one piece."""
        key = self.hashes
        yield 1, key, np.ones(len(key), dtype=bool)
        for size in range(2, min(longest, len(key)) + 1):
            key = key[:-1] * FACTOR + self.hashes[size - 1 :]
            yield size, key, self.piece[: len(key)] == self.piece[size - 1 :]

    def joined(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that begin at the words ``at``."""
        parts = [self.known.take(pa.array(self.code[at + k])) for k in range(size)]
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.binary())


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in (part for whole in batches for part in text_slices(whole, "text")):
        for lang in pc.unique(batch.column("lang")):
            yield lang.as_py(), batch.filter(pc.equal(batch.column("lang"), lang))


def phrase_filter(frequent: DataFrame) -> np.ndarray:
    """One bit per leading bits of a hash, set for the phrases of ``frequent`` (column ``key``).

    It has a fixed size.  A rare phrase may share its bit with a frequent one, which costs work later
    but changes no result.
    """
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    found = (
        frequent.select(F.shiftright(bit, 6).alias("place"), F.expr("1L").alias("one"), bit.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        .groupBy("place")
        .agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def mined(texts: DataFrame, shortest: int, longest: int, shorter: np.ndarray | None, support: int) -> DataFrame:
    """Keys of the phrases of ``shortest`` to ``longest`` words with ``support`` in a shard.

    ``shorter`` is a filter of the frequent phrases one word below ``shortest``; phrases that hold another
    one can't be frequent and aren't counted.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part in _by_language(batches):
            words = Words(part.column("text").cast(pa.binary()).to_pylist(), lang)
            shard = (part.column("shard").to_numpy().astype(np.uint64) << SHARD_PLACE)[words.text]
            hopeful = known = None
            for size, key, whole in words.phrases(longest):
                if size == shortest - 1:
                    hopeful = known = _passes(shorter, key)
                if size < shortest:
                    continue
                if known is not None:
                    hopeful = hopeful[:-1] & known[size - shortest + 1 :]
                at = whole if known is None else whole & hopeful
                keys, n = np.unique(key[at] & HASHED | shard[: len(key)][at], return_counts=True)
                yield pa.record_batch({"key": pa.array(keys.view(np.int64)), "n": pa.array(n)})

    found = texts.mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= support).select("key")


def exact_counts(texts: DataFrame, candidates: np.ndarray, support: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of all phrases that occur ``support`` times.

    ``candidates`` is a filter that lets all of them pass.  The row of each language whose phrase is
    null counts all its words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "size", "n"]
        for lang, part in _by_language(batches):
            words = Words(part.column("text").cast(pa.binary()).to_pylist(), lang)
            found = [(pa.nulls(1, pa.binary()), 0, np.array([len(words.code)]))]
            for size, key, whole in words.phrases(LONGEST):
                at = np.flatnonzero(whole & _passes(candidates, key))
                _, first, n = np.unique(key[at], return_index=True, return_counts=True)
                found.append((words.joined(at[first], size), size, n))
            for phrase, size, n in found:
                same = lambda value, kind: pa.repeat(pa.scalar(value, kind), len(n))
                yield pa.record_batch([same(lang, pa.string()), phrase, same(size, pa.int32()), pa.array(n)], names)

    return (
        texts.mapInArrow(counted, "lang string, phrase binary, size int, n long")
        .groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size")
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= support) | F.col("phrase").isNull())
    )


def scored(counts: DataFrame) -> DataFrame:
    """The phrases of two words or more with ``a``, ``l``, ``r``, ``n`` and ``score``, from :func:`exact_counts`.

    A phrase is cut in two wherever it can be.  The score compares its count ``a`` with what the
    counts ``l`` and ``r`` of both parts among ``n`` words suggest, in thousandths, at the worst cut.
    """
    known = counts.where("phrase IS NOT NULL").select("lang", "phrase", "n")
    part = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    words = F.split("phrase", " ")
    cuts = (
        counts.where("size > 1")
        .select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
        .select(
            *("lang", "phrase", "a", "k"),
            F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
            F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"),
        )
        .join(part("first", "l"), ["lang", "first"])
        .join(part("rest", "r"), ["lang", "rest"])
        .join(broadcast_if_small(counts.where("phrase IS NULL").select("lang", "n")), "lang")
    )
    # Decimals, because the products may exceed 64 bits.
    wide = lambda c: f"CAST({c} AS DECIMAL(19, 0))"
    score = F.expr(f"({wide('1000 * a')} * {wide('n')}) DIV ({wide('l')} * {wide('r')})")
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("worst")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(worst).select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")


def without_fragments(phrases: DataFrame, percent: int) -> DataFrame:
    """``phrases`` without those that a longer one contains which is at least ``percent`` as frequent."""
    words = phrases.select("lang", F.split("phrase", " ").alias("words"), F.col("a").alias("longer"))
    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inner = F.flatten(
        F.transform(
            sizes,
            lambda size: F.transform(
                F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " ")
            ),
        )
    )
    held = words.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "longer")
    longest = held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True))
    return phrases.join(longest, ["lang", "phrase"], "left").where(free).drop("longer")


def collocations(
    docs: DataFrame,
    support: int = 100,
    top: int = 2000,
    percent: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Each language's ``top`` phrases of two to five words by how much they exceed chance.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts, the
    language's words ``n``, and ``score`` as :func:`scored` gives it.  Ties go to the more frequent phrase,
    then to the smaller in byte order.  Words are cut at spaces and tabs, with A-Z in lower case,
    and no phrase runs across punctuation or a line break.  Phrases count from ``support`` occurrences, overlapping
    ones included.  A phrase inside a longer one that is at least ``percent`` as frequent is left out.

    Null texts have no words, and a null language is ``und``.  Repeated rows each count.  Other columns don't
    matter.  An empty table, or one without frequent phrases, gives an empty result.
    """
    shard = F.pmod(F.xxhash64(id_col), F.lit(SHARDS))
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(shard.alias("shard"), lang.alias("lang"), F.col(text_col).alias("text"))
    # If all shards held fewer, the corpus would hold fewer than the support.
    local = -(-support // SHARDS)
    words = checkpointed(mined(texts, 1, 1, None, local))
    pairs = checkpointed(mined(texts, 2, 2, phrase_filter(words), local))
    longer = checkpointed(mined(texts, 3, LONGEST, phrase_filter(pairs), local))
    counts = checkpointed(exact_counts(texts, phrase_filter(words.union(pairs).union(longer)), support))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        without_fragments(scored(counts), percent)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
