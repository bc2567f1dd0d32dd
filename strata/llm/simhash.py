"""Near-duplicate texts by the distance between their fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import checkpointed, connected_components, spanning_links, stored, tile_arrays, tiles
from strata.llm.hot_keys import join_counted

BITS = 64
HASH_SEED = 42
PIVOTS = 16
# Shingles whose bits are added up at once.
HASH_BLOCK = 65536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64 bits, each set if more than half of the text's shingle hashes set it.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text
    of fewer words than a shingle is one shingle, and one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[last:])], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), HASH_BLOCK):
        bits = np.unpackbits(hashes[k : k + HASH_BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits held in a signed long) of every text."""

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.record_batch({"id": batch.column("id"), "fingerprint": pa.array(prints.view(np.int64))})

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(computed, "id long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - 2**BITS if bits >= 2 ** (BITS - 1) else bits


def _close_pairs(prints: np.ndarray, pivots: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j at most ``max_bits`` apart.

    By the triangle inequality such a pair's distances to any pivot differ by no more
    than that, which discards most pairs without looking at the fingerprints.
    """
    found_i, found_j = [], []
    for start in range(0, len(prints), 256):
        block = pivots[start : start + 256]
        near = np.abs(block[:, None, 0] - pivots[None, :, 0]) <= max_bits
        i, j = np.nonzero(near)
        i, j = i[i + start < j], j[i + start < j]
        for p in range(1, pivots.shape[1]):
            close = np.abs(block[i, p] - pivots[j, p]) <= max_bits
            i, j = i[close], j[close]
        close = np.bitwise_count(prints[i + start] ^ prints[j]) <= max_bits
        found_i.append(i[close] + start)
        found_j.append(j[close])
    return np.concatenate(found_i), np.concatenate(found_j)


def simhash_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    fields: int | None = None,
    seed: int = 11,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (hex) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id reachable over links.  Equal fingerprints are
    taken together first.  Distinct ones carry a table of distances to random pivot
    fingerprints.  Fingerprints cut into ``fields`` fields (``max_bits + 2`` by default)
    agree on ``fields - max_bits`` of them at least if they link, so only those that do are
    compared: pairs whose pivot distances differ too much are discarded and the others verified.

    More fields lose no link either.  With 4 bits, 6 fields give 15 keys of about 21 bits for each
    fingerprint, which suit up to some hundred million distinct ones; 8 fields give 70 keys of 32
    bits, so far fewer pairs are compared but more is shuffled.

    Null and empty texts have the fingerprint zero and link like any other.  Repeated
    ids count once in the links but keep their rows.  An empty table gives an empty result.
    """
    if fields is not None and not max_bits < fields <= BITS:
        raise ValueError(f"fields must be above max_bits ({max_bits}) and at most {BITS}, not {fields}")
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    rng = np.random.default_rng(seed)
    pivots = [_signed(int(x)) for x in rng.integers(0, 2**BITS, size=PIVOTS, dtype=np.uint64)]
    distinct = checkpointed(
        prints.groupBy("fingerprint")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn(
            "pivots",
            F.array(*(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("byte") for p in pivots)),
        )
    )
    fields = max_bits + 2 if fields is None else fields
    edges = np.linspace(0, BITS, fields + 1).round().astype(int).tolist()
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    keys = [
        F.struct(F.lit(k).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(chosen)))).alias("bits"))
        for k, chosen in enumerate(combinations(masks, fields - max_bits))
    ]
    keyed = distinct.select("*", F.explode(F.array(*keys)).alias("key")).select(
        "key.pair", "key.bits", "id", "fingerprint", "pivots"
    )

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out_a, out_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for _, tile in tile_arrays(batch):
                i, j = _close_pairs(tile["fingerprint"].view(np.uint64), tile["pivots"], max_bits)
                if len(i):
                    a, b = spanning_links(tile["id"], i, j)
                    out_a.append(a)
                    out_b.append(b)
            yield pa.record_batch({"a": pa.array(np.concatenate(out_a)), "b": pa.array(np.concatenate(out_b))})

    links = tiles(keyed, ["pair", "bits"], "id").mapInArrow(joined, "a long, b long")
    components = connected_components(links)
    classes = (
        distinct.select("fingerprint", "id", "copies")
        .join(components, "id", "left")
        .select("fingerprint", "copies", F.coalesce("component_id", "id").alias("component_id"))
    )
    return join_counted(prints, classes, "fingerprint", "copies").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near-duplicates: one row of each component stays.

    It is the row with the smallest id.  Rows without an id stay only if their component has
    no row with one, and of rows that repeat an id and text one stays.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = simhash_duplicates(rows, "_row", "text", shingle_words, max_bits).select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"), "_row")
    first = rows.select("_row", order.alias("order")).join(groups, "_row").groupBy("component_id").agg(F.min("order").alias("order"))
    return rows.join(first.select("order._row"), "_row", "left_semi").select(*docs.columns)
