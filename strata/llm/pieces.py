"""SentencePiece ids for whole texts, and texts for ids.

No piece of the vocabulary has a word marker after another character.  A text can thus
be cut before its markers and each marked word segmented alone.  Every distinct word of
some megabytes of text is segmented once, and its ids are put in at each of its places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
# Text whose distinct words are held at once.
SLICE_BYTES = 4_000_000


@lru_cache(maxsize=4)
def _processor(path: str) -> SentencePieceProcessor:
    processor = SentencePieceProcessor(model_file=path)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if any(MARK in piece.lstrip(MARK) for piece in pieces):
        raise ValueError(f"{path}: pieces span words, so words can't be encoded one by one")
    return processor


def marked_words(text: str) -> list[str]:
    """The text cut before each run of spaces, without the first space of each part."""
    if not text:
        return []
    spaced = " " + text.replace(MARK, " ")
    if "  " in spaced or spaced[-1] == " ":
        return [word[1:] for word in re.findall(" +[^ ]*", spaced)]
    return spaced[1:].split(" ")


def encode_texts(texts: list[str | None], processor: SentencePieceProcessor) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after another, and where each text's ids begin and end."""
    table: dict[str, int] = {}
    places, sizes = [], []
    for text in texts:
        words = marked_words(text or "")
        places.append(np.array([table.setdefault(word, len(table)) for word in words], dtype=np.int64))
        sizes.append(len(words))
    if not table:
        return np.empty(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
    segmented = processor.encode(list(table), num_threads=1)
    if "" in table:  # a marker with nothing after it
        segmented[table[""]] = [processor.piece_to_id(MARK)]
    lengths = np.array([len(ids) for ids in segmented])
    starts = np.cumsum(lengths) - lengths
    flat = np.fromiter((i for ids in segmented for i in ids), dtype=np.int32, count=lengths.sum())
    out, bounds = [], [0]
    for words in places:
        n = lengths[words]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(ends) else 0
        out.append(flat[np.repeat(starts[words] - ends + n, n) + np.arange(total)])
        bounds.append(bounds[-1] + total)
    return np.concatenate(out), np.array(bounds)


def _slices(batch: pa.RecordBatch, text_col: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``SLICE_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    nth = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(nth)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def encode(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids that the SentencePiece model gives for the whole text.

    The ids equal those of encoding the text in one piece, without begin and end ids.
    Null and empty texts give no ids.  An earlier column of the name ``ids_col`` is replaced.
    The model must leave characters as they are, and every executor must be able to open its file.
    """
    kept = [c for c in docs.columns if c != ids_col]
    schema = docs.select(*kept).withColumn(ids_col, F.lit(None).cast("array<int>")).schema

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model_path)
        for batch in (part for whole in batches for part in _slices(whole, text_col)):
            ids, bounds = encode_texts(batch.column(text_col).to_pylist(), processor)
            column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            yield pa.record_batch([*batch.columns, column], [*batch.schema.names, ids_col])

    return docs.select(*kept).mapInArrow(encoded, schema)


def decode(encoded: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that the model gives for the ids; null ids give an empty text."""
    kept = [c for c in encoded.columns if c != text_col]
    schema = encoded.select(*kept).withColumn(text_col, F.lit("")).schema

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model_path)
        for batch in batches:
            texts = [processor.decode(ids.as_py() or []) for ids in batch.column(ids_col)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    return encoded.select(*kept).mapInArrow(decoded, schema)
