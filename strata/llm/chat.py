r"""Conversations as token ids with a mask of what a model should learn to say.

A turn is written as ``<|turn|>role<|says|>text<|end|>``.  The three marks are tokens of
their own, so no token spans a mark and the text beside it.  Inside roles and texts every
``<|`` gets a backslash between its characters, and one that has backslashes there gets
one more, so nothing that a participant writes can pass for a mark and the original can be
read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"
# Conversations whose tokens are held at once.
ENCODED_AT_ONCE = 256


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the span of each text that is to be learned."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    turns = (part.removeprefix(TURN).split(SAYS) for part in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def learned_texts(formatted: str, starts: list[int], ends: list[int], mask: list[bool]) -> list[str]:
    """The texts under the loss mask: one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return [unescape(formatted[starts[a] : ends[b - 1]]) for a, b in edges.reshape(-1, 2)]


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    # Offsets then cover white space too.
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    tokenizer.add_special_tokens([TURN, SAYS, END])
    return tokenizer


def token_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in a span; both are sorted, so binary search finds the span."""
    if not spans:
        return np.zeros(len(starts), dtype=bool)
    lows, highs = np.array(spans).T
    nth = np.searchsorted(lows, starts, side="right") - 1
    return (nth >= 0) & (ends <= highs[nth]) & (starts >= lows[nth])


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` text, and per token ``input_ids``,
    ``starts`` and ``ends`` (its characters in ``formatted``) and ``loss_mask``.

    The mask covers the assistant's texts and nothing else.  Turns are ordered by number, null
    first, and equal numbers by role and text; repeated rows stay.  Null roles and texts count as
    empty.  A conversation is formatted in one piece, so it must fit into a task's memory.
    ``tokenizer_path`` is the file of a byte-level BPE tokenizer that every executor can open.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    grouped = turns.groupBy(F.col(id_col).alias("id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("n"), text(role_col), text(text_col)))).alias("turns")
    )

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        ints = pa.list_(pa.int32())
        types = (pa.string(), ints, ints, ints, pa.list_(pa.bool_()))
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_AT_ONCE):
                part = batch.slice(at, ENCODED_AT_ONCE)
                out = []
                for turns in part.column("turns"):
                    whole, spans = render([(t[role_col], t[text_col]) for t in turns.as_py()])
                    code = tokenizer.encode(whole)
                    starts, ends = np.array(code.offsets, dtype=np.int32).reshape(-1, 2).T
                    out.append((whole, np.array(code.ids, dtype=np.int32), starts, ends, token_mask(starts, ends, spans)))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                yield pa.record_batch(
                    [part.column("id"), *columns], ["id", "formatted", "input_ids", "starts", "ends", "loss_mask"]
                )

    ids = turns.schema[id_col].dataType.simpleString()
    return grouped.mapInArrow(
        formatted,
        f"id {ids}, formatted string, input_ids array<int>, starts array<int>, ends array<int>, loss_mask array<boolean>",
    ).withColumnRenamed("id", id_col)
