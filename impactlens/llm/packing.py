"""Packing of documents into training sequences of equal attention cost.

A document of n tokens costs about n for its linear layers and n * n / `QUADRATIC`
for attention, which stays within the document. Documents go, longest first, to the
sequence of lowest cost that has room for them.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.llm.tokens import text_slices, word_encoder
from impactlens.workspace import run_folder

#: Tokens at which a document's attention costs as much as its linear layers.
QUADRATIC = 4096
#: Sequences are planned for the tokens and this share more, which leaves room to balance.
SLACK = 0.005


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; no piece exceeds `capacity`.

    Opens as many sequences as the tokens need, and more only for pieces that fit none.
    """
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    full = lengths == capacity
    sequence[full] = np.arange(full.sum())
    order = np.argsort(-lengths, kind="stable")
    order = order[~full[order]]
    planned = int(np.ceil(lengths[order].sum() * (1 + SLACK) / capacity))
    room = np.full(planned + len(order), capacity)  # more than can be opened
    cost = np.zeros(len(room))
    opened = planned
    for i in order:
        n = lengths[i]
        best = int(np.where(room[:opened] >= n, cost[:opened], np.inf).argmin()) if opened else 0
        if not opened or room[best] < n:
            best, opened = opened, opened + 1
        sequence[i], offset[i] = full.sum() + best, capacity - room[best]
        room[best] -= n
        cost[best] += n + n * n / QUADRATIC
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encodes every text, closes it with `end_id` and cuts it every `capacity` ids.
    Returns doc_id, start, length, ids_crc32 and doc_tokens for each piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, offsets = encoder.encode(rows.column("text").to_pylist(), end_id)
                ids = ids.astype("<u4")
                pieces = []
                for key, (begin, end) in zip(rows.column("doc_id").to_pylist(), itertools.pairwise(offsets.tolist()), strict=True):
                    for at in range(begin, end, capacity):
                        piece = ids[at : min(at + capacity, end)]
                        pieces.append((key, at - begin, len(piece), zlib.crc32(piece.tobytes()), end - begin))
                columns = [pa.array(column, pa.int64()) for column in zip(*pieces, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, tokens_per_task: int = 8_000_000
) -> DataFrame:
    """Packs all documents into sequences of at most `capacity` tokens.

    Returns for each piece doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset. Documents are cut only where they exceed a whole sequence. A null text counts
    as empty and gives a piece with the end id alone. Each task packs a random share of
    the pieces of about `tokens_per_task` tokens, enough to fill sequences to about a
    hundredth. Needs columns doc_id and text; others are ignored.
    """
    spark = docs.sparkSession
    folder = f"{run_folder(spark, 'packing')}/pieces"
    # The row number is stored, so that equal pieces fall into different shares for good.
    token_pieces(docs, tokenizer, end_id, capacity).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    tokens = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    shares = max(1, round(tokens / tokens_per_task))

    def pack_share(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values(["length", "row"], ascending=[False, True], ignore_index=True)
        sequence, offset = pack(piece["length"].to_numpy(), capacity)
        return piece.drop(columns="row").assign(sequence_id=sequence * shares + piece["share"], offset=offset).drop(columns="share")

    return (
        pieces.withColumn("share", F.pmod(F.xxhash64("row"), F.lit(shares)))
        .groupBy("share")
        .applyInPandas(
            pack_share,
            "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
        )
    )
