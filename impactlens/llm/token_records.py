"""Token ids as length-delimited binary records with an offset index.

A record file is a row of frames:

    length    8 bytes  of the payload, little-endian
    checksum  4 bytes  masked CRC-32 of the length
    payload   a key (8 bytes), whether it has one (1), bytes per id (1), the ids
    checksum  4 bytes  masked CRC-32 of the payload

Beside each `.rec` file an `.idx` file holds the start of every frame as 8-byte
little-endian integers, so a trainer can read records in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impactlens.llm.shared_files import attempt_file, open_input, open_output, open_stream
from impactlens.llm.tokens import text_slices, word_encoder
from impactlens.workspace import run_folder

_LENGTH = struct.Struct("<QI")
_HEAD = struct.Struct("<q?B")
_CHECKSUM = struct.Struct("<I")


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of checksums stay apart."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int | None, ids: np.ndarray, id_type: np.dtype) -> bytes:
    payload = _HEAD.pack(key or 0, key is not None, id_type.itemsize) + ids.astype(id_type).tobytes()
    length = len(payload).to_bytes(8, "little")
    return b"".join([length, _CHECKSUM.pack(masked_checksum(length)), payload, _CHECKSUM.pack(masked_checksum(payload))])


def read_frame(file: BinaryIO) -> tuple[int | None, np.ndarray] | None:
    """The key and ids of the frame at the file's position; None at its end.
    Raises ValueError for a frame that is cut off or fails a checksum."""
    head = file.read(_LENGTH.size)
    if not head:
        return None
    if len(head) < _LENGTH.size or masked_checksum(head[:8]) != _LENGTH.unpack(head)[1]:
        raise ValueError("damaged record length")
    payload = file.read(_LENGTH.unpack(head)[0])
    check = file.read(_CHECKSUM.size)
    if len(check) < _CHECKSUM.size or masked_checksum(payload) != _CHECKSUM.unpack(check)[0]:
        raise ValueError("damaged record")
    key, has_key, width = _HEAD.unpack_from(payload)
    return key if has_key else None, np.frombuffer(payload, dtype=f"<u{width}", offset=_HEAD.size)


def read_record(uri: str, position: int) -> tuple[int | None, np.ndarray]:
    """One record of a `.rec` file by its position in the file, found by the index."""
    with open_input(uri.removesuffix(".rec") + ".idx") as index:
        index.seek(8 * position)
        start = int.from_bytes(index.read(8), "little")
    with open_input(uri) as file:
        file.seek(start)
        return read_frame(file)


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encodes every text and writes the records in ascending `doc_id` order.

    `end_id` closes each document. A null text counts as empty. Rows without an id come
    first; rows of equal id are ordered by their text's hash. Returns the manifest: part
    (files in order), path, records and tokens. Needs columns doc_id and text.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        id_type = np.dtype("<u2" if max(encoder.vocabulary_size, end_id + 1) <= 2**16 else "<u4")
        part = TaskContext.get().partitionId()
        path, starts, tokens, size = attempt_file(folder, part, ".rec"), [], 0, 0
        file = None
        for batch in batches:
            for rows in text_slices(batch, "text"):
                file = file or open_output(path)
                ids, offsets = encoder.encode(rows.column("text").to_pylist(), end_id)
                tokens += len(ids)
                for i, key in enumerate(rows.column("doc_id").to_pylist()):
                    data = frame(key, ids[offsets[i] : offsets[i + 1]], id_type)
                    file.write(data)
                    starts.append(size)
                    size += len(data)
        if file:
            file.close()
            with open_output(path.removesuffix(".rec") + ".idx") as index:
                index.write(np.array(starts, dtype="<i8").tobytes())
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "path": [path], "records": [len(starts)], "tokens": [tokens]}
            )

    manifest = f"{folder}/manifest"
    (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(write, "part int, path string, records long, tokens long")
        .write.parquet(manifest)
    )
    return spark.read.parquet(manifest)


def read_token_records(manifest: DataFrame) -> DataFrame:
    """Reads the files of a manifest back, one task for each.

    Returns doc_id, start (ids before the record, in the order of all files), n_tokens
    and ids_crc32 (CRC-32 of the ids as little-endian unsigned 32-bit integers).
    Damaged records raise an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_stream(row["path"]) as file:
                    keys, starts, lengths, checks, start = [], [], [], [], row["start"]
                    while record := read_frame(file):
                        keys.append(record[0])
                        starts.append(start)
                        lengths.append(len(record[1]))
                        checks.append(zlib.crc32(record[1].astype("<u4").tobytes()))
                        start += lengths[-1]
                if len(keys) != row["records"]:
                    raise ValueError(f"{row['path']}: {len(keys)} records, not {row['records']}")
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.array(keys, pa.int64()), "start": starts, "n_tokens": lengths, "ids_crc32": checks}
                )

    # One narrow row for each file, so a single task can add up where files start.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return files.repartition(max(1, manifest.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def record_round_trip(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Writes all documents as token records and returns what the files hold.
    See `read_token_records` for the columns; an empty table gives no rows."""
    folder = run_folder(docs.sparkSession, "token-records")
    return read_token_records(write_token_records(docs, folder, tokenizer, end_id))
