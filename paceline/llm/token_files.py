"""Read and write token ids as Huffman-encoded binary files, sorted by ascending ``doc_id``.

The output folder contains the token files and a ``manifest`` Parquet table that lists them in order
with their starting token offsets. The manifest is written last. Each task attempt uses a unique
file name, so a failed or retried attempt leaves at most an orphan file that is not in the manifest.

Each file is self-contained. All numbers are little-endian::

    file   "HUFTOK01", u32 tokens per block, u32 n, u8 code length for ids 0 to n - 1, frames
    frame  u32 document count, u32 CRC-32 of the rest of the frame,
           per document: i64 doc_id, u8 null doc_id flag, u32 token count, u32 byte count,
           per block: u32 bit offset within its document,
           per document: encoded tokens, padded to a byte boundary
"""

from __future__ import annotations

import math
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.huffman import EncodedSequences, HuffmanCode
from paceline.llm.ranges import RangePartitioner
from paceline.llm.tokenizing import ID_TYPE, TokenizerConfig, tokenize
from paceline.llm.workers import (
    Batches,
    build_binary_array,
    split_batches_by_size,
    get_bytes_and_offsets,
    map_batches,
    offsets,
    resolve_filesystem,
)
from paceline.session import get_shuffle_partitions, get_unique_work_dir
from paceline.sources.filesystem import Folder

_MAGIC = b"HUFTOK01"
_UINT32_PAIR = struct.Struct("<II")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)
_FILES_SCHEMA = "position int, file string, n_documents long, n_tokens long"
_ID_BYTES_PER_STEP = 2**19


@dataclass(frozen=True)
class TokenFileLayout:
    """Encoding and size settings for token files.

    Attributes:
        max_code_bits: Maximum code length. The decoding table has ``2**max_code_bits`` entries.
        block_tokens: Number of tokens between checkpoints. Decoding can start at any checkpoint.
        frame_bytes: Encoded bytes a reader buffers at a time, unless a single document is larger.
        file_tokens: Target tokens per file. A small corpus gets smaller files to use all cores.
    """

    max_code_bits: int = 18
    block_tokens: int = 256
    frame_bytes: int = 2**20
    file_tokens: int = 2**27


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_config: TokenizerConfig,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize ``docs`` and write the encoded token files and manifest to ``folder``.

    ``folder`` must be on storage shared by all executors and must not already contain a manifest.

    Texts are tokenized once, and only the encoded bytes are shuffled. Null text is treated as
    empty. Every row is written: null ``doc_id`` values sort first, and duplicates are ordered by
    their encoded bytes. An oversized document gets its own frame and is never split. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).exists("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    staging = Folder(spark, get_unique_work_dir(spark, "token-ids"))
    try:
        tokenize(docs, tokenizer_config).write.parquet(staging.path, compression="zstd")
        tokens_df = spark.read.schema("doc_id long, ids binary").parquet(staging.path)
        counts = _count_ids(tokens_df)
        code = HuffmanCode.from_counts(
            counts, layout.max_code_bits, layout.block_tokens
        )
        parallelism = min(
            get_shuffle_partitions(spark), math.ceil(counts.sum() / layout.frame_bytes)
        )
        n_files = max(parallelism, math.ceil(counts.sum() / layout.file_tokens), 1)
        partitioner = RangePartitioner.sample(tokens_df, F.col("doc_id"), n_files)
        partitioned_df = partitioner.partition(_encode(tokens_df, code), "doc_id")
        write_partition = partial(
            _write_file, folder=folder, code=code, frame_bytes=layout.frame_bytes
        )
        files_df = map_batches(
            partitioned_df.sortWithinPartitions("doc_id", "content"),
            write_partition,
            _FILES_SCHEMA,
        )
        file_entries = files_df.toArrow().sort_by("position")
    finally:
        staging.remove("")
    start_offsets = pa.array(offsets(file_entries["n_tokens"].to_numpy())[:-1])
    manifest_df = spark.createDataFrame(
        file_entries.append_column("start", start_offsets)
    )
    manifest_df.coalesce(1).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. A corrupt or truncated file raises an error.
    """

    def decode_files(batches: Batches) -> Batches:
        fs, path = resolve_filesystem(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with fs.open_input_stream(f"{path}/{entry['file']}") as stream:
                for documents, ids in _read_frames(stream):
                    token_offsets = offsets(documents["n_tokens"])
                    doc_ids = pa.array(
                        documents["doc_id"].copy(), mask=documents["no_id"].copy()
                    )
                    columns = [
                        start + token_offsets[:-1],
                        np.diff(token_offsets),
                        build_binary_array(ids, token_offsets),
                    ]
                    names = ["doc_id", "start", "n_tokens", "ids"]
                    yield pa.record_batch([doc_ids, *columns], names)
                    start += len(ids)
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(f"token file {entry['file']} is incomplete")

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    partitioned_df = manifest_df.repartitionById(
        max(manifest_df.count(), 1), "position"
    )
    return map_batches(
        partitioned_df,
        decode_files,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _count_ids(tokens_df: DataFrame) -> np.ndarray:
    """Return the corpus frequency of each token id. Each task emits one partial count per id."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(0, np.int64)
        for batch in split_batches_by_size(batches, "ids", 8 * _ID_BYTES_PER_STEP):
            updated_counts = np.bincount(
                get_bytes_and_offsets(batch["ids"])[0].view(ID_TYPE),
                minlength=len(counts),
            )
            updated_counts[: len(counts)] += counts
            counts = updated_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = map_batches(
        tokens_df.select("ids"), count_partition, "id long, uses long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    observed_ids = totals["id"].to_numpy()
    counts = np.zeros(observed_ids.max(initial=0) + 1, np.int64)
    counts[observed_ids] = totals["uses"].to_numpy()
    return counts


def _encode(tokens_df: DataFrame, code: HuffmanCode) -> DataFrame:
    def encode_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "ids", _ID_BYTES_PER_STEP):
            content, byte_offsets = get_bytes_and_offsets(batch["ids"])
            encoded = code.encode(
                content.view(ID_TYPE), np.diff(byte_offsets) // ID_TYPE.itemsize
            )
            block_offsets = offsets(code.blocks(encoded.n_tokens))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": encoded.n_tokens,
                    "checkpoints": build_binary_array(
                        encoded.checkpoints, block_offsets
                    ),
                    "content": build_binary_array(
                        encoded.content, offsets(encoded.n_bytes)
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, checkpoints binary, content binary"
    return map_batches(tokens_df, encode_partition, schema)


def _write_file(
    batches: Batches, folder: str, code: HuffmanCode, frame_bytes: int
) -> Batches:
    """Write one range partition to a token file and yield its manifest entry."""
    frames = split_batches_by_size(batches, "content", frame_bytes)
    if (first_frame := next(frames, None)) is None:
        return
    position = first_frame["range"][0]
    file_name = f"tokens-{position.as_py():06d}-{uuid.uuid4().hex}.huf"
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    n_documents = n_tokens = 0
    with fs.open_output_stream(f"{path}/{file_name}") as stream:
        stream.write(_MAGIC + _UINT32_PAIR.pack(code.block_tokens, len(code.lengths)))
        stream.write(code.lengths.tobytes())
        for frame in chain([first_frame], frames):
            stream.write(_serialize_frame(frame))
            n_documents += len(frame)
            n_tokens += pc.sum(frame["n_tokens"]).as_py()
    entry = {
        "position": position,
        "file": file_name,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([entry])


def _serialize_frame(frame: pa.RecordBatch) -> bytes:
    content, byte_offsets = get_bytes_and_offsets(frame["content"])
    documents = np.empty(len(frame), _DOCUMENT_DTYPE)
    documents["doc_id"] = frame["doc_id"].fill_null(0).to_numpy()
    documents["no_id"] = frame["doc_id"].is_null().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = frame["n_tokens"].to_numpy()
    documents["n_bytes"] = np.diff(byte_offsets)
    body = (
        documents.tobytes()
        + get_bytes_and_offsets(frame["checkpoints"])[0].tobytes()
        + content.tobytes()
    )
    return _UINT32_PAIR.pack(len(frame), zlib.crc32(body)) + body


def _read_frames(stream: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document metadata and concatenated token ids of each frame."""

    def read_array(dtype: np.dtype | str, count: int) -> np.ndarray:
        return np.frombuffer(
            stream.read(int(count) * np.dtype(dtype).itemsize), dtype, count
        )

    if stream.read(len(_MAGIC)) != _MAGIC:
        raise ValueError("not a token file")
    block_tokens, n_ids = _UINT32_PAIR.unpack(stream.read(_UINT32_PAIR.size))
    code = HuffmanCode(read_array("u1", n_ids), block_tokens)
    while header := stream.read(_UINT32_PAIR.size):
        n_documents, checksum = _UINT32_PAIR.unpack(header)
        documents = read_array(_DOCUMENT_DTYPE, n_documents)
        checkpoints = read_array("<u4", code.blocks(documents["n_tokens"]).sum())
        content = read_array("u1", documents["n_bytes"].sum())
        if (
            zlib.crc32(content, zlib.crc32(checkpoints, zlib.crc32(documents)))
            != checksum
        ):
            raise ValueError("a frame of the token file is damaged")
        encoded = EncodedSequences(
            documents["n_tokens"], documents["n_bytes"], checkpoints, content
        )
        yield documents, code.decode(encoded)
