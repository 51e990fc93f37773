"""Store a corpus as one stream of token ids, in compressed files that support random access during training.

File layout (all values little-endian):

    header      magic bytes ``PFORTOK1``, then the document count and the block count, 8 bytes each
    documents   per document: id (8 bytes), null flag for the id (1) and token count (4)
    index       start offset of each block and end offset of the last, relative to the first block, 4 bytes each
    blocks      token ids, encoded as described in ``claimloom.llm.pfor``

The Parquet table ``manifest`` in the same directory lists the files in order. Each task attempt writes uniquely
named files and only the attempt that Spark commits is recorded in the manifest, so losing an executor is safe.
"""

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from struct import Struct
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimloom.llm.arrays import Ragged, lengths_to_offsets, run_start_mask
from claimloom.llm.pfor import BLOCK_VALUES, pack_blocks, unpack_blocks
from claimloom.llm.pieces import PieceEncoder, read_tokenizer, is_plain_byte_level_bpe
from claimloom.llm.tasks import (
    arrow_schema,
    to_record_batch,
    iter_chunks,
    ship_package,
    get_texts,
    with_valid_utf8,
)
from claimloom.operators.sequences import with_ordered_window_columns
from claimloom.session import get_shuffle_partitions
from claimloom.sources.files import Location

_MAGIC = b"PFORTOK1"
_HEADER = Struct("<8sQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = "part int, number int, file string, n_documents long, n_tokens long"
_TOKENS_PER_READ = 1 << 20
# Keeps block offsets within the range of the 4-byte index, even at the worst case of 5 bytes per token.
_MAX_FILE_TOKENS = 1 << 29


class TokenFileWriter:
    """Compresses documents incrementally and writes them as a single token file."""

    def __init__(self, percentile: float):
        self.n_documents = self.n_tokens = 0
        self._percentile = percentile
        self._documents = []
        self._blocks = []
        self._unpacked = np.empty(0, "<u4")

    def add(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        columns = [doc_ids.fill_null(0), doc_ids.is_null(), token_ids.lengths]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        values = np.concatenate([self._unpacked, token_ids.values])
        full_blocks, self._unpacked = np.split(
            values, [len(values) - len(values) % BLOCK_VALUES]
        )
        self._blocks.append(pack_blocks(full_blocks, self._percentile))
        self.n_documents += len(token_ids)
        self.n_tokens += len(token_ids.values)

    def write(self, sink: pa.NativeFile) -> None:
        blocks = [*self._blocks, pack_blocks(self._unpacked, self._percentile)]
        index = lengths_to_offsets(
            np.concatenate([packed.lengths for packed in blocks])
        ).astype("<u4")
        sink.write(_HEADER.pack(_MAGIC, self.n_documents, len(index) - 1))
        for section in [*self._documents, index, *(packed.values for packed in blocks)]:
            sink.write(section.tobytes())


class TokenFile:
    """Random-access reader for an open token file. Reads only the blocks that overlap the requested range."""

    def __init__(self, source: pa.NativeFile):
        magic, n_documents, n_blocks = _HEADER.unpack(source.read(_HEADER.size))
        if magic != _MAGIC:
            raise ValueError("not a token file")
        documents = np.frombuffer(
            source.read(n_documents * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
        )
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.doc_starts = lengths_to_offsets(documents["n_tokens"])
        self._index = (
            np.frombuffer(source.read(4 * (n_blocks + 1)), "<u4").astype(np.int64)
            + source.tell()
        )
        self._source = source

    def read(self, start: int, stop: int) -> np.ndarray:
        first_block, skip = divmod(start, BLOCK_VALUES)
        offsets = self._index[first_block : -(-stop // BLOCK_VALUES) + 1]
        packed = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return unpack_blocks(Ragged(packed, offsets - offsets[0]))[
            skip : skip + stop - start
        ]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, Ragged]]:
        """Yield document ids, start offsets and token ids in order, in batches of bounded token count."""
        batch_starts = np.flatnonzero(
            run_start_mask(self.doc_starts[:-1] // _TOKENS_PER_READ)
        )
        for start, stop in pairwise([*batch_starts, len(self.doc_ids)]):
            bounds = self.doc_starts[start : stop + 1]
            yield self.doc_ids[start:stop], bounds[:-1], Ragged(
                self.read(bounds[0], bounds[-1]), bounds - bounds[0]
            )


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to an Arrow URI. Tasks open token files with Arrow, whose only S3 scheme is ``s3://``."""
    return re.sub(r"^s3[an]://", "s3://", uri)


class _HuggingFaceTokenizer:
    """Wraps a Hugging Face ``tokenizers`` tokenizer, built lazily once per worker."""

    def __init__(self, definition: str):
        self._definition = definition
        self._by_pieces = is_plain_byte_level_bpe(definition)

    @cached_property
    def encode(self) -> Callable[[Ragged], Ragged]:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def tokenize(parts: list[bytes]) -> np.ndarray:
            texts = [part.decode() for part in parts]
            return np.array(
                tokenizer.encode_batch_fast([texts], True, add_special_tokens=False)[
                    0
                ].ids,
                "<u4",
            )

        def encode_texts(texts: Ragged) -> Ragged:
            return Ragged.from_bytes(
                [tokenize([text]).tobytes() for text in texts.to_binary().to_pylist()],
                "<u4",
            )

        def encode_pieces(pieces: list[bytes]) -> list[bytes]:
            """Encode all pieces in one call. Byte-level tokens are lossless, so their sizes give the piece offsets."""
            token_ids = tokenize(pieces)
            offsets = np.searchsorted(
                lengths_to_offsets(token_sizes[token_ids]),
                Ragged.from_bytes(pieces).offsets,
            )
            return Ragged(token_ids, offsets).to_binary().to_numpy(zero_copy_only=False)

        if not self._by_pieces:
            return encode_texts
        token_sizes = np.array(
            [
                len(tokenizer.id_to_token(token_id))
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            token_sizes[token_id] = len(token.content.encode())
        return PieceEncoder(encode_pieces)


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    end_id: int,
    tokenizer_path: str | None = None,
    percentile: float = 90,
    file_tokens: int = 1 << 25,
) -> None:
    """Tokenize ``docs`` and write the token ids in ascending ``doc_id`` order, appending ``end_id`` to each document.

    ``output_dir`` must be a new directory that all executors can access. A file rolls over once it holds
    ``file_tokens`` tokens, but a document is never split across files. A null or empty text produces only
    ``end_id``. Null ids sort first, rows with duplicate ids are all written, ordered by text hash, and other
    columns are ignored. Empty input produces an empty manifest.
    """
    if not 0 < file_tokens <= _MAX_FILE_TOKENS or not 0 <= percentile <= 100:
        raise ValueError(
            f"file_tokens must be from 1 to {_MAX_FILE_TOKENS}, and percentile from 0 to 100"
        )
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = spark.sparkContext.broadcast(
        _HuggingFaceTokenizer(read_tokenizer(tokenizer_path))
    )
    uri = to_arrow_uri(Location(spark, output_dir).uri)
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def build_writers(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenFileWriter]:
        writer = TokenFileWriter(percentile)
        for chunk in iter_chunks(batches):
            token_ids = tokenizer.value.encode(get_texts(chunk))
            writer.add(chunk["doc_id"], token_ids.closed_by(end_id))
            if writer.n_tokens >= file_tokens:
                yield writer
                writer = TokenFileWriter(percentile)
        if writer.n_documents:
            yield writer

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id, (fs, root) = TaskContext.get().partitionId(), FileSystem.from_uri(
            uri
        )
        for file_index, writer in enumerate(build_writers(batches)):
            name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid4().hex}.pfor"
            with fs.open_output_stream(f"{root}/{name}") as sink:
                writer.write(sink)
            yield to_record_batch(
                [
                    [partition_id],
                    [file_index],
                    [name],
                    [writer.n_documents],
                    [writer.n_tokens],
                ],
                schema,
            )

    keyed_df = with_valid_utf8(docs).select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("content")
    )
    sorted_df = keyed_df.repartitionByRange("doc_id", "content").sortWithinPartitions(
        "doc_id", "content"
    )
    sorted_df.mapInArrow(write_files, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_tokens(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Read a directory written by ``write_tokens``, returning one row per document.

    ``start`` is the document's offset in the token stream, ``n_tokens`` includes the end id, and ``ids_crc32`` is the
    checksum of its token ids as little-endian unsigned 32-bit integers. ``ids`` is included if ``with_ids`` is set.
    """
    ship_package(spark)
    ddl = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<long>" if with_ids else ""
    )
    uri = to_arrow_uri(Location(spark, input_dir).uri)
    schema = arrow_schema(ddl)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as source:
                for doc_ids, starts, token_ids in TokenFile(source).documents():
                    checksums = [
                        zlib.crc32(token_ids.values[start:stop])
                        for start, stop in pairwise(token_ids.offsets)
                    ]
                    columns = [
                        doc_ids,
                        entry["start"] + starts,
                        token_ids.lengths,
                        checksums,
                    ]
                    yield to_record_batch(
                        [*columns, token_ids.to_lists()] if with_ids else columns,
                        schema,
                    )

    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{input_dir}/manifest")
        .withColumn("stream", F.lit(0))
    )
    offsets_df = with_ordered_window_columns(
        manifest, ["stream"], ["part", "number"], totals={"stop": F.col("n_tokens")}
    )
    entries = offsets_df.select(
        "file", (F.col("stop") - F.col("n_tokens")).alias("start")
    )
    return entries.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_files, ddl
    )
