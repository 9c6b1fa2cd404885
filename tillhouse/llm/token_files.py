"""Token id storage in binary shards of patched frame-of-reference (PFOR) blocks.

Texts are range-partitioned by document id in one shuffle. Each task encodes its partition and streams it to a shard:

    blocks      the concatenated token ids of all documents, see ``patched_blocks``
    index       the byte offset of each block, then the end offset of the last one (8 bytes each)
    documents   id (8 bytes), null flag (1 byte) and token count (8 bytes) of each document
    trailer     block count, document count (8 bytes each), and the magic bytes ``TILLPFR1``

The index lets a reader fetch any token range without decoding the preceding blocks.
"""

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, iter_runs
from tillhouse.llm.batches import Columns, map_batches, slice_batch
from tillhouse.llm.corpus import read_table
from tillhouse.llm.patched_blocks import BLOCK_VALUES, decode_blocks, encode_blocks
from tillhouse.llm.storage import (
    create_file,
    open_file,
    read_manifest,
    repartition_by_file_count,
    require_empty_folder,
    write_manifest,
)
from tillhouse.llm.tokenizing import TextEncoder
from tillhouse.operators.ordering import with_running_totals
from tillhouse.runtime import new_scratch_path
from tillhouse.sources.folders import Folder

_MAGIC = b"TILLPFR1"
_TRAILER = struct.Struct("<QQ8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_TOKENS_PER_READ = 2**18


def _write_shard(
    stream: pa.NativeFile, slices: Iterable[list[pa.Array]], encoder: TextEncoder
) -> tuple[int, int]:
    """Write slices of (document ids, texts) as one shard and return the document and token counts."""
    doc_records = []
    block_sizes = []
    buffered_ids = np.empty(0, np.uint32)

    def write_blocks(token_ids: np.ndarray) -> None:
        if len(token_ids):
            content, sizes = encode_blocks(token_ids)
            stream.write(content)
            block_sizes.append(sizes)

    for doc_ids, texts in slices:
        token_ids, lengths = encoder.encode(texts)
        fields = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            lengths,
        ]
        doc_records.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
        token_ids = np.concatenate([buffered_ids, token_ids])
        full_blocks, buffered_ids = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_VALUES]
        )
        write_blocks(full_blocks)
    write_blocks(buffered_ids)
    index = lengths_to_offsets(np.concatenate(block_sizes))
    doc_table = np.concatenate(doc_records)
    stream.write(
        index.astype("<i8").tobytes()
        + doc_table.tobytes()
        + _TRAILER.pack(len(index) - 1, len(doc_table), _MAGIC)
    )
    return len(doc_table), int(doc_table["n_tokens"].sum())


class TokenShard:
    """Random-access reader for an open shard. Document ``i`` spans tokens ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER.size
        num_blocks, num_documents, magic = _TRAILER.unpack(
            file.read_at(_TRAILER.size, trailer_offset)
        )
        if magic != _MAGIC:
            raise ValueError("The file is not a token shard, or it was cut short.")
        table_bytes = num_documents * _DOCUMENT_DTYPE.itemsize
        index_bytes = 8 * (num_blocks + 1)
        self._file = file
        self._index = np.frombuffer(
            file.read_at(index_bytes, trailer_offset - table_bytes - index_bytes), "<i8"
        )
        self.documents = np.frombuffer(
            file.read_at(table_bytes, trailer_offset - table_bytes), _DOCUMENT_DTYPE
        )
        self.offsets = lengths_to_offsets(self.documents["n_tokens"])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the non-empty token range [``start``, ``stop``), decoding only the blocks that contain it."""
        first_block, offset_in_block = divmod(start, BLOCK_VALUES)
        index = self._index[first_block : (stop - 1) // BLOCK_VALUES + 2]
        content = self._file.read_at(int(index[-1] - index[0]), int(index[0]))
        return decode_blocks(content, index[:-1] - index[0])[
            offset_in_block : offset_in_block + stop - start
        ]


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize texts without truncation and write shards to the empty ``folder``, sorted by integer document id.

    Null or empty texts produce only the end-of-document token. Null ids sort first. Rows with duplicate ids are all
    written, ordered by text hash. An empty input produces a manifest with no shards. Other columns are ignored.
    """
    folder = require_empty_folder(documents.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in slice_batch(batch.columns)
        )
        if first_slice := next(slices, None):
            shard_id = TaskContext.get().partitionId()
            file_name = f"tokens-{shard_id:06d}-{uuid.uuid4().hex}.pfor"
            with create_file(f"{folder}/{file_name}") as stream:
                num_documents, num_tokens = _write_shard(
                    stream, chain([first_slice], slices), encoder
                )
            yield [shard_id], [file_name], [num_documents], [num_tokens]

    sort_keys = "doc_id", F.xxhash64("text")
    rows = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_manifest(
        map_batches(
            sorted_rows,
            "shard int, file string, n_documents long, n_tokens long",
            write_partition,
        ),
        folder,
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    folder = Folder(spark, folder).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
            with open_file(f"{folder}/{manifest_entry['file']}") as file:
                shard = TokenShard(file)
                for doc_slice in iter_runs(shard.offsets[:-1] // _TOKENS_PER_READ):
                    documents, offsets = (
                        shard.documents[doc_slice],
                        shard.offsets[doc_slice.start : doc_slice.stop + 1],
                    )
                    tokens = shard.tokens(offsets[0], offsets[-1]).astype(
                        "<u4", copy=False
                    )
                    token_ids = [
                        tokens[start:stop].tobytes()
                        for start, stop in pairwise(offsets - offsets[0])
                    ]
                    doc_ids = pa.array(
                        documents["doc_id"].copy(), mask=documents["is_null"].copy()
                    )
                    yield doc_ids, manifest_entry["start"] + offsets[:-1], np.diff(
                        offsets
                    ), token_ids

    shards = with_running_totals(
        read_manifest(spark, folder), ["shard"], {"end": F.col("n_tokens")}
    )
    files = shards.select("file", (F.col("end") - F.col("n_tokens")).alias("start"))
    return map_batches(
        repartition_by_file_count(files),
        "doc_id long, start long, n_tokens long, ids binary",
        read_partition,
    )


def run_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset, length and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    folder = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        TextEncoder(tokenizer_path, 1, by_word=True),
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
