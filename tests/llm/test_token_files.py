import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import generate_text, write_table
from tests.support import collect_sorted_rows
from tests.support import settings as spark_settings
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.patched_blocks import decode_blocks, encode_blocks
from tillhouse.llm.token_files import (
    TokenShard,
    read_token_files,
    run_token_files,
    write_token_files,
)
from tillhouse.llm.tokenizing import TextEncoder


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@given(
    st.integers(1, 1500),
    st.integers(0, 32),
    st.floats(0, 0.5),
    st.integers(0, 2**32 - 1),
)
def test_blocks_round_trip(count, bit_width, outlier_rate, seed):
    rng = np.random.default_rng(seed)
    values = np.minimum(seed + rng.integers(0, 2**bit_width, count), 2**32 - 1)
    values = np.where(
        rng.random(count) < outlier_rate, rng.integers(0, 2**32, count), values
    ).astype(np.uint32)
    encoded, block_sizes = encode_blocks(values)
    assert len(encoded) == block_sizes.sum()
    assert (
        decode_blocks(encoded, lengths_to_offsets(block_sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_outlier_is_patched_without_increasing_bit_width():
    values = np.array([1000, 1001] * 128, np.uint32)
    values[7] = 1000 + (0x1234 << 1) + 1
    header = bytes([0xE8, 3, 0, 0, 1, 1, 3])
    bit_plane = b"\xaa" * 32
    exception = bytes([7, 0x34, 0x12])
    assert encode_blocks(values)[0] == header + bit_plane + exception


EDGE_CASE_STRINGS = [
    " ",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "́",
    "'",
    "'s",
    "Σ",
    "İ",
    "a",
    "1",
    "<|endoftext|>",
    "😀",
]


@settings(deadline=None)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(ids_of, texts):
    ids, lengths = TextEncoder(tokenizer_path(), 1, by_word=True).encode(
        pa.array(texts, pa.string())
    )
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
    ] == list(map(ids_of, texts))


def test_job_round_trips_token_ids_in_order_across_shards(spark, tmp_path, ids_of):
    texts = [
        None,
        "",
        " ",
        generate_text(0, 400_000),
        *(generate_text(n, 7 * n, "bb") for n in range(60)),
    ]
    doc_ids = [n * 37 % 101 - 50 for n in range(len(texts))]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted_rows(
            run_token_files(
                spark, write_table(tmp_path, "documents", doc_id=doc_ids, text=texts)
            )
        )
    token_ids = [
        np.array(ids_of(text), "<u4") for _, text in sorted(zip(doc_ids, texts))
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    assert actual == list(
        zip(sorted(doc_ids), offsets, map(len, token_ids), map(zlib.crc32, token_ids))
    )


def test_handles_null_and_duplicate_doc_ids_and_orphan_files(spark, tmp_path):
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    output_dir = tmp_path / "odd name"
    rows = [(2, "Hello  world", 0), (None, "a", 0), (2, "Hello  world", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int")
    write_token_files(documents, str(output_dir), TextEncoder(tokenizer_file, 50256))
    [shard] = output_dir.glob("*.pfor")
    (output_dir / "tokens-000000-lost-attempt.pfor").write_bytes(shard.read_bytes())

    hello_ids = [*Tokenizer.from_file(tokenizer_file).encode("Hello  world").ids, 50256]
    actual = collect_sorted_rows(
        read_token_files(spark, str(output_dir)), "doc_id", "start", "ids"
    )
    assert [
        (doc_id, start, np.frombuffer(ids, "<u4").tolist())
        for doc_id, start, ids in actual
    ] == [
        (None, 0, [64, 50256]),
        (2, 2, hello_ids),
        (2, 2 + len(hello_ids), hello_ids),
    ]
    assert TokenShard(pa.OSFile(str(shard))).tokens(3, 5).tolist() == hello_ids[1:3]
    with pytest.raises(ValueError, match="cut short"):
        TokenShard(pa.BufferReader(shard.read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(
            documents, str(output_dir), TextEncoder(tokenizer_file, 50256)
        )


def test_empty_input_round_trips(spark, tmp_path):
    documents = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(documents, str(tmp_path), TextEncoder(tokenizer_path(), 1))
    assert read_token_files(spark, str(tmp_path)).collect() == []
