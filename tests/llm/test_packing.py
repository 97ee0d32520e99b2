"""Test that packing preserves every document's token ids and uses a near-minimal number of sequences."""

import math
import struct
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from chalklake.llm import queries
from chalklake.llm.bins import best_fit_decreasing, improve_by_swaps
from chalklake.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from chalklake.llm.tokens import ID_TYPE, Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support.compare import assert_same_rows, collect_sorted_rows

_FRAGMENTS = [
    *" \n\t\r\xa0\x85\u2003\u3000aZ9é字😀.,'",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(queries.tokenizer_path(request.param)).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        chunk_ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *chunk_ends], chunk_ends)):
            yield doc_id, chunk_index, start, end - start, struct.pack(
                f"<{end - start}I", *ids[start:end]
            )


def collect_sequences(packed, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total_length = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total_length <= capacity
    return sequences


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in encoder.encode(pa.array(texts, pa.string()))
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_swaps_preserve_items_without_adding_bins(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    bins = improve_by_swaps(initial_bins, sizes, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(0 < sum(sizes[item] for item in items) <= 30 for items in bins)
    assert len(bins) <= len(initial_bins)


def test_swaps_reduce_best_fit_bin_count():
    rng = Random(0)
    pairs = [(rng.randint(380, 490), rng.randint(251, 259)) for _ in range(200)]
    sizes = [
        size
        for first, second in pairs
        for size in (first, second, 1000 - first - second)
    ]
    initial_bins = best_fit_decreasing(sizes, 1000)
    assert len(initial_bins) >= 230
    assert len(improve_by_swaps(initial_bins, sizes, 1000)) <= 210


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, *((size, random_text(size, size)) for size in range(80))], []],
)
def test_packs_each_chunk_exactly_once(spark, rows):
    chunks = tokenize_and_chunk(
        make_documents_df(spark, rows),
        queries.tokenizer_path(queries.PACKING_TOKENIZER),
        64,
        2,
    )
    packed = pack(
        chunks.withColumns({"offset": lit("stale"), "fill": lit("mine")}),
        64,
        pool_pieces=20,
    )
    assert_same_rows(
        packed.drop("sequence_id", "offset"),
        [(*chunk, "mine") for chunk in reference_chunks(rows, 64)],
    )
    expected = [
        (
            seq_id,
            b"".join(row.ids for row in seq_rows),
            [row.doc_id for row in seq_rows],
            [row.offset for row in seq_rows],
        )
        for seq_id, seq_rows in collect_sequences(packed.collect(), 64).items()
    ]
    assert_same_rows(assemble_sequences(packed), expected)


@pytest.mark.parametrize("length", [None, 0, 65])
def test_pack_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack(spark.range(1).select(lit(length).cast("int").alias("length")), 64)


def test_document_packing_is_near_optimal(spark, medium_dir):
    rows = collect_sorted_rows(
        pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    packed = queries.packed_documents(spark, medium_dir).collect()
    expected = [
        (*chunk, zlib.crc32(ids)) for *chunk, ids in reference_chunks(rows, 1024)
    ]
    assert_same_rows([row[:5] for row in packed], expected)
    lower_bound = max(
        math.ceil(sum(row.length for row in packed) / 1024),
        sum(row.length > 512 for row in packed),
    )
    assert len(collect_sequences(packed, 1024)) <= 1.01 * lower_bound
