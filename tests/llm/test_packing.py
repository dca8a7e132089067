"""Test sequence packing against the reference tokenizer and a naive bin-packing algorithm."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from burstwatch.llm import packing, queries
from burstwatch.llm.token_ids import Encoder
from tests.builders import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    with_conflicting_columns,
)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def expected_chunks(docs: list[tuple], capacity: int) -> list[tuple]:
    """Return (doc_id, start offset, token ID bytes, document token count) for each chunk."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    chunks = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            chunks.append(
                (doc_id, start, ids[start : start + capacity].tobytes(), len(ids))
            )
    return chunks


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    parts = [*"    \n\t\r\x1c\x85\xa0\u2003\u3000'.7é😀漢<\x00"]
    parts += ["'s", "the", "ab", "<|endoftext|>"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5_000)] + [
        "",
        "",
    ]
    ids, offsets = Encoder(Path(tokenizer_file(name)).read_text("utf-8")).encode(
        pa.array(texts)
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 40)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    bins = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if bins and min(bins) + length <= 24:
            bins[bins.index(min(bins))] += length
        else:
            bins.append(length)
    patterns = packing.plan_packing_patterns(histogram, 24)
    assert sorted(p.tokens for p in patterns for _ in range(p.count)) == sorted(bins)
    assert len(patterns) <= 3 * len(histogram)


def test_packing_plan_scales_to_a_trillion_pieces():
    assert packing.plan_packing_patterns({512: 10**12}) == [
        (2048, ((512, 4),), 10**12 // 4)
    ]


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 2048"):
        packing.plan_packing_patterns({length: 1})


def test_sequences_contain_each_token_exactly_once(spark):
    docs = EDGE_CASE_DOCUMENTS + [
        (n, generate_text(n % 40, 1 + n % 40 * 2)) for n in range(120)
    ]
    docs_df = with_conflicting_columns(table(spark, docs))
    pieces_df = packing.tokenize_and_split(docs_df, tokenizer_file(), 96)
    assigned_df = packing.assign_pieces_to_sequences(
        pieces_df.withColumn("rank", lit("kept")), 96
    )
    assert set(to_multiset(assigned_df, "rank")) == {("kept",)}

    actual = Counter()
    sequences = packing.assemble_sequences(assigned_df, 96, pad_id=9).collect()
    for _, n_tokens, doc_ids, offsets, ids in sequences:
        for doc_id, (start, end) in zip(
            doc_ids, pairwise([*offsets, n_tokens]), strict=True
        ):
            actual[doc_id, ids[4 * start : 4 * end]] += 1
        padding = 0 if n_tokens.bit_count() == 1 else 96 - n_tokens
        assert offsets[0] == 0 and n_tokens <= 96
        assert ids[4 * n_tokens :] == b"\x09\0\0\0" * padding
    assert actual == Counter(
        (doc_id, ids) for doc_id, _, ids, _ in expected_chunks(docs, 96)
    )
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))


def test_power_of_two_length_sequence_is_not_padded(spark):
    pieces_df = packing.tokenize_and_split(
        table(spark, [(n, "") for n in range(4)]), tokenizer_file()
    )
    sequences_df = packing.assemble_sequences(
        packing.assign_pieces_to_sequences(pieces_df)
    )
    assert to_multiset(sequences_df, "doc_ids", "ids") == {
        ((0, 1, 2, 3), b"\x01\0\0\0" * 4): 1
    }


def test_packs_sample_corpus_losslessly_with_high_utilization(spark, sample_dir):
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    manifest = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in manifest) == sorted(
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), n_tokens)
        for doc_id, start, ids, n_tokens in expected_chunks(docs, 2048)
    )
    sequences = defaultdict(list)
    for row in manifest:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 2048
    assert sum(row.length for row in manifest) > 0.99 * 2048 * len(sequences)
