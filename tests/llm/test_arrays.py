"""Test that vectorized token hashes match if and only if the tokens are equal."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from burstwatch.llm.arrays import NON_WHITESPACE_TABLE, hash_tokens

PARTS = [
    "a",
    "b",
    "\x00",
    "é",
    "aaaaaaa",
    "abababab",
    "babababa",
    " ",
    "\n",
    "\x0b",
    "\x1c",
]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=12).map("".join)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=2, max_size=20))
def test_token_hashes_are_consistent_and_collision_free(texts):
    hashes, token_counts = hash_tokens(pa.array(texts).slice(1), NON_WHITESPACE_TABLE)
    tokens_by_text = [text.encode().split() for text in texts[1:]]
    tokens = sum(tokens_by_text, [])
    assert token_counts.tolist() == list(map(len, tokens_by_text))
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))
