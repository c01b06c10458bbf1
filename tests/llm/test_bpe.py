"""Encoding equals the tokenizer library's own, and decoding gives the text back."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketframe.llm.bpe import FragmentEncoder, decode, encode, round_trip
from marketframe.llm.queries import tokenizer_spec

PIECES = ["a", " ", "  ", "\n", "'s", "'", "!", "é", " ", "　", "22", "zq", "xj", "<|endoftext|>", "日本", "😀", "\r\n", "\x85", "I'll"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    return FragmentEncoder(tokenizer_spec())


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=40), st.lists(st.sampled_from(PIECES), max_size=14).map("".join)))
def test_ids_equal_the_library(encoder, library, text):
    ids = encoder.encode(text.encode())
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoder.decode(ids) == text


def test_long_texts_are_cut_without_a_trace(encoder, library):
    text = "Some words, 1234 numbers; and\n\n  spaces 'quoted' é " * 900
    assert len(encoder.fragments(text.encode())) > 10
    assert encoder.encode(text.encode()).tolist() == library.encode(text, add_special_tokens=False).ids


def test_columns_round_trip(odd_documents):
    spec = tokenizer_spec()
    rows = odd_documents.select("text", encode(F.col("text"), spec).alias("ids"), round_trip(F.col("text"), spec).alias("r"))
    for row in rows.withColumn("back", decode(F.col("ids"), spec)).collect():
        assert row.back == (row.text or "")
        assert row.r.n_tokens == len(row.ids)
        assert np.array(row.ids, dtype="<u4").size == len(row.ids)
