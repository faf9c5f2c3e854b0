import hashlib
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bpe import (
    Decoder,
    Encoder,
    Tokenizer,
    decode_ids,
    encode_texts,
    compute_lookahead_bytes,
)
from tallyhouse.llm.queries import bpe_round_trip
from tests.support import assert_same_rows, create_df, read_table_rows, collect_tuples

TEXT_FRAGMENTS = [
    "a",
    "the",
    "s",
    "re",
    "l",
    "'",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "7",
    "!",
    "é",
    "語",
    "🙂",
]
TEXT_FRAGMENTS += ["<|", "<|endoftext|>"]
LONG_RUNS = [
    "a" * 5001,
    "ab" * 4000 + "'s",
    " " * 3000 + "x",
    "\n" * 2000,
    "9" * 3000,
    "!'" * 1500 + "s",
    "語é" * 900,
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer)


@pytest.fixture(scope="module")
def decoder(tokenizer):
    return Decoder(tokenizer)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return tokenizers.Tokenizer.from_file(tokenizer_file)


def unpack_token_ids(packed):
    return np.frombuffer(packed, np.int32).tolist()


def encode_in_chunks(encoder, text, chunk_size):
    chunks = [
        encoder.feed(text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    ]
    return unpack_token_ids(b"".join(chunks) + encoder.feed("", is_last=True))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    st.integers(1, 20),
)
def test_chunked_encoding_matches_reference(encoder, library, text, size):
    assert (
        encode_in_chunks(encoder, text, size)
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("text", LONG_RUNS, ids=range(len(LONG_RUNS)))
@pytest.mark.parametrize("size", [1, 97, 100_000])
def test_encodes_words_longer_than_lookahead(encoder, library, text, size):
    assert (
        encode_in_chunks(encoder, text, size)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_encoding_matches_reference_across_unicode_planes(encoder, library):
    text = "".join(
        f"{chr(code_point)}'s "
        for code_point in [*range(0xD800), *range(0xE000, 0x110000, 37)]
    )
    assert (
        unpack_token_ids(encoder.encode(text))
        == library.encode(text, add_special_tokens=False).ids
    )


def test_encoder_buffer_stays_bounded_for_unterminated_word(tokenizer):
    encoder = Encoder(tokenizer)
    rng = random.Random(1)
    buffered_bytes = 0
    for _ in range(300):
        emitted = unpack_token_ids(
            encoder.feed("".join(rng.choices("etaoinshr", k=100)))
        )
        buffered_bytes += 100 - sum(len(tokenizer.tokens[token]) for token in emitted)
        assert buffered_bytes <= 3 * tokenizer.lookahead


def test_lookahead_covers_chain_of_overlapping_merges():
    letters = [bytes([letter]) for letter in b"abcdefgh"]
    merges = list(pairwise(letters))[::-1]
    vocab = {
        token: token_id
        for token_id, token in enumerate(
            [*(bytes([b]) for b in range(256)), *map(b"".join, merges)]
        )
    }
    tokenizer = Tokenizer(vocab, merges, {})
    assert tokenizer.merge(b"abcdefg")[0] != tokenizer.merge(b"abcdefgh")[0]
    assert tokenizer.lookahead == 7


def test_rejects_unsupported_tokenizers(tokenizer_file):
    with pytest.raises(ValueError, match="later merge"):
        compute_lookahead_bytes([(b"ab", b"c"), (b"a", b"b")])
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.from_file(Path(tokenizer_file).with_name("word_bpe_49k.json"))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50300), max_size=20))
def test_incremental_decoding_matches_reference(decoder, library, ids):
    text = "".join(decoder.feed(np.array([token])) for token in ids) + decoder.feed(
        np.array([], int), is_last=True
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_edge_case_texts_round_trip(spark, tokenizer):
    texts = [None, "", " ", "same", "same", "a<|endoftext|> b\x00", "né 語 " * 20_000]
    encoded_df = encode_texts(
        create_df(
            spark, "text string, ids string", [(text, "clash") for text in texts]
        ),
        tokenizer,
    )
    assert_same_rows(
        decode_ids(encoded_df, tokenizer).select("text"),
        [(text or "",) for text in texts],
    )
    ids_df = create_df(spark, "ids array<int>", [(None,), ([None, -1, 64, 99_999],)])
    assert collect_tuples(decode_ids(ids_df, tokenizer).select("text")) == [
        ("",),
        ("a",),
    ]


def test_bpe_round_trip_digests_match_reference(spark, small_dir, library):
    def build_expected_row(row):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    result = bpe_round_trip(spark, small_dir)
    assert_same_rows(
        result, list(map(build_expected_row, read_table_rows(small_dir, "documents")))
    )
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("bpe_encode(")
        == 1
    )
