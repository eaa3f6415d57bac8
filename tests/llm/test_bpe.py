"""Tests for BPE tree encoder parity with tiktoken and encode/decode round trips."""

import base64
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.execution import create_local_df
from meterline.llm.bpe import RANK_FILE, SPLIT_PATTERN, BytePairCodec, TreeEncoder
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_tiktoken_encoding() -> tiktoken.Encoding:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark):
    unicode_text = "".join(
        f"{chr(codepoint)}a {chr(codepoint)}1 {chr(codepoint)}\n"
        for codepoint in range(1, 0x3100)
    )
    texts = [
        "it's  we'LL\n\n x <|endoftext|>",
        generate_text(5, 900).replace(" ", ""),
        " " * 999,
        unicode_text,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows() + list(enumerate(texts)))
    )
    codec = BytePairCodec.from_file(spark)
    reference = make_tiktoken_encoding()
    encoded = docs.select("text", codec.encode("text").alias("ids"))
    for text, ids, decoded in encoded.withColumn(
        "decoded", codec.decode("ids")
    ).collect():
        assert ids == reference.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


WORDS = st.text("ab", max_size=60).map(str.encode)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True), WORDS, WORDS, WORDS
)
def test_join_is_associative_and_matches_merge_for_any_ranks(tokens, x, y, z):
    encoder = TreeEncoder({token.encode(): rank for rank, token in enumerate(tokens)})
    a, b, c = map(encoder.reduce, (x, y, z))
    expected = encoder.merge(x + y + z)
    assert (
        encoder.join(encoder.join(a, b), c)
        == encoder.join(a, encoder.join(b, c))
        == expected
    )


def test_boundary_merge_can_retokenize_entire_segment():
    encoder = TreeEncoder({b"aa": 0})
    assert encoder.join((b"a",), (b"aa",) * 500) == (b"aa",) * 500 + (b"a",)


def test_handles_invalid_ids_empty_input_and_incomplete_vocabulary(spark):
    codec = BytePairCodec.from_file(spark)
    id_lists = [None, [], [64, None], [-1], [10**7], [64]]
    df = create_local_df(spark, [(ids,) for ids in id_lists], "ids array<int>")
    assert [row[0] for row in df.select(codec.decode("ids")).collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b"a",
    ]
    assert make_documents_df(spark, []).select(codec.encode("text")).collect() == []
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec(spark, {b"a": 0})
