"""Tests for closed syncmers against a reference implementation."""

import re
import zlib

import pytest
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.llm.syncmers import (
    CHAR_PATTERN,
    WORD_PATTERN,
    extract_anchors,
    fingerprint,
    jaccard_similarity,
    matched_positions,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)


def reference_anchors(text, k=5, s=1, token_pattern=WORD_PATTERN):
    tokens = re.findall(token_pattern, text or "", re.ASCII)

    def hash_ngram(start, length):
        return zlib.crc32(" ".join(tokens[start : start + length]).encode())

    smer_hashes = [hash_ngram(start, s) for start in range(len(tokens))]
    anchors = []
    for start in range(len(tokens) - k + 1):
        window = smer_hashes[start : start + k - s + 1]
        if window.index(min(window)) in (0, k - s):
            anchors.append((hash_ngram(start, k), start + 1))
    return anchors or [(hash_ngram(0, len(tokens)), 1)]


@pytest.mark.parametrize("settings", [(), (3, 2, WORD_PATTERN), (16, 5, CHAR_PATTERN)])
def test_anchors_match_reference_closed_syncmers(spark, settings):
    rows = make_edge_case_rows() + [
        (size, generate_text(size, 40)[:size]) for size in range(130)
    ]
    anchors_df = with_conflicting_columns(make_documents_df(spark, rows)).select(
        "text", extract_anchors("text", *settings)
    )
    for text, packed_anchors in anchors_df.collect():
        assert [
            divmod(anchor % 2**64, 2**32) for anchor in packed_anchors
        ] == reference_anchors(text, *settings)


def test_shared_passage_matches_at_expected_offset_regardless_of_context(spark):
    passages = [generate_text(seed, 2 * 5 - 1 - 1) for seed in range(30)] + [
        "春眠不覺曉處處聞"
    ]
    rows = [
        (n, f"x {text} #", "y " * (1 + n) + text + " %" * 9)
        for n, text in enumerate(passages)
    ]
    pairs_df = create_local_df(spark, rows, "shift int, a string, b string")
    matches_df = pairs_df.select(
        "shift", matched_positions(extract_anchors("a"), extract_anchors("b"))
    )
    for shift, matches in matches_df.collect():
        assert {right - left for left, right in matches} == {shift}


def test_jaccard_similarity_and_positions_match_reference_anchor_sets(spark):
    text = generate_text(1, 200)
    rows = [
        (text, text),
        (text * 2, generate_text(2, 9) + text * 3),
        (text, generate_text(3, 200)),
        (None, ""),
        ("a", "b"),
    ]
    pairs_df = create_local_df(spark, rows, "a string, b string").repartition(2)
    a, b = extract_anchors("a"), extract_anchors("b")
    result_df = pairs_df.select(
        "a",
        "b",
        jaccard_similarity(a, b),
        matched_positions(a, b),
        fingerprint(a) == fingerprint(b),
    )
    assert not uses_python_udf(result_df)
    for left, right, similarity, matches, same_fingerprint in result_df.collect():
        left_anchors, right_anchors = (
            dict(reversed(reference_anchors(side))) for side in (left, right)
        )
        shared = left_anchors.keys() & right_anchors.keys()
        assert similarity == len(shared) / len(left_anchors | right_anchors)
        assert matches == sorted(
            (left_anchors[anchor], right_anchors[anchor]) for anchor in shared
        )
        assert same_fingerprint == ((left or "") == right)


def test_empty_table_and_invalid_lengths(spark):
    assert make_documents_df(spark, []).select(extract_anchors("text")).collect() == []
    with pytest.raises(ValueError, match="inner length"):
        extract_anchors(F.lit("text"), 4, 4)
