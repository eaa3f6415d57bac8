"""Tests for benchmark decontamination: edit distance verification, recall, and edge cases."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.execution import create_local_df
from meterline.llm.cgk import ItemIndex, Walk
from meterline.llm.decontamination import (
    MAX_EDIT_RATIO,
    TARGET_RECALL,
    drop_contaminated,
    with_first_last_line_variants,
    with_leaks,
)
from meterline.llm.edit_distance import substring_edit_distance
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, num_edits, rng):
    edited = bytearray(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = rng.choice([b"x", b"x", b""])
    return bytes(edited)


def make_items_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


@settings(deadline=None, max_examples=500)
@given(
    st.text("abc", min_size=1, max_size=70),
    st.text("abc", max_size=90),
    st.integers(0, 20),
)
def test_substring_edit_distance_matches_reference(pattern, text, limit):
    distance = reference_edit_distance(pattern, text)
    assert substring_edit_distance(pattern.encode(), text.encode(), limit) == (
        distance if distance <= limit else None
    )


def test_edited_window_embeds_closer_than_unrelated_window():
    text = generate_text(1, 60).encode()[:100]
    data = np.frombuffer(
        text + text[:10] + text[11:] + b"x" + generate_text(2, 60).encode(), np.uint8
    )
    walks = (Walk.draw(100, np.random.default_rng(seed)) for seed in range(50))
    embeddings = np.vstack(
        [walk.embed(data, np.array([0, 100, 200])) for walk in walks]
    )
    _, edited_distance, unrelated_distance = (embeddings != embeddings[:, :1]).mean(
        axis=0
    )
    assert edited_distance < 0.25 and unrelated_distance > 0.8


@pytest.mark.parametrize(
    "lengths", [range(3, 90), [30], [700]], ids=["mixed", "single", "long"]
)
def test_search_meets_target_recall_and_finds_all_exact_matches(lengths):
    rng = random.Random(5)
    items = [
        generate_text(seed, num_words).encode()
        for seed, num_words in enumerate(lengths)
    ]
    index = ItemIndex.build(items, MAX_EDIT_RATIO, TARGET_RECALL)
    source_ids = rng.choices(range(len(items)), k=400)
    for edit_ratio, min_recall in (
        (0, 1),
        (MAX_EDIT_RATIO / 3, 0.97),
        (MAX_EDIT_RATIO, TARGET_RECALL),
    ):
        texts = [
            generate_text(1000 + n, n % 30).encode()
            + apply_random_edits(
                items[source_id], int(edit_ratio * len(items[source_id])), rng
            )
            + generate_text(2000 + n, n % 7).encode()
            for n, source_id in enumerate(source_ids)
        ]
        assert (
            np.mean(
                [
                    item_id in hits
                    for item_id, hits in zip(source_ids, index.search(texts))
                ]
            )
            >= min_recall
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_detects_and_drops_contaminated_documents_among_edge_cases(spark, block_bytes):
    first_item = generate_text(50, 30)
    second_item = generate_text(51, 20).replace("ö", "o")
    items = [
        (1, first_item),
        (1, first_item),
        (2, first_item),
        (3, second_item),
        (4, None),
        (5, " "),
        (None, "a"),
        (6, "Y"),
    ]
    cases = {
        1: (
            f"{generate_text(8, 9000)}{first_item.upper().replace(' ', '  \n')}",
            [(1, 0), (2, 0)],
        ),
        2: (f"{second_item[:-9]}XX{second_item[-7:]} y", [(3, 2), (6, 0)]),
        3: (first_item[: len(first_item) // 2], []),
    }
    rows = make_edge_case_rows() + [
        (doc_id, text) for doc_id, (text, _) in cases.items()
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "leaks")
    result_df = with_leaks(
        docs_df, make_items_df(spark, items), block_bytes=block_bytes
    )
    assert result_df.columns == docs_df.columns and result_df.count() == len(rows)
    for row in result_df.collect():
        assert row.leaks == cases.get(row.doc_id, (None, []))[1]
    clean_rows = drop_contaminated(docs_df, make_items_df(spark, items)).collect()
    assert [row[:2] for row in clean_rows] == [
        row for row in rows if row[0] not in (1, 2)
    ]
    assert {row.leaks for row in clean_rows} == {"theirs"}


def test_empty_tables(spark):
    assert (
        with_leaks(
            make_documents_df(spark, []), make_items_df(spark, [(1, "some item")])
        ).collect()
        == []
    )
    assert (
        with_leaks(make_documents_df(spark, [(1, "text")]), make_items_df(spark, []))
        .first()
        .leaks
        == []
    )


def test_finds_short_repetitive_and_templated_items_regardless_of_batching():
    template = generate_text(1, 20).encode()
    items = [template[:size] for size in range(1, 40, 4)] + [b"ab" * 150]
    items += [template + generate_text(seed, 12).encode() for seed in range(100)]
    index = ItemIndex.build(items, MAX_EDIT_RATIO, TARGET_RECALL)
    assert all(
        hits[item_id] == 0 for item_id, hits in enumerate(index.search(items[:20]))
    )
    texts = [
        apply_random_edits(item, len(item) // 10, random.Random(1))
        for item in items[:20]
    ]
    assert index.search(texts) == [index.search([text])[0] for text in texts]


def test_adds_first_last_line_variants_that_meet_min_chars(spark):
    items = [
        (1, "first\na\nb\nlast"),
        (2, "x\nmiddle\ny"),
        (3, "only two\nlines"),
        (4, None),
    ]
    variants_df = with_first_last_line_variants(
        make_items_df(spark, items), min_chars=10
    )
    assert variants_df.collect() == [*items, (1, "first\nlast")]
