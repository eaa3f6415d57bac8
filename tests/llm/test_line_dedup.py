"""Tests for the suffix array and line deduplication against brute-force references."""

import random
from os.path import commonprefix

from meterline.execution import create_local_df
from meterline.llm.line_dedup import remove_repeated_lines
from meterline.llm.suffix_array import find_earlier_matches, build_suffix_array
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_sequences():
    rng = random.Random(3)
    sequences = [
        rng.choices([1, 2, 3], [6, 3, 1], k=rng.randint(1, 16)) for _ in range(70)
    ]
    return dict(enumerate([*sequences, [1] * 16, sequences[4], sequences[4], [9]]))


def test_suffix_array_is_sorted_with_correct_lcp_values(spark):
    sequences = make_sequences()
    suffix_array = build_suffix_array(
        create_local_df(spark, sequences.items(), "seq long, symbols array<int>")
    )
    suffix_array = suffix_array.orderBy("slot").collect()
    suffixes = [sequences[entry.seq][entry.at :] for entry in suffix_array]
    assert suffixes == sorted(
        symbols[i:] for symbols in sequences.values() for i in range(len(symbols))
    )
    expected_lcp = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert [entry.lcp for entry in suffix_array] == expected_lcp


def test_finds_longest_earlier_matches_across_blocks(spark):
    sequences = make_sequences()
    sequences_df = create_local_df(
        spark, sequences.items(), "seq long, symbols array<int>"
    )
    seen, expected = [[]], []
    for seq_id, symbols in sequences.items():
        for offset in range(len(symbols)):
            expected.append(
                (
                    seq_id,
                    offset,
                    max(len(commonprefix([symbols[offset:], other])) for other in seen),
                )
            )
            seen.append(symbols[offset:])
    assert sorted(find_earlier_matches(sequences_df, fan_in=4).collect()) == [
        match for match in expected if match[2]
    ]


def reference_dedup(texts, min_lines=1, min_chars=20):
    suffixes_by_first_line, results = {}, []
    for text in texts:
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\r\x0b\x0c")
        ]
        for start in range(len(nonblank_indices)):
            suffix = [lines[i] for i in nonblank_indices[start:]]
            earlier_suffixes = suffixes_by_first_line.setdefault(suffix[0], [])
            match = max(
                (commonprefix([suffix, other]) for other in earlier_suffixes),
                key=len,
                default=[],
            )
            if len(match) >= min_lines and sum(map(len, match)) >= min_chars:
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + len(match) - 1] + 1,
                    )
                )
            earlier_suffixes.append(suffix)
        results.append(
            text
            and "\n".join(x for n, x in enumerate(lines) if n not in removed_indices)
        )
    return results


def test_removes_duplicate_lines_and_keeps_first_occurrence(spark):
    rng = random.Random(4)
    line_pool = [
        "}",
        "end",
        "",
        "  ",
        "a short line",
        *(generate_text(seed, 5) for seed in range(6)),
    ]
    texts = [
        "\n".join(
            rng.choice([*line_pool, generate_text(100 * n + i, 6)])
            for i in range(rng.randint(1, 8))
        )
        for n in range(1, 150)
    ]
    docs_df = make_documents_df(spark, enumerate(texts)).repartition(3)
    for thresholds in ({}, {"min_lines": 3, "min_chars": 0}):
        actual = (
            remove_repeated_lines(docs_df, **thresholds).orderBy("doc_id").collect()
        )
        assert (
            [row.text for row in actual]
            == reference_dedup(texts, **thresholds)
            != texts
        )


def test_handles_edge_cases_and_reports_removed_spans(spark):
    first_line = generate_text(20, 9)
    second_line = generate_text(21, 9)
    overlapping_rows = [
        (None, f"{second_line}\nunnamed"),
        (2, f"own\n{first_line}\n\n}}\n{second_line}\nmore\n}}"),
        (1, f"{first_line}\n}}\n{second_line}"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows() + overlapping_rows),
        "removed",
        "cuts",
    )
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == docs_df.columns
    rows = result_df.collect()
    expected = [
        *make_edge_case_rows(),
        (None, "unnamed"),
        (2, "own\nmore\n}"),
        overlapping_rows[2],
    ]
    assert sorted((row[:2] for row in rows), key=repr) == sorted(expected, key=repr)
    assert [row.removed for row in rows if row.doc_id == 2] == [
        [(1, 4, 3, len(first_line + second_line) + 1)]
    ]
    assert {row["doc"] for row in rows} == {"theirs"}


def test_empty_table(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
