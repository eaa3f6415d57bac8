"""Tests for the named queries and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import html
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from meterline.execution import create_local_df
from meterline.llm import queries
from meterline.llm.frames import materialize
from meterline.llm.tables import read_corpus_table
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.test_line_dedup import reference_dedup
from tests.llm.test_simhash import reference_duplicate_groups


@pytest.fixture(scope="module")
def sample_tables() -> str:
    """Return the medium dataset's path. The smallest has only eight low-quality docs to train on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def table(sample_tables):
    return lambda name: pd.read_parquet(f"{sample_tables}/{name}.parquet")


@pytest.fixture
def with_documents(spark, sample_tables, table):
    def run_query(query):
        result = query(spark, sample_tables).toPandas()
        docs = table("documents")
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return result.merge(docs, on="doc_id")

    return run_query


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def hash_buckets(docs, num_buckets):
    return docs.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_buckets
    )


def test_quality_accuracy_on_held_out_documents(with_documents, table):
    docs = with_documents(queries.quality_scores)
    assert (docs.held_out == (hash_buckets(docs, 5) == 0)).all()
    held_out_docs = docs[docs.held_out].merge(table("labels"))
    assert (held_out_docs.predicted == held_out_docs.quality).mean() >= 0.95


def test_language_accuracy_on_held_out_documents(with_documents):
    docs = with_documents(queries.document_languages)
    assert (docs.held_out == (hash_buckets(docs, 4) == 2)).all()
    assert (docs.lang_pred == docs.lang)[docs.held_out].mean() >= 0.95


def test_page_main_text_matches_article_content(spark, sample_tables, table):
    def extract_article(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            " ".join(html.unescape(x).split()) for x in blocks if x.strip()
        )

    pages = (
        queries.page_main_text(spark, sample_tables).toPandas().merge(table("pages"))
    )
    assert list(pages.text) == list(map(extract_article, pages.html)) and len(
        pages
    ) == len(table("pages"))
    assert (pages.n_chars == pages.text.str.len()).all()


def test_each_pipeline_stage_produces_expected_output(spark, sample_tables, table):
    stage_dfs = [read_corpus_table(spark, sample_tables, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_tables), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, line_deduped, doc_deduped, decontaminated, tokenized = (
        df.orderBy("doc_id").toPandas() for df in stage_dfs
    )

    labels = table("labels")
    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() >= 0.95
    assert list(line_deduped.text) == [
        text for text in reference_dedup(filtered.text) if text.strip()
    ]
    assert (line_deduped.n_chars == line_deduped.text.str.len()).all()
    groups = reference_duplicate_groups(
        list(zip(line_deduped.doc_id, line_deduped.text))
    )
    assert set(doc_deduped.doc_id) == {group_id for _, _, group_id in groups}
    benchmark_texts = table("benchmark").text
    first_last_lines = benchmark_texts.str.replace("(?s)\n.*\n", "\n", regex=True)
    items = [*benchmark_texts, *first_last_lines[first_last_lines.str.len() >= 50]]
    assert list(decontaminated.text) == [
        x for x in doc_deduped.text if not any(item in x for item in items)
    ]
    assert (
        len(raw)
        > len(filtered)
        > len(line_deduped)
        >= len(doc_deduped)
        > len(decontaminated)
    )

    expected_ids = make_tiktoken_encoding().encode_ordinary_batch(
        list(decontaminated.text)
    )
    assert list(map(list, tokenized.token_ids)) == expected_ids
    assert list(tokenized.ids_sha256) == [
        sha256(np.array(row, "<u4").tobytes()) for row in expected_ids
    ]
    assert list(tokenized.decoded_sha256) == [
        sha256(text.encode()) for text in decontaminated.text
    ]


@pytest.mark.parametrize(
    ("rows", "kept"),
    [([], []), (make_edge_case_rows(), [800, 803, 804, 805, 806, 900, 900, None])],
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, kept):
    tables = {
        "documents": with_conflicting_columns(
            make_documents_df(spark, rows), "leaks", "cuts", "token_ids"
        ),
        "labels": create_local_df(spark, [(803, None)], "doc_id long, quality int"),
        "benchmark": create_local_df(
            spark, [(None, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id for row in result), key=repr) == kept
