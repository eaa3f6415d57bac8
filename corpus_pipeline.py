"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the previous stage's output. All but the last preserve the input columns. See
each operator for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.bpe import BytePairCodec
from meterline.llm.decontamination import (
    drop_contaminated,
    with_first_last_line_variants,
)
from meterline.llm.frames import materialize
from meterline.llm.line_dedup import deduplicate_lines
from meterline.llm.queries import QUALITY_THRESHOLD, token_digests, train_quality
from meterline.llm.simhash import drop_near_duplicates
from meterline.llm.tables import read_corpus_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return docs.filter(train_quality(docs, sf_dir).score("text") >= QUALITY_THRESHOLD)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, drop documents left empty, and recompute ``n_chars``."""
    return deduplicate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, even one truncated by line deduplication."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, with_first_last_line_variants(benchmark_df))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests to verify the encode/decode round trip."""
    return token_digests(docs, BytePairCodec.from_file(spark))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeats),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each stage on the documents in ``sf_dir``, materializing it in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
