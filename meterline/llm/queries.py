"""Queries that run each text operator, with production settings, on a data directory's tables."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.batches import Kernel, apply_text_kernel
from meterline.llm.bpe import TOKEN_IDS, BytePairCodec
from meterline.llm.decontamination import with_leaks
from meterline.llm.language import fit_language_profiles
from meterline.llm.line_dedup import remove_repeated_lines
from meterline.llm.page_diff import extract_main_text
from meterline.llm.quality import QualityModel, fit_quality, join_labels
from meterline.llm.simhash import near_duplicate_groups
from meterline.llm.tables import read_corpus_table

# Below 0.5, because dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3


def _is_holdout(num_folds: int, fold: int) -> Column:
    """Return whether a row is held out, based on a hash of its id. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(True)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing each item and its edit distance."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    checked = with_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return checked.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def train_quality(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier to the labels in ``data_dir``, holding out one fold of five."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~_is_holdout(5, 0)
    )
    return fit_quality(join_labels(docs, labels, "quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and its predicted label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = train_quality(docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", _is_holdout(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's article as plain text, and the page used to detect its template."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "partner_url", "n_shared", "n_marked"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex, and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_digests(
    docs: DataFrame, codec: BytePairCodec, with_ids: bool = True
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes.

    ``token_ids`` is included if ``with_ids`` is set. Encoding and decoding run in a single UDF, so
    each task needs only one Python worker.
    """
    fields = {
        "n_tokens": pa.int64(),
        "ids_sha256": pa.string(),
        "decoded_sha256": pa.string(),
    }
    return_type = pa.struct(fields | ({"token_ids": TOKEN_IDS} if with_ids else {}))

    def create_kernel() -> Kernel:
        encode, decode = codec.encoder(), codec.decoder()

        def round_trip(texts: pa.Array) -> pa.Array:
            token_lists = encode(texts)
            ids = [row.values.to_numpy().astype("<u4") for row in token_lists]
            digests = (
                [hashlib.sha256(row).hexdigest() for row in rows]
                for rows in (ids, decode(token_lists).to_pylist())
            )
            columns = [list(map(len, ids)), *digests, token_lists]
            return pa.StructArray.from_arrays(
                columns[: return_type.num_fields], type=return_type
            )

        return round_trip

    encoded = docs.select(
        "doc_id", apply_text_kernel("text", create_kernel, return_type).alias("tokens")
    )
    return encoded.select("doc_id", "tokens.*")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, and digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return token_digests(docs, BytePairCodec.from_file(spark), with_ids=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted to three quarters of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_holdout(4, 2)
    prediction = fit_language_profiles(docs.filter(~held_out)).identify("text")
    classified = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return classified.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen runs of lines, and the removed runs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))
