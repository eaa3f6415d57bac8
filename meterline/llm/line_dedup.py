"""Deduplicate runs of lines within and across documents, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.execution import with_optimizer_barrier
from meterline.llm.frames import (
    bind,
    document_identity,
    join_salted,
    packed,
    aggregate_salted,
    with_salt,
    materialize,
    unpacked,
)
from meterline.llm.suffix_array import sequence_window, find_earlier_matches

MIN_LINES = 1
MIN_CHARS = 20

# Line IDs use two 64-bit hashes, since a single hash would collide at a trillion lines.
_ID_COLUMNS = ["id_high", "id_low"]


def _find_candidate_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Return contiguous spans of lines that occur more than once, numbered in corpus order.

    A duplicate run cannot contain a unique line, so the suffix array only needs these spans.
    """
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, number: F.struct(line.alias("line"), number.alias("number")),
    )
    non_blank_lines = F.posexplode(
        F.filter(numbered_lines, lambda entry: entry["line"].rlike(r"\S"))
    )
    line = F.col("entry.line")
    lines_df = (
        docs.select(
            document_identity(key, text).alias("doc"), F.col(text).alias("text")
        )
        .select("doc", non_blank_lines.alias("place", "entry"))
        .select(
            *("doc", "place", "entry.number"),
            F.length(line).alias("chars"),
            *(F.xxhash64(F.lit(id_col), line).alias(id_col) for id_col in _ID_COLUMNS),
        )
    )
    salted_df = with_salt(materialize(lines_df, "lines"), "doc")
    duplicate_ids_df = (
        aggregate_salted(salted_df, _ID_COLUMNS, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    doc_window = Window.partitionBy("doc").orderBy("place")
    entry = F.struct("number", "chars", "through", F.struct(*_ID_COLUMNS).alias("id"))
    spans_df = (
        join_salted(salted_df, duplicate_ids_df, _ID_COLUMNS)
        .repartition("doc")
        .distinct()
        .withColumns(
            {
                "gaps": F.col("place") - F.row_number().over(doc_window),
                "through": F.sum("chars").over(doc_window),
            }
        )
        .groupBy("doc", "gaps")
        .agg(F.sort_array(F.collect_list(entry)).alias("lines"))
        .orderBy("doc", "gaps")
        .select(F.monotonically_increasing_id().alias("seq"), "doc", "lines")
    )
    return materialize(spans_df, "stretches")


def _find_duplicate_runs(
    docs: DataFrame, key: str, text: str, min_lines: int, min_chars: int
) -> DataFrame:
    spans_df = _find_candidate_spans(docs, key, text)
    matches_df = find_earlier_matches(
        spans_df.select("seq", F.col("lines.id").alias("symbols"))
    )
    # Keep only maximal matches: a match one line shorter than the previous one is just its suffix.
    prev_end = F.lag(F.col("at") + F.col("length"), default=0)
    maximal_matches_df = (
        matches_df.withColumn("reached", prev_end.over(sequence_window()))
        .filter("at + length > reached")
        .groupBy("seq")
        .agg(F.collect_list(F.struct("at", "length")).alias("matches"))
    )

    def build_run(match: Column) -> Column:
        first = F.col("lines")[match["at"]]
        last = F.col("lines")[match["at"] + match["length"] - 1]
        return F.struct(
            first["number"].alias("first_line"),
            last["number"].alias("last_line"),
            match["length"].alias("n_lines"),
            (last["through"] - first["through"] + first["chars"]).alias("n_chars"),
        )

    runs_df = spans_df.join(maximal_matches_df, "seq").select(
        "doc", F.inline(F.transform("matches", build_run))
    )
    return runs_df.filter(
        (F.col("n_lines") >= min_lines) & (F.col("n_chars") >= min_chars)
    )


def _with_deduplicated_text(
    docs: DataFrame, key: str, text: str, min_lines: int, min_chars: int
) -> DataFrame:
    """Return packed rows with any duplicate runs in ``cuts`` and deduplicated text in ``shortened``."""
    runs_df = _find_duplicate_runs(docs, key, text, min_lines, min_chars)
    sorted_runs = F.sort_array(F.collect_list(F.struct(*runs_df.columns[1:])))
    doc_runs_df = runs_df.groupBy("doc").agg(sorted_runs.alias("cuts"))
    joined_df = packed(docs, doc=document_identity(key, text)).join(
        doc_runs_df.hint("shuffle_hash"), "doc", "left"
    )

    def remove_runs(lines: Column) -> Column:
        starts = F.concat(
            F.array(F.lit(0)), F.transform("cuts.last_line", lambda last: last + 1)
        )
        ends = F.concat("cuts.first_line", F.array(F.size(lines)))
        retained_ranges = F.zip_with(
            starts, ends, lambda a, b: F.when(a < b, F.sequence(a, b - 1))
        )
        return F.array_join(
            F.transform(
                F.flatten(F.array_compact(retained_ranges)), lambda n: lines[n]
            ),
            "\n",
        )

    original_text = F.col("row").getField(text)
    deduped_text = bind(F.split(original_text, "\n"), remove_runs)
    return joined_df.withColumn(
        "shortened",
        F.when(F.col("cuts").isNull(), original_text).otherwise(deduped_text),
    )


def remove_repeated_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Remove from ``text`` each maximal run of lines that also starts earlier in the corpus.

    A run needs at least ``min_lines`` lines and ``min_chars`` characters, so a short line such as
    ``}`` is only removed as part of a longer duplicate. The new ``removed`` column lists the runs
    as (``first_line``, ``last_line``, ``n_lines``, ``n_chars``), with zero-based line numbers. Runs
    may overlap.

    Lines are split on line feeds and compared by 128-bit hash. Blank lines neither break a run nor
    count towards it, and are only removed inside one. Documents are ordered by key (nulls last),
    then by text hash. Rows with the same key and text count as one document and get the same
    result. No rows are dropped, and null text stays null. Other columns pass through, but an
    existing ``removed`` column is replaced. The texts are shuffled once, by document.
    """
    deduped_df = _with_deduplicated_text(docs, key, text, min_lines, min_chars)
    return unpacked(
        deduped_df,
        **{text: F.col("shortened"), "removed": F.coalesce("cuts", F.array())},
    )


def deduplicate_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Like ``remove_repeated_lines``, but omit ``removed`` and drop rows that become blank."""
    deduped_df = _with_deduplicated_text(docs, key, text, min_lines, min_chars)
    filtered_df = with_optimizer_barrier(deduped_df).filter(
        F.col("cuts").isNull() | F.col("shortened").rlike(r"\S")
    )
    return unpacked(filtered_df, **{text: F.col("shortened")})
