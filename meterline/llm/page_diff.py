"""Extract the main text of web pages by diffing each page against a neighbouring page.

Pages on the same host with similar paths share a template. Each page is paired with a neighbour in
URL order (its partner), their lines are aligned by longest common subsequence, and matching lines
are removed. Markup resolves the two cases the diff cannot: page-specific boilerplate, such as
reader comments, and article text that also appears in the partner.
"""

from os.path import commonprefix

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from meterline.llm.batches import apply_text_kernel
from meterline.llm.html_lines import FURNITURE, PROSE, page_lines
from meterline.llm.neighbours import partition_into_ranges
from meterline.llm.subsequence import lcs_positions

# A partner with at least this fraction of a page's text is a duplicate, not just the same template.
DUPLICATE_THRESHOLD = 0.8

_LINES_TYPE = pa.struct(
    {"packed": pa.binary(), "marks": pa.binary(), "ids": pa.binary()}
)
_MAIN_TEXT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "partner_url": pa.string(),
        "n_shared": pa.int32(),
        "n_marked": pa.int32(),
    }
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Split a URL into its lowercased host (null if missing) and its path and query string."""
    url_pattern = (
        r"(?s)^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
    )
    host, path = (F.regexp_extract(url, url_pattern, group) for group in (1, 2))
    return F.nullif(F.lower(host), F.lit("")), path


def extract_main_text(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract the main text of each page, with one line per text block.

    Returns one row per page with ``key``, ``url``, ``text``, ``partner_url``, ``n_shared`` (lines
    removed as shared with the partner) and ``n_marked`` (further lines removed based on markup).

    The partner is the neighbour with the longer common path prefix, or the earlier one on a tie,
    unless it is a duplicate of the page and the other is not. A page has no partner if it has no
    host, is the only page on its host or has only exact duplicates as neighbours. Null HTML yields
    empty text. Duplicate rows are preserved, and other columns are ignored.

    Pages are parsed once and shuffled once, by URL range, so a large host spans many tasks.
    """
    host, path = host_and_path(F.col(url))
    parsed_df = pages.select(
        F.struct(host.alias("host"), path.alias("path"), F.col(key).alias("key")).alias(
            "place"
        ),
        F.col(url).alias("url"),
        F.col(html).alias("html"),
    ).withColumn("html", apply_text_kernel("html", lambda: _parse_pages, _LINES_TYPE))
    partitioned_df, window, is_original = partition_into_ranges(
        parsed_df, F.col("place"), F.col("url"), F.col("html.ids")
    )
    summary = F.struct("place.host", "place.path", "url", "html.ids")
    neighbours = F.array(F.lag(summary).over(window), F.lead(summary).over(window))
    partners = F.filter("beside", lambda other: other["host"] == F.col("place.host"))
    page = F.struct("place.path", "html.*", partners.alias("partners"))
    main_text = F.arrow_udf(_extract_batch_text, from_arrow_type(_MAIN_TEXT_TYPE))(page)
    return (
        partitioned_df.withColumn("beside", neighbours)
        .where(is_original)
        .select("place", "url", main_text.alias("main"))
        .select(F.col("place.key").alias(key), F.col("url").alias(url), "main.*")
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    """Parse pages into compressed text, line labels and line IDs.

    Alignment only needs the IDs, so the text stays compressed through the shuffle.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    rows = []
    for lines, marks in map(page_lines, pages.to_pylist()):
        ids = b"".join(xxhash.xxh64_digest(line.encode()) for line in lines)
        rows.append((compress("\n".join(lines).encode()), bytes(marks), ids))
    return pa.array(rows, _LINES_TYPE)


def _extract_batch_text(pages: pa.Array) -> pa.Array:
    return pa.array(
        (_extract_page_text(**page.as_py()) for page in pages), _MAIN_TEXT_TYPE
    )


def _extract_page_text(
    path: str, packed: bytes, marks: bytes, ids: bytes, partners: list[dict]
) -> tuple:
    text = zstandard.decompress(packed).decode()
    lines = text.split("\n") if text else []
    weights = [
        len(line) * (mark != FURNITURE) for line, mark in zip(lines, marks, strict=True)
    ]
    partner_url, shared_positions, min_overlap = None, [], 1.0
    for partner in sorted(
        partners, key=lambda other: -len(commonprefix([path, other["path"]]))
    ):
        positions = lcs_positions(
            *(memoryview(x).cast("q").tolist() for x in (ids, partner["ids"]))
        )
        overlap = sum(weights[pos] for pos in positions) / max(sum(weights), 1)
        if overlap < min_overlap:
            partner_url, shared_positions, min_overlap = (
                partner["url"],
                positions,
                overlap,
            )
        if min_overlap < DUPLICATE_THRESHOLD:
            break
    template_positions = {pos for pos in shared_positions if marks[pos] != PROSE}
    remaining_positions = [
        pos for pos in range(len(lines)) if pos not in template_positions
    ]
    content_lines = [
        lines[pos] for pos in remaining_positions if marks[pos] != FURNITURE
    ]
    return (
        "\n".join(content_lines),
        partner_url,
        len(template_positions),
        len(remaining_positions) - len(content_lines),
    )
