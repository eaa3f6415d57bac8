"""Distributed suffix array construction and repeat detection over many sequences.

Sequences are rows of (``seq``, ``symbols``), where ``seq`` is a long that identifies and orders
them. A suffix is identified by (``seq``, ``at``). Windows are partitioned by sequence or by suffix
array range, and joins on a symbol or rank are salted, so a common prefix does not cause data skew.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterline.llm.frames import join_salted, aggregate_salted, with_salt, materialize
from meterline.llm.neighbours import partition_into_ranges

# Number of adjacent blocks whose unresolved suffixes are merged for the next scan.
FAN_IN = 256

_SCAN_SCHEMA = (
    "block int, slot long, seq long, at int, lcp int, length int, open boolean"
)


def sequence_window() -> WindowSpec:
    """Return a window over the suffixes of one sequence, ordered by start position."""
    return Window.partitionBy("seq").orderBy("at")


def compute_prefix_ranks(sequences: DataFrame) -> DataFrame:
    """Return each suffix with its length (``left``) and its ``ranks``, using prefix doubling.

    ``ranks[k]`` orders the suffixes by their first 2**k symbols, and is derived from the ranks of
    the two halves. A sequence is finished once the prefix length covers it, so its number of
    iterations is logarithmic in its own length. Sorting by ``ranks`` gives the suffix array.
    """
    max_length = sequences.agg(F.max(F.size("symbols"))).first()[0] or 1
    suffixes = sequences.select(
        "seq",
        F.size("symbols").alias("size"),
        F.posexplode("symbols").alias("at", "key"),
    )
    current = _append_rank(
        suffixes.withColumn("ranks", F.array().cast("array<long>")), ["key"]
    )
    finished = []
    for prefix_length in (1 << power for power in range((max_length - 1).bit_length())):
        finished.append(current.filter(F.col("size") <= prefix_length))
        rank_pairs = (
            current.filter(F.col("size") > prefix_length)
            .withColumn("front", F.element_at("ranks", -1))
            .withColumn(
                "back", F.lead("front", prefix_length, -1).over(sequence_window())
            )
        )
        current = _append_rank(rank_pairs, ["front", "back"])
    all_suffixes = reduce(DataFrame.unionByName, finished, current)
    return all_suffixes.select(
        "seq", "at", (F.col("size") - F.col("at")).alias("left"), "ranks"
    )


def _append_rank(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Append a rank ordered by ``keys``. Equal keys share a rank, and ranks may have gaps."""
    salted = with_salt(suffixes, "seq")
    ranks = (
        aggregate_salted(salted, keys)
        .orderBy(*keys)
        .withColumn("rank", F.monotonically_increasing_id())
    )
    extended_ranks = F.concat("ranks", F.array("rank")).alias("ranks")
    return materialize(
        join_salted(salted, ranks, keys).select("seq", "size", "at", extended_ranks),
        "ranks",
    )


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Build the suffix array, with ``slot`` as its sort key, and its LCP array.

    ``lcp`` is the length of the longest common prefix with the previous suffix. Each ``block`` is a
    contiguous range of slots. Ties between equal suffixes are broken by a hash.
    """
    ranked = compute_prefix_ranks(sequences)
    sort_key = F.struct("ranks", F.xxhash64("seq").alias("draw"), "seq")
    rows, window, in_own_range = partition_into_ranges(ranked, sort_key)
    previous = F.col("before")
    rank_matches = F.zip_with(
        "ranks", F.coalesce(previous["ranks"], F.array()), lambda a, b: a == b
    )
    # Suffixes with k matching ranks have 2**k / 2 <= LCP < 2**k.
    lcp_bound = F.pow(
        2, F.size(F.filter(rank_matches, lambda is_match: is_match))
    ).cast("long")
    min_length = F.least("left", previous["left"])
    slot = F.shiftleft(F.col("range").cast("long"), 32) + F.row_number().over(window)
    neighbours = (
        rows.withColumn(
            "before", F.lag(F.struct("seq", "at", "left", "ranks")).over(window)
        )
        .withColumn("slot", slot)
        .filter(in_own_range)
        .select(
            F.col("range").alias("block"),
            "slot",
            "seq",
            "at",
            F.col("ranks")[0].alias("symbol"),
            previous["seq"].alias("other"),
            (previous["at"] - F.col("at")).alias("shift"),
            F.least(F.shiftright(lcp_bound, 1), min_length)
            .cast("int")
            .alias("at_least"),
            F.least(lcp_bound - 1, min_length).cast("int").alias("at_most"),
        )
    )
    return _with_exact_lcp(neighbours)


def _with_exact_lcp(neighbours: DataFrame) -> DataFrame:
    """Compute each exact LCP within the bounds derived from the ranks.

    If the next suffix of a sequence matches the same other sequence at the same shift, both matches
    end at the same position. Symbols are compared only for the last suffix of such a chain, which
    avoids quadratic cost on long repeats.
    """
    diagonal = F.struct("other", "shift")
    is_chained = (F.col("at_least") > 0) & diagonal.eqNullSafe(
        F.lead(diagonal).over(sequence_window())
    )
    neighbours = materialize(neighbours.withColumn("chained", is_chained), "suffixes")

    unresolved = neighbours.filter("NOT chained AND at_least < at_most")
    probe_positions = F.sequence(
        F.col("at") + F.col("at_least"), F.col("at") + F.col("at_most") - 1
    )
    symbols = neighbours.select("seq", "at", "symbol")
    mismatches = (
        unresolved.select(
            "seq", "at", "other", "shift", F.explode(probe_positions).alias("here")
        )
        .withColumn("there", F.col("here") + F.col("shift"))
        .join(symbols.toDF("other", "there", "theirs"), ["other", "there"])
        .join(symbols.toDF("seq", "here", "ours"), ["seq", "here"])
        .filter("ours <> theirs")
        .groupBy("seq", "at")
        .agg(F.min("here").alias("mismatch"))
    )
    match_end = F.when(
        ~F.col("chained"), F.coalesce("mismatch", F.col("at") + F.col("at_most"))
    )
    reverse_window = Window.partitionBy("seq").orderBy(F.desc("at"))
    lcp = F.last(match_end, ignorenulls=True).over(reverse_window) - F.col("at")
    joined = neighbours.join(mismatches, ["seq", "at"], "left")
    return joined.select("block", "slot", "seq", "at", lcp.alias("lcp"))


def find_earlier_matches(sequences: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return (``seq``, ``at``, ``length``) of the longest previous factor at each position.

    This is the longest run starting there that also starts earlier. Its length is the depth of the
    deepest LCP interval containing both the suffix and an earlier one. Positions without a match
    are omitted. Each block is scanned independently; the few suffixes whose interval may cross a
    block boundary are rescanned together with those of adjacent blocks.
    """
    pending = build_suffix_array(sequences).withColumn("length", F.lit(0))
    resolved = []
    while True:
        scanned = materialize(
            pending.groupBy("block").applyInArrow(_scan_block, _SCAN_SCHEMA),
            "intervals",
        )
        if not scanned.agg(F.max("block")).first()[0]:
            matches = reduce(DataFrame.union, resolved, scanned)
            return matches.filter("length > 0").select("seq", "at", "length")
        resolved.append(scanned.filter("NOT open"))
        pending = scanned.filter("open").withColumn(
            "block", (F.col("block") / fan_in).cast("int")
        )


def _scan_block(block: pa.Table) -> pa.Table:
    """Match each suffix with the nearest earlier-starting suffix on either side in the block.

    A suffix with no such neighbour on one side remains ``open`` (unresolved). Other blocks can only
    need open suffixes, so ``lcp`` is recomputed between consecutive open suffixes.
    """
    block = block.sort_by("slot")
    position_ranks = np.argsort(
        np.lexsort([block["at"].to_numpy(), block["seq"].to_numpy()])
    )
    lcp = block["lcp"].to_numpy()
    prev_lcp = _lcp_with_earlier(position_ranks, lcp)
    next_lcp = _lcp_with_earlier(position_ranks[::-1], np.append(0, lcp[:0:-1]))[::-1]
    is_open = (prev_lcp < 0) | (next_lcp < 0)
    open_indices = np.flatnonzero(is_open)
    updated_lcp = lcp.copy()
    updated_lcp[open_indices] = np.minimum.reduceat(
        lcp, np.append(0, open_indices[:-1] + 1)
    )
    columns = {name: block[name] for name in ("block", "slot", "seq", "at")}
    length = np.max([block["length"].to_numpy(), prev_lcp, next_lcp], axis=0)
    return pa.table(columns | {"lcp": updated_lcp, "length": length, "open": is_open})


def _lcp_with_earlier(position_ranks: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix of lower position rank, or -1."""
    depths, stack = [], []
    for rank, depth in zip(position_ranks.tolist(), lcps.tolist(), strict=True):
        while stack and stack[-1][0] > rank:
            depth = min(depth, stack.pop()[1])
        depths.append(depth if stack else -1)
        stack.append((rank, depth))
    return np.array(depths, np.int32)
