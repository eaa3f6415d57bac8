"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent 1- to 3-character n-grams of lowercased, space-padded words.
Ties are broken by code point. The distance from a document to a language is the out-of-place
measure: the sum of each document n-gram's rank difference between the two profiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.execution import collect_bounded
from meterline.llm.batches import count_keys, apply_text_kernel, slice_texts
from meterline.llm.frames import text_or_empty

UNDETERMINED = "und"
PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 500

_CODE_POINT_BITS = 21
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


def count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (group ID, n-gram, count) arrays for a batch of texts, sorted by group and n-gram.

    ``group_ids`` assigns each text to a group. An n-gram's code points are packed into one long.
    """
    lowercased = pc.utf8_lower(texts)
    joined = " ".join(["", *lowercased.to_pylist(), " "])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    # Symbol 0 pads short n-grams, and symbol 1 is the space that replaces every non-letter.
    alphabet = np.array(
        [0, ord(" "), *(cp for cp in unique_code_points if chr(cp).isalpha())]
    )
    base = len(alphabet)
    dtype = np.uint32 if (int(group_ids.max()) + 1) * base**3 < 2**32 else np.int64
    symbol_lookup = np.ones(unique_code_points[-1] + 1, dtype)
    symbol_lookup[alphabet[2:]] = np.arange(2, base)
    symbols = symbol_lookup.take(code_points)

    first = symbols[:-2]
    second = symbols[1:-1]
    third = symbols[2:]
    char_group_ids = np.repeat(
        group_ids.astype(dtype), pc.utf8_length(lowercased).to_numpy() + 1
    )
    unigrams = (char_group_ids * base + first) * base**2
    bigrams = unigrams + second * base
    first_is_letter = first > 1
    second_is_letter = second > 1
    # N-grams that cross word boundaries map to sentinel key 0, which is dropped below.
    keys = [
        unigrams * first_is_letter,
        bigrams * (first_is_letter | second_is_letter),
        (bigrams + third) * second_is_letter,
    ]
    keys, counts = count_keys(np.concatenate([np.zeros(1, dtype), *keys]))

    quotient, ngrams = keys[1:].astype(np.int64), 0
    for pos in range(3):
        quotient, symbol = np.divmod(quotient, base)
        ngrams = ngrams | alphabet[symbol] << (_CODE_POINT_BITS * pos)
    return quotient, ngrams, counts[1:]


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` packed n-grams per language, in descending order of frequency."""

    profiles: dict[str, np.ndarray]
    size: int

    def identify(
        self, text: Column | str, doc_profile_size: int = DOCUMENT_PROFILE_SIZE
    ) -> Column:
        """Return a struct of the whole text's nearest language ``lang`` and a ``score`` in [0, 1].

        An n-gram missing from a language's profile gets the maximum rank penalty, ``size``. The
        score is ``1 - distance / max_distance``, and ties are broken by language name. Returns
        ``und`` with score 0 if the text is null or has no letters, or if no profiles were fitted.
        """
        return apply_text_kernel(
            text,
            lambda: lambda texts: self._nearest(texts, doc_profile_size),
            _PREDICTION_TYPE,
        )

    def _nearest(self, texts: pa.Array, doc_profile_size: int) -> pa.Array:
        doc_ids, ngrams, counts = count_ngrams(texts, np.arange(len(texts)))
        order = np.argsort((doc_ids << 32) - counts, kind="stable")
        ngrams_per_doc = np.bincount(doc_ids, minlength=len(texts))
        ranks = np.arange(len(doc_ids)) - np.repeat(
            np.cumsum(ngrams_per_doc) - ngrams_per_doc, ngrams_per_doc
        )
        in_profile = ranks < doc_profile_size
        doc_ids = doc_ids[in_profile]
        ranks = ranks[in_profile]
        vocab, ngram_idx = np.unique(ngrams[order[in_profile]], return_inverse=True)

        langs = [UNDETERMINED, *sorted(self.profiles)]
        max_distance = np.clip(ngrams_per_doc, 1, doc_profile_size) * self.size
        distances = [np.where(ngrams_per_doc > 0, np.inf, -1)]
        for lang in langs[1:]:
            _, matched_idx, matched_ranks = np.intersect1d(
                vocab, self.profiles[lang], True, True
            )
            lang_ranks = np.full(len(vocab), -self.size)
            lang_ranks[matched_idx] = matched_ranks
            rank_diffs = np.minimum(np.abs(lang_ranks[ngram_idx] - ranks), self.size)
            distances.append(np.bincount(doc_ids, rank_diffs, len(texts)))
        nearest = np.argmin(distances, axis=0)
        score = np.where(nearest > 0, 1 - np.min(distances, axis=0) / max_distance, 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(langs).take(nearest), score], type=_PREDICTION_TYPE
        )


def fit_language_profiles(
    docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Fit profiles from exact n-gram counts over all labelled rows that contain letters.

    Duplicate rows are counted each time, and other columns are ignored. Counts are pre-aggregated
    within each task and shuffled by n-gram, so a dominant language does not cause skew.
    """
    labelled_df = docs.filter(F.col(lang).isNotNull())
    counts_df = (
        labelled_df.select(
            F.col(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
        )
        .mapInArrow(_count_ngrams_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_ngrams_df = counts_df.select("lang", rank.alias("rank"), "gram").filter(
        F.col("rank") <= size
    )
    profiles = {}
    for name, _, ngram in sorted(
        collect_bounded(top_ngrams_df, MAX_LANGUAGES * size, "profile entries")
    ):
        profiles.setdefault(name, []).append(ngram)
    return LanguageProfiles(
        {name: np.array(ngrams) for name, ngrams in profiles.items()}, size
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"], 1 << 20):
            langs = batch["lang"][row_slice].dictionary_encode()
            lang_ids, ngrams, counts = count_ngrams(
                batch["text"][row_slice], langs.indices.to_numpy()
            )
            yield pa.record_batch(
                {"lang": langs.dictionary.take(lang_ids), "gram": ngrams, "n": counts}
            )
