"""Tests for rank-order language profiles against a reference implementation and held-out labels."""

from collections import Counter

import pytest

from meterline.execution import create_local_df
from meterline.llm.language import fit_language_profiles
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": (*SYLLABLES[:9], "th", "é", "ing"),
    "cc": ("ка", "ло", "ми", "漢"),
}


def reference_profile(texts, size):
    counts = Counter()
    for text in texts:
        normalized = "".join(x.lower()[0] if x.isalpha() else " " for x in text or "")
        for word in (f" {word} " for word in normalized.split()):
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    top_ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
    return {ngram: rank for rank, ngram in enumerate(top_ngrams)}


def reference_detect_language(text, profiles, size):
    if not (doc_profile := reference_profile([text], 300)):
        return "und", 0
    distance, language = min(
        (
            sum(
                min(abs(rank - lang_profile.get(ngram, -size)), size)
                for ngram, rank in doc_profile.items()
            ),
            language,
        )
        for language, lang_profile in profiles.items()
    )
    return language, pytest.approx(1 - distance / (size * len(doc_profile)))


def make_corpus(seeds):
    return [
        (language, generate_text(seed, 40, syllables))
        for seed in seeds
        for language, syllables in LANGUAGES.items()
    ]


@pytest.mark.parametrize("size", [60, 1000])
def test_predictions_match_reference_and_held_out_labels(spark, size):
    large_alphabet = "".join(map(chr, range(0x4E00, 0x5E00)))
    edge_cases = [
        (None, "unlabelled"),
        ("aa", None),
        ("aa", "twice"),
        ("aa", "twice"),
        ("cc", large_alphabet),
    ]
    train_rows = (
        make_corpus(range(20)) + edge_cases + [("tie2", "xyx"), ("tie1", "xyx")]
    )
    held_out = make_corpus(range(20, 40))
    train_df = with_conflicting_columns(
        create_local_df(spark, train_rows + [("dd", "1")], "lang string, text string")
    )
    model = fit_language_profiles(train_df.repartition(3), size=size)
    languages = {language for language, _ in train_rows if language}
    profiles = {
        language: reference_profile(
            [x for label, x in train_rows if label == language], size
        )
        for language in languages
    }

    texts = [text for _, text in held_out + make_edge_case_rows()] + [
        "12 !?",
        "xyx",
        large_alphabet,
    ]
    predictions = dict(
        make_documents_df(spark, enumerate(texts))
        .select("text", model.identify("text"))
        .collect()
    )
    assert predictions == {
        text: reference_detect_language(text, profiles, size) for text in texts
    }
    assert all(
        predictions[text].lang == language
        for language, text in [*held_out, ("tie1", "xyx")]
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    model = fit_language_profiles(
        create_local_df(spark, [], "lang string, text string")
    )
    assert make_documents_df(spark, [(1, "word")]).select(
        model.identify("text")
    ).first()[0] == ("und", 0)
    assert make_documents_df(spark, []).select(model.identify("text")).collect() == []
