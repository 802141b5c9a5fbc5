"""Tests for language identification against the reference out-of-place distance and on held-out documents."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from airshed.llm.language import identify_language, learn_profiles
from airshed.llm.queries import language_predictions
from airshed.sources.dataset import read_table
from tests.llm.texts import collect_sorted_by_id, make_documents_df, make_words
from tests.samples import make_df, collect_sorted

SYLLABLES = {
    "aa": "ka lo mi ner ust ab tri",
    "bb": "sch ün ge keit ber zu ach",
    "cc": "да ро жи вет ку сло",
}


def make_language_text(language, num_words, seed):
    return " ".join(make_words(num_words, seed, SYLLABLES[language]))


def build_ngram_profile(text, size):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngram_counts = Counter(
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return sorted(
        set(ngram_counts) - {" "},
        key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram),
    )[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (language, make_language_text(language, 500, 0)) for language in SYLLABLES
    ] + [(None, "unlabelled"), ("dd", None)]
    return learn_profiles(make_df(spark, "lang string, text string", rows), size=60)


def test_scores_match_out_of_place_distance(spark, profiles):
    texts = [
        make_language_text("aa", 3, 1).upper(),
        make_language_text("bb", 80, 2) + ", 42!",
        make_language_text("cc", 30, 3) + " " + make_language_text("aa", 9, 4),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            identify_language(
                make_documents_df(spark, texts), profiles, document_size=40
            )
        ),
    ):
        doc_profile, scores = build_ngram_profile(text, 40), {}
        for language in SYLLABLES:
            lang_profile = build_ngram_profile(make_language_text(language, 500, 0), 60)
            distance = sum(
                abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 60
                for rank, ngram in enumerate(doc_profile)
            )
            scores[language] = 1 - distance / (60 * len(doc_profile))
        assert (row["lang_pred"], row["score"]) == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values())),
        )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = collect_sorted_by_id(
        identify_language(
            make_documents_df(spark, [None, "", "12 ?!", "\N{COMBINING TILDE}", "語"]),
            profiles,
        )
    )
    assert [(row["lang_pred"], row["score"]) for row in rows] == [("und", 0.0)] * 4 + [
        ("aa", 0.0)
    ]
    assert collect_sorted(profiles.table, "lang") == ["aa", "bb", "cc"]


def test_profile_block_size_does_not_affect_predictions_or_tie_breaking(
    spark, profiles
):
    docs = make_documents_df(
        spark,
        [
            None,
            "12",
            "語",
            *(make_language_text(language, 40, 5) for language in SYLLABLES),
        ],
    )
    assert collect_sorted_by_id(
        identify_language(docs, profiles, block_grams=30)
    ) == collect_sorted_by_id(identify_language(docs, profiles))


def test_supports_high_cardinality_labels(spark):
    labelled_df = make_df(
        spark,
        "lang string, text string",
        [(str(n), chr(0x4E00 + n)) for n in range(9_000)],
    )
    predictions_df = identify_language(
        labelled_df, learn_profiles(labelled_df), block_grams=20_000
    )
    assert predictions_df.filter("lang_pred = lang").count() == 9_000


def test_long_text_is_not_truncated(spark, profiles):
    text = (
        f"{make_language_text('aa', 90_000, 1)} {make_language_text('bb', 400_000, 2)}"
    )
    assert collect_sorted(
        identify_language(make_documents_df(spark, [text]), profiles), "lang_pred"
    ) == ["bb"]


def test_language_is_undetermined_without_training_labels(spark):
    empty_profiles = learn_profiles(make_df(spark, "lang string, text string", []))
    assert collect_sorted(
        identify_language(make_documents_df(spark, ["kalo"]), empty_profiles),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]


def test_held_out_accuracy_exceeds_95_percent(spark, data):
    held_out_df = (
        language_predictions(spark, data)
        .filter("held_out")
        .join(read_table(spark, data, "documents"), "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.95
    )
