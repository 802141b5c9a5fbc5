"""Test passage deduplication against a reference implementation that tracks every n-gram seen so far."""

import random

import pytest

from airshed.llm.repeats import remove_repeats
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_words,
    make_prose,
    words_of,
)
from tests.samples import make_df, collect_sorted


def reference_passage_dedup(texts, window):
    seen, results = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            (
                len(words),
                len(removed),
                [word for index, word in enumerate(words) if index not in removed],
            )
        )
    return results


def collect_dedup_results(df):
    return [
        (row["n_words"], row["n_removed"], words_of(row["text"]))
        for row in collect_sorted_by_id(df)
    ]


def make_texts_with_repeats(seed):
    """Generate texts from random words, slices of two shared passages, repeated prefixes and random x/y sequences."""
    rng = random.Random(seed)
    shared_passages = [make_words(90, 1), make_words(30, 2)]

    def make_segment():
        passage = rng.choice(shared_passages)
        start = rng.randrange(15)
        random_words = make_words(rng.randrange(30), rng.getrandbits(32))
        binary_tokens = rng.choices("xy", k=40)
        return rng.choice(
            [
                random_words,
                passage[start : start + rng.randrange(70)],
                passage[:start] * 4,
                binary_tokens,
            ]
        )

    return [
        " ".join(word for _ in range(rng.randrange(5)) for word in make_segment())
        for _ in range(300)
    ]


@pytest.mark.parametrize(
    ("window", "crowded_above"), [(20, 4_096), (20, 3), (2, 50), (50, 10)]
)
def test_removes_exactly_the_words_in_previously_seen_ngrams(
    spark, window, crowded_above
):
    texts = [
        *make_texts_with_repeats(window),
        *EDGE_CASE_TEXTS * 2,
        "a " * window,
        "b " * (window + 1),
        "c " * 3_000,
        "d e " * 2_000,
    ]
    deduplicated_df = remove_repeats(
        make_documents_df(spark, texts), window, crowded_above
    )
    assert collect_dedup_results(deduplicated_df) == reference_passage_dedup(
        texts, window
    )


def test_long_texts_are_compared_without_truncation(spark):
    long_text = make_prose(150_000, 1)
    texts = [
        long_text,
        f"{make_prose(100_000, 2)} {long_text[-500:]}",
        f"first {long_text} last",
    ]
    assert collect_dedup_results(
        remove_repeats(make_documents_df(spark, texts), 20)
    ) == reference_passage_dedup(texts, 20)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [" a  b\tc \n", "x\n\na b c y\tz\n", "é a\nb c ", "a b c", "A b c"]
    rows = collect_sorted_by_id(remove_repeats(make_documents_df(spark, texts), 3))
    assert [row["text"] for row in rows] == [
        " a  b\tc \n",
        "x\n\ny\tz\n",
        "é",
        "",
        "A b c",
    ]


def test_duplicate_rows_get_same_result_and_null_ids_pass_through(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x a b c"),
        (2, "x a b c"),
        (2, "p q r s"),
    ]
    deduplicated_df = remove_repeats(
        make_df(spark, "doc_id bigint, text string", rows), 3
    )
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, "a b c"),
        *[(1, "a b c")] * 2,
        (2, "p q r s"),
        *[(2, "x")] * 2,
    ]
