"""Tests for benchmark matching against a dynamic-programming edit distance reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from airshed.llm.decontamination import (
    BLOCK_BYTES,
    find_closest_match,
    drop_contaminated,
    flag_contaminated,
)
from airshed.llm.queries import benchmark_leaks
from airshed.sources.dataset import read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_words,
    make_prose,
)
from tests.samples import make_df, collect_sorted

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["edit"], ["edit", words[index]]])
    return words


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_match(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("error_percent", "block_bytes"), [(20, BLOCK_BYTES), (10, 600), (0, BLOCK_BYTES)]
)
def test_pigeonhole_filter_has_no_false_negatives(spark, error_percent, block_bytes):
    rng = random.Random(error_percent)
    items = [make_words(size, size) for size in (8, 9, 15, 31, 70)] + [["la", "di"] * 6]
    edited_items = (
        apply_random_edits(rng.choice(items), rng.randrange(7), rng) for _ in range(120)
    )
    texts = [
        [*make_words(n % 9, 100 + n), *edited_item] * (1 + n % 2)
        for n, edited_item in enumerate(edited_items)
    ]
    benchmark_df = make_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    flagged_df = flag_contaminated(
        make_documents_df(spark, list(map(" ".join, texts))),
        benchmark_df,
        error_percent,
        8,
        block_bytes,
    )
    for words, row in zip(texts, collect_sorted_by_id(flagged_df), strict=True):
        best_matches = [
            (*reference_edit_distance(item, words), item_id, len(item))
            for item_id, item in enumerate(items)
        ]
        within_threshold = (
            match
            for match in best_matches
            if 100 * match[0] <= error_percent * match[-1]
        )
        expected = sorted(
            (distance, item_id, size, end)
            for distance, end, item_id, size in within_threshold
        )
        assert (
            [tuple(leak.values()) for leak in row["leaks"]],
            row["contaminated"],
        ) == (expected, bool(expected))


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    item = "Which straße leads to the old mill, and why is it closed?"
    cjk_item = "春眠不覚暁処処聞啼鳥"
    reformatted_item = "WHICH STRASSE!! leads\nto the “old” mill—and why is it closed"
    texts = [
        reformatted_item,
        f"序{cjk_item}終",
        f"{make_prose(300_000, 1)} {item}",
        item[:25],
        item[25:],
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, item), (1, item), (None, cjk_item), (3, None), (4, ""), (5, "one")],
    )
    rows = collect_sorted_by_id(
        flag_contaminated(make_documents_df(spark, texts), benchmark_df)
    )
    assert "one" in texts[2].split()
    expected = [
        [1],
        [None],
        [1, 5],
        *([5] if text == "one" else [] for text in texts[3:]),
    ]
    assert [[leak["item_id"] for leak in row["leaks"]] for row in rows] == expected


def test_short_items_require_exact_match(spark):
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, "Which river runs past the old mill?"), (2, "Aldwick Bridge"), (3, "?!")],
    )
    contaminated = [
        "Quiz: which RIVER runs past the old mill",
        "on Aldwick bridge today",
    ]
    clean = ["which road runs past the old mill", "to Aldwick", "Bridge ahead?!"]
    docs = make_df(
        spark, "doc_id bigint, text string", enumerate(contaminated + clean)
    ).coalesce(1)
    leaks = [
        [tuple(leak.values()) for leak in row["leaks"]]
        for row in collect_sorted_by_id(flag_contaminated(docs, benchmark_df))
    ]
    assert leaks == [[(0, 1, 7, 8)], [(0, 2, 2, 3)], [], [], []]
    assert collect_sorted(drop_contaminated(docs, benchmark_df), "doc_id") == [2, 3, 4]


def test_shared_prefix_causes_no_false_negatives_or_positives(spark):
    prefix = "which of the following is "
    items = [prefix + make_prose(25, n) for n in range(200)]
    # Only the prefix is left intact, so this item can only be found through the shared prefix.
    edited_item = " ".join(
        "edit" if n in (6, 10, 14, 19, 23, 27) else word
        for n, word in enumerate(items[7].split())
    )
    docs = make_documents_df(spark, [prefix * 4_000, prefix * 4_000 + edited_item])
    rows = collect_sorted_by_id(
        flag_contaminated(docs, make_df(spark, ITEMS_SCHEMA, enumerate(items)))
    )
    assert [[tuple(leak.values()) for leak in row["leaks"]] for row in rows] == [
        [],
        [(6, 7, 30, 20_030)],
    ]


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        make_documents_df(spark, EDGE_CASE_TEXTS), make_df(spark, ITEMS_SCHEMA, [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_flags_dataset_documents_containing_benchmark_items(spark, data):
    items = [
        text.casefold()
        for text in collect_sorted(read_table(spark, data, "benchmark"), "text")
    ]
    docs = collect_sorted(read_table(spark, data, "documents"), "doc_id", "text")
    expected_ids = [
        doc_id
        for doc_id, text in docs
        if any(item in text.casefold() for item in items)
    ]
    assert (
        expected_ids
        and collect_sorted(
            benchmark_leaks(spark, data).filter("contaminated"), "doc_id"
        )
        == expected_ids
    )
