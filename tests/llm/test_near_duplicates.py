"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from airshed.llm.minhash import Banding
from airshed.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    build_star_edges,
)
from airshed.llm.strays import link_unmatched_members
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_words,
    make_prose,
    words_of,
)
from tests.samples import make_df, collect_sorted


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_duplicate_groups(texts, shingle_words, threshold):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    labels = reference_connected_components(
        len(texts),
        (
            (a, b)
            for (a, x), (b, y) in pairs
            if x and len(x & y) >= threshold * len(x | y)
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicates(count, seed):
    """Generate texts that each differ from an earlier one by up to four words, so edges form both chains and stars."""
    rng = random.Random(seed)
    members = [make_words(110, seed)]
    while len(members) < count:
        words = list(rng.choice(members[: rng.choice([1, count])]))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        members.append(words)
    return [" ".join(words) for words in members]


@pytest.mark.parametrize(
    ("shingle_words", "threshold", "tile_members"), [(3, "0.85", 16), (5, "0.8", 256)]
)
def test_groups_match_brute_force(spark, shingle_words, threshold, tile_members):
    texts = [
        *make_near_duplicates(250, 1),
        *make_near_duplicates(20, 2),
        *[make_prose(40, 3)] * 150,
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
    ]
    random.Random(4).shuffle(texts)
    groups = group_near_duplicates(
        make_documents_df(spark, texts),
        shingle_words,
        float(threshold),
        tile_members=tile_members,
    )
    assert collect_sorted(groups, *groups.columns) == brute_force_duplicate_groups(
        texts, shingle_words, Fraction(threshold)
    )


def test_star_and_unmatched_member_edges_match_brute_force_components(spark):
    rng, threshold, star_edges, expected_edges = (
        random.Random(5),
        Fraction(4, 5),
        [],
        [],
    )
    for centre in range(0, 3_000, 30):
        shingle_sets = {centre: set(range(40))}
        for member in range(centre + 1, centre + rng.randrange(2, 30)):
            shingle_sets[member] = shingle_sets[rng.choice(list(shingle_sets))] ^ set(
                rng.sample(range(70), rng.randrange(3, 14))
            )
        similar_pairs = {
            (a, b)
            for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
            if len(x & y) >= threshold * len(x | y)
        }
        star_edges += [
            (
                centre,
                m,
                len(shingles),
                list(shingles ^ shingle_sets[centre]),
                (centre, m) in similar_pairs,
            )
            for m, shingles in shingle_sets.items()
        ][1:]
        expected_edges += similar_pairs
    edges_df = make_df(
        spark,
        "centre bigint, member bigint, size bigint, difference array<bigint>, linked boolean",
        star_edges,
    )
    verified_edges = [edge[:2] for edge in star_edges if edge[-1]]
    extra_edges = collect_sorted(
        link_unmatched_members(edges_df, threshold, tile_members=8), "a", "b"
    )
    assert (
        reference_connected_components(3_000, verified_edges + extra_edges)
        == reference_connected_components(3_000, expected_edges)
        != reference_connected_components(3_000, verified_edges)
    )


def test_threshold_is_inclusive_and_applies_to_full_text(spark):
    def make_numbered_text(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    shared_text = make_prose(100_000, 1)
    texts = [
        make_numbered_text("a", 102),
        make_numbered_text("a", 87),
        make_numbered_text("b", 102),
        make_numbered_text("b", 86),
    ]
    texts += [
        shared_text,
        f"{shared_text} {make_prose(100_000, 2)}",
        f"{make_prose(5_000, 3)} {shared_text}",
    ]
    groups = collect_sorted(
        group_near_duplicates(make_documents_df(spark, texts), 3, 0.85),
        "doc_id",
        "component_id",
    )
    assert [component for _, component in groups] == [0, 0, 2, 3, 4, 5, 4]


def test_bucket_of_n_members_yields_n_minus_one_edges(spark):
    sketches = spark.range(500).select(
        col("id").alias("doc_id"), lit([7, 8]).alias("buckets")
    )
    assert collect_sorted(build_star_edges(sketches), "centre", "member") == [
        (0, member) for member in range(1, 500)
    ]


@pytest.mark.parametrize("union_size", [5, 100, 5_000])
def test_minhash_signatures_estimate_jaccard_similarity(union_size):
    banding = Banding(32, 8)
    rng = np.random.default_rng(union_size)
    fifth = union_size // 5
    matches = []
    for _ in range(100):
        union = rng.integers(2**64, size=union_size, dtype=np.uint64)
        matches.append(
            banding.signature(np.sort(union[fifth:]))
            == banding.signature(np.sort(union[:-fifth]))
        )
    assert np.mean(matches) == pytest.approx(0.6, abs=0.02)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_banding_meets_false_negative_bound(threshold):
    banding = Banding.for_threshold(threshold, 1e-5)
    assert (1 - threshold**banding.rows) ** banding.bands <= 1e-5


def test_keeps_one_row_per_group_and_per_duplicate_id(spark):
    text = make_prose(60, 1)
    other_text = make_prose(60, 2)
    rows = [
        (1, text, "x"),
        (1, text, "x"),
        (2, text.upper(), "y"),
        (3, other_text, "z"),
        (4, None, "n"),
        (None, text, "u"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string, kept string", rows)
    )
    assert collect_sorted(deduplicated_df, "doc_id", "kept") == [
        (None, "u"),
        (1, "x"),
        (3, "z"),
        (4, "n"),
    ]
