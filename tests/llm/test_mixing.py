"""Test token budget allocation against brute force, and source mixing against hand-computed targets."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.llm.budgets import allocate_token_budget
from airshed.llm.mixing import expand_copies, mix_sources, assign_round_robin_weights
from airshed.llm.queries import source_mixture
from airshed.session import settings
from airshed.sources.storage import stage
from tests.samples import make_df, collect_sorted

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4), st.floats(0, 1)
)
def test_allocation_matches_brute_force_optimum(counts, fraction):
    lengths = np.array(list(counts), np.int64)
    available = np.array(list(counts.values()), np.int64)
    budget = int(fraction * (lengths @ available))
    totals = {
        int(lengths @ np.array(choice))
        for choice in product(*(range(n + 1) for n in available))
    }
    allocated = allocate_token_budget(
        lengths, available, budget, np.arange(len(lengths))
    )
    assert ((0 <= allocated) & (allocated <= available)).all()
    assert lengths @ allocated == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_trillion_token_budget_is_allocated_exactly_and_proportionally():
    lengths = np.arange(50, 20_000)
    available = 10**9 // lengths
    budget = int(lengths @ available) * 3 // 10 + 1
    allocated = allocate_token_budget(
        lengths, available, budget, np.random.default_rng(0).permutation(len(lengths))
    )
    assert lengths @ allocated == budget
    assert allocated / available == pytest.approx(0.3, abs=0.001)


def test_redistributes_excess_budget_from_capped_sources(spark):
    sources = ["a"] * 1 + ["b"] * 10 + [None] * 80 + ["unweighted"] * 9
    empty_docs = [(None, "a", None), (-1, "e", 0)]
    docs = make_df(
        spark,
        SIZES_SCHEMA,
        [(n, source, 10) for n, source in enumerate(sources)] + empty_docs,
    )
    weights = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 5.0), ("b", 1.0), ("b", 1.0), (None, 1.0), ("e", 9.0), ("absent", 9.0)],
    )
    per_source = mix_sources(docs, weights).groupBy("source", "source_size", "target")
    totals = per_source.agg(F.sum("taken"), F.min("copies"), F.max("copies"))
    assert collect_sorted(totals, *totals.columns) == [
        (None, 800, 670.0, 670, 0, 1),
        ("a", 10, 30.0, 30, 0, 3),
        ("b", 100, 300.0, 300, 3, 3),
        ("e", 0, 0.0, 0, 0, 0),
        ("unweighted", 90, 0.0, 0, 0, 0),
    ]


def test_sampling_of_equal_size_documents_depends_only_on_seed(spark, monkeypatch):
    rng = random.Random(1)
    rows = [
        (n, "a", rng.choice([7, 7, rng.randrange(1, 300)])) for n in range(2_000)
    ] + [(5_000, "a", 11)] * 900

    def collect_mixture(rows, num_partitions, seed):
        docs = make_df(spark, SIZES_SCHEMA, rows).repartition(num_partitions)
        mixture = expand_copies(
            mix_sources(
                docs,
                make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)]),
                budget=170_001,
                seed=seed,
            )
        )
        return collect_sorted(mixture, "doc_id", "copy", "size")

    baseline = collect_mixture(rows, 2, 0)
    reseeded = collect_mixture(rows, 2, 1)
    monkeypatch.setattr("airshed.llm.mixing._COMMON_SIZES", 3)
    assert baseline == collect_mixture(rows[::-1], 5, 0) != reseeded
    assert (
        sum(size for *_, size in baseline)
        == sum(size for *_, size in reseeded)
        == 170_001
    )


def test_round_robin_weights_follow_code_point_order_across_partitions(spark):
    names = [
        "",
        "Z",
        *(f"s{n}" for n in range(30)),
        "é",
        "\N{REPLACEMENT CHARACTER}",
        "\N{CAT}",
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights = assign_round_robin_weights(
            make_df(spark, "source string", [(name,) for name in [None, *names] * 2]),
            (5, 2, 1),
        )
    assert dict(collect_sorted(weights, "source", "weight")) == dict(
        zip([*sorted(names), None], (5, 2, 1) * 12)
    )


def test_dataset_mixture_meets_word_count_targets(spark, data):
    mixture = stage(source_mixture(spark, data))
    totals = mixture.groupBy("source", "source_size", "target").sum("taken")
    sources = collect_sorted(totals, "source_size", "target", "sum(taken)")
    assert sum(target for _, target, _ in sources) == pytest.approx(
        sum(size for size, _, _ in sources)
    )
    assert all(
        allocated == pytest.approx(target, rel=0.001) and target <= 3 * size
        for size, target, allocated in sources
    )
    assert mixture.filter("taken > 3 * size").isEmpty()
