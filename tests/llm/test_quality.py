"""Test quality rules against pure-Python reference counts and on synthetic low-quality texts."""

import base64
import random
from collections import Counter

import pytest

from airshed.llm.compression import RatioThresholds
from airshed.llm.quality import (
    QualityRules,
    drop_low_quality,
    judge_quality,
    learn_ratio_thresholds,
)
from airshed.llm.queries import quality_verdicts
from airshed.sources.dataset import read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_words,
    make_prose,
    words_of,
)
from tests.samples import collect_sorted


def reference_text_stats(text):
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": sum(line in lines[:index] for index, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def make_encoded_noise(num_bytes, seed):
    encoded = base64.b64encode(random.Random(seed).randbytes(num_bytes)).decode()
    return " ".join(encoded[start : start + 24] for start in range(0, len(encoded), 24))


def make_log_lines(count):
    return "\n".join(
        f"worker-{n}-heartbeat-received-status-unchanged-nothing-to-report"
        for n in range(count)
    )


def make_varied_length_texts():
    return [make_prose(count, count) for count in range(200, 1_000, 2)]


def collect_rejections(spark, texts):
    docs = make_documents_df(spark, texts)
    verdicts_df = judge_quality(docs, QualityRules(floors=learn_ratio_thresholds(docs)))
    return collect_sorted(
        verdicts_df.filter("NOT kept AND NOT base_failed"), "doc_id", "reason"
    )


def test_text_stats_match_reference(spark, small_data):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\n \n \nx\nx \n#x|\r\n#x|",
        "a b c",
        "a b c",
    ]
    texts += collect_sorted(read_table(spark, small_data, "documents"), "text")
    for text, row in zip(
        texts,
        collect_sorted_by_id(judge_quality(make_documents_df(spark, texts))),
        strict=True,
    ):
        assert reference_text_stats(text).items() <= row.items()
        assert row["kept"] == (row["reason"] is None) and not (
            row["kept"] and row["base_failed"]
        )


def test_values_exactly_at_threshold_pass(spark):
    unique_words = [f"{word}{n}" for n, word in enumerate(make_words(90, 1))]
    texts = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    verdicts = collect_sorted_by_id(
        judge_quality(make_documents_df(spark, [" ".join(words) for words in texts]))
    )
    assert [row["reason"] for row in verdicts] == [
        "too_short",
        None,
        None,
        "repeated_words",
    ]


def test_compression_ratio_rejects_texts_that_pass_base_rules(spark):
    mixed_text = f"{make_log_lines(300)} {make_encoded_noise(15_000, 2)}"
    verdicts = collect_sorted_by_id(
        judge_quality(
            make_documents_df(
                spark, [make_log_lines(80), make_encoded_noise(3_000, 1), mixed_text]
            )
        )
    )
    assert [row["reason"] for row in verdicts] == [
        "repetitive",
        "incompressible",
        "odd_chunks",
    ]
    assert not any(row["base_failed"] for row in verdicts)


def test_prose_of_any_length_or_script_is_kept(spark):
    cyrillic = " ".join(
        make_words(2_000, 3, "ка ло ми нер уст аб три он вел ша е дор пу гри")
    )
    texts = [
        cyrillic,
        *(make_prose(count, count) for count in (50, 300, 5_000, 300_000)),
    ]
    assert collect_sorted(
        drop_low_quality(make_documents_df(spark, texts)), "doc_id"
    ) == list(range(len(texts)))


def test_ratio_limits_are_interpolated_by_length():
    rules = QualityRules(bands=((100, 0.4, 1.0), (10_000, 0.2, 0.6)))
    assert rules.limits(0) == (0.4, 1.0) and rules.limits(10**9) == (0.2, 0.6)
    assert rules.limits(1_000) == pytest.approx((0.3, 0.8))


def test_learned_thresholds_reject_padding_that_passes_fixed_bands(spark):
    padded = [filler.join(make_words(300, 1)) for filler in (" | ", "$$$ ")]
    assert drop_low_quality(make_documents_df(spark, padded)).count() == 2
    texts = [
        *padded,
        *make_varied_length_texts(),
        *EDGE_CASE_TEXTS,
        make_prose(300_000, 1),
    ]
    assert collect_rejections(spark, texts) == [(0, "repetitive"), (1, "repetitive")]


def test_near_duplicates_and_dominant_script_do_not_bias_thresholds(spark):
    high_entropy_text = f"{make_prose(330, 1)} {make_encoded_noise(400, 1)}"
    cyrillic = " ".join(
        make_words(250, 3, "ка ло ми нер уст аб три он вел ша е дор пу гри")
    )
    assert (
        collect_rejections(
            spark,
            [
                cyrillic,
                *make_varied_length_texts(),
                *(f"{high_entropy_text} {n}" for n in range(2_000)),
            ],
        )
        == []
    )


def test_low_quality_majority_does_not_lower_thresholds(spark):
    repetitive_texts = [
        f"{make_prose(10, count)} " * (count // 10) for count in range(200, 1_000)
    ]
    texts = [
        " | ".join(make_words(300, 1)),
        *make_varied_length_texts(),
        *repetitive_texts,
    ]
    assert collect_rejections(spark, texts) == [(0, "repetitive")]


def test_small_corpus_yields_no_effective_thresholds(spark):
    assert (
        collect_rejections(
            spark,
            [
                " | ".join(make_words(300, 1)),
                *(make_prose(390 + n, n) for n in range(5)),
            ],
        )
        == []
    )
    assert (
        learn_ratio_thresholds(make_documents_df(spark, []))
        == learn_ratio_thresholds(make_documents_df(spark, [None, ""]))
        == RatioThresholds()
    )


def test_thresholds_are_independent_of_partitioning_extra_columns_and_corpus_size(
    spark,
):
    docs = make_documents_df(spark, make_varied_length_texts())
    tripled_df = (
        docs.union(docs)
        .union(docs)
        .repartition(7)
        .selectExpr("text", "'mine' AS ratio", "0 AS n_chars")
    )
    assert learn_ratio_thresholds(tripled_df) == learn_ratio_thresholds(docs)


def test_threshold_is_interpolated_between_adjacent_size_buckets():
    thresholds = RatioThresholds({(1, 19): 0.5, (1, 20): 0.4})
    assert thresholds.at(1_024, 1_000) == pytest.approx(0.45)
    assert (
        thresholds.at(1_024, 512)
        == thresholds.at(4_096, 4_096)
        == thresholds.at(0, 0)
        == 0
    )


def test_documents_labelled_good_are_rejected_only_by_base_rules(spark, data):
    good_docs = quality_verdicts(spark, data).join(
        read_table(spark, data, "labels").filter("quality = 1"), "doc_id"
    )
    assert set(collect_sorted(good_docs, "base_failed", "kept")) == {
        (False, True),
        (True, False),
    }
