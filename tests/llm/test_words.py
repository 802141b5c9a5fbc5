"""Test that Spark expressions and the Arrow batch tokenizer split text into the same words."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from airshed.llm.batches import CHUNK_BYTES, iter_chunks
from airshed.llm.words import TokenizedBatch, normalize_whitespace, word_count
from tests.llm.texts import EDGE_CASE_TEXTS, words_of
from tests.samples import evaluate_expression


@given(st.lists(st.none() | st.text(" \t\n\v\f\r\x1c\xa0abé語")))
def test_tokenizer_splits_on_ascii_whitespace_only(texts):
    batch = TokenizedBatch(pa.array(texts, pa.string()))
    assert batch.spell(batch.bounds[:-1], batch.counts).to_pylist() == [
        " ".join(words_of(text)) for text in texts
    ]


def test_ngram_hash_depends_only_on_words_and_order():
    batch_a = TokenizedBatch(pa.array(["a b c b a"]))
    batch_b = TokenizedBatch(pa.array(["x", "y a\n\nb"]))
    assert len(set(batch_a.grams(2))) == 4
    assert (
        batch_a.grams(2)[0]
        == batch_b.grams(2)[2]
        == batch_b.grams_at(batch_b.windows(2)[1], 2)[1]
    )


def test_spark_word_count_and_whitespace_normalization_match_reference(spark):
    assert evaluate_expression(
        spark, word_count(col("x")), "string", EDGE_CASE_TEXTS
    ) == [len(words_of(text)) for text in EDGE_CASE_TEXTS]
    assert evaluate_expression(
        spark, normalize_whitespace(col("x")), "string", EDGE_CASE_TEXTS
    ) == [" ".join(words_of(t)) for t in EDGE_CASE_TEXTS]


def test_chunking_preserves_all_rows_in_order():
    batch = pa.record_batch(
        {"text": ["a" * CHUNK_BYTES, None, "b", "c" * 3 * CHUNK_BYTES, ""]}
    )
    assert len(list(iter_chunks(batch))) > 1
    assert pa.concat_batches(list(iter_chunks(batch))) == batch
    assert list(iter_chunks(batch.slice(0, 0))) == []
