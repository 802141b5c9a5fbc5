"""Tests for the pipeline on a synthetic corpus with one targeted case per stage."""

import pyarrow.parquet as pq

from airshed.sources.dataset import read_table
from airshed.sources.storage import stage
from corpus_pipeline import STAGES, run
from tests.llm.texts import make_prose
from tests.samples import make_df, collect_sorted

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string"
ITEM = make_prose(30, 100)
PASSAGE = make_prose(70, 101)
TEXTS = {
    1: f"{make_prose(200, 1)}\n{PASSAGE}",
    2: None,
    3: "",
    4: "again " * 100,
    5: f"{make_prose(200, 1)}\n{PASSAGE} with an ending".upper(),
    6: f"{make_prose(90, 6)}\n{PASSAGE}\n{make_prose(90, 7)}",
    7: PASSAGE,
    8: f"{make_prose(90, 8)} {ITEM.title()}",
    9: make_prose(50_000, 9),
    None: make_prose(80, 10),
}


def dataset(spark, data_dir, texts):
    rows = [
        (doc_id, text, None, "a" if doc_id == 9 else None, len(text or ""), "mine")
        for doc_id, text in texts
    ]
    pq.write_table(
        make_df(spark, DOCUMENTS_SCHEMA, rows).toArrow(), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_df(spark, "item_id bigint, text string", [(0, ITEM)]).toArrow(),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_only_its_targeted_case(spark, tmp_path):
    data_dir = dataset(spark, tmp_path, [*TEXTS.items(), (1, TEXTS[1])])
    docs = original_df = read_table(spark, data_dir, "documents")
    ids_by_stage = []
    for _, apply_stage in STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, data_dir))
        assert docs.dtypes == original_df.dtypes
        ids_by_stage.append(collect_sorted(docs, "doc_id"))
    assert ids_by_stage == [
        [None, 1, 1, 5, 6, 7, 8, 9],
        [None, 1, 6, 7, 8, 9],
        [None, 1, 6, 8, 9],
        [None, 1, 6, 9],
    ]

    expected_texts = {**TEXTS, 6: f"{make_prose(90, 6)}\n{make_prose(90, 7)}"}
    expected = [
        (doc_id, expected_texts[doc_id], len(expected_texts[doc_id]), "mine")
        for doc_id in ids_by_stage[-1]
    ]
    assert collect_sorted(docs, "doc_id", "text", "n_chars", "n_words") == expected
    assert collect_sorted(STAGES[-1][1](spark, docs, data_dir), "doc_id") == [
        None
    ] * 3 + [1] * 3 + [6] * 3 + [9]


def test_returns_empty_mix_when_all_documents_are_dropped(spark, tmp_path):
    assert run(spark, dataset(spark, tmp_path, [(1, None)])).collect() == []
