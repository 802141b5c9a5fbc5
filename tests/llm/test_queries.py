"""Shared tests for corpus queries and operators: SQL parity, empty tables, column passthrough and query plans."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

from airshed.llm import queries
from airshed.llm.decontamination import drop_contaminated, flag_contaminated
from airshed.llm.derivatives import derive_records
from airshed.llm.language import identify_language, learn_profiles
from airshed.llm.licenses import scan_licenses
from airshed.llm.mixing import mix_sources, assign_round_robin_weights
from airshed.llm.near_duplicates import drop_near_duplicates
from airshed.llm.notices import build_license_templates
from airshed.llm.quality import drop_low_quality, judge_quality
from airshed.llm.repeats import remove_repeats
from airshed.llm.style_tree import extract_main_text
from airshed.llm.url_labels import build_seed_labels
from airshed.llm.urls import classify_urls, train_url_model
from airshed.session import settings
from airshed.sources.dataset import read_table
from tests.comparison import assert_matches_sql
from tests.llm.texts import make_prose
from tests.samples import make_df, collect_dicts
from tests.test_query_plans import get_query_plan

QUERIES = [
    queries.language_predictions,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.source_mixture,
    queries.url_verdicts,
    queries.main_texts,
    queries.repeated_passages,
    queries.quality_verdicts,
    queries.license_notices,
]

# Operators that pass input columns through, each paired with one column it adds (None for filters).
PASSTHROUGH_STAGES = {
    "language": (lambda df: identify_language(df, learn_profiles(df)), "score"),
    "quality": (judge_quality, "kept"),
    "quality filter": (drop_low_quality, None),
    "near duplicates": (drop_near_duplicates, None),
    "repeats": (remove_repeats, "n_words"),
    "leaks": (lambda df: flag_contaminated(df, df), "leaks"),
    "leak filter": (lambda df: drop_contaminated(df, df.limit(0)), None),
    "mixing": (
        lambda df: mix_sources(df, assign_round_robin_weights(df, [1])),
        "taken",
    ),
    "urls": (
        lambda df: classify_urls(
            df, train_url_model(build_seed_labels(df.sparkSession))
        ),
        "host",
    ),
    "main text": (extract_main_text, "n_chars"),
}
INTERNAL_COLUMN_NAMES = "row variant spans remainder known site noisy lot count weight features probability grams a.b".split()


@pytest.fixture(scope="module")
def no_rows(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_texts")
    for name in ("documents", "pages", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{small_data}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def cluttered(spark):
    """Build duplicate, null and invalid UTF-8 rows, with column names that collide with those the operators use."""
    schema = "doc_id bigint, item_id bigint, size bigint, "
    schema += "text string, lang string, source string, url string, html string"
    row = (1, 1, 60, make_prose(60, 1), "aa", "s", "http://example.org/", "<p>a")
    added_columns = [column for _, column in PASSTHROUGH_STAGES.values() if column]
    invalid_utf8_columns = {
        name: concat(name, lit(b" \xff").cast("string")) for name in ("text", "html")
    }
    df = make_df(spark, schema, [row, row, {}]).union(
        make_df(spark, schema, [(2, *row[1:])]).withColumns(invalid_utf8_columns)
    )
    return df.withColumns(
        {name: lit("mine") for name in [*INTERNAL_COLUMN_NAMES, *added_columns]}
    )


def test_near_duplicate_groups_match_reference_sql(spark, data):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, data),
        queries.NEAR_DUPLICATE_GROUPS_SQL,
        data,
    )


def test_repeated_passages_match_reference_sql(spark, data):
    assert_matches_sql(
        queries.repeated_passages(spark, data), queries.REPEATED_PASSAGES_SQL, data
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


@pytest.mark.parametrize("name", PASSTHROUGH_STAGES)
def test_extra_columns_pass_through_and_output_columns_overwrite_existing(
    cluttered, name
):
    operator, added_column = PASSTHROUGH_STAGES[name]
    result = operator(cluttered)
    rows = collect_dicts(result.drop("text", "html"))
    assert rows and len(set(result.columns)) == len(result.columns)
    assert all(
        row[column] == "mine" for row in rows for column in INTERNAL_COLUMN_NAMES
    )
    assert (
        all(row[added_column] != "mine" for row in rows)
        if added_column
        else result.columns == cluttered.columns
    )


def test_operators_with_fixed_output_schema_ignore_extra_columns(spark, cluttered):
    assert (
        scan_licenses(
            cluttered.withColumn("license", lit("mine")), build_license_templates(spark)
        ).count()
        == 3
    )
    records_df = cluttered.withColumn("record", col("html"))
    assert [
        derive_records(df).count() for df in (records_df, records_df.where("size < 0"))
    ] == [4, 0]


def test_license_scan_runs_in_jit_compilable_jvm_code(spark, small_data, capsys):
    scan = queries.license_notices(spark, small_data)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        scan.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", get_query_plan(scan, capsys)
    )


def test_quality_filter_evaluates_udf_once_without_shuffle(spark, small_data, capsys):
    filtered_df = drop_low_quality(read_table(spark, small_data, "documents"))
    assert re.findall(
        "Exchange|ArrowEvalPython", get_query_plan(filtered_df, capsys)
    ) == ["ArrowEvalPython"]
