"""Queries that run the operators on the full `documents`, `pages` and `benchmark` tables in a dataset directory.

Where a result can be specified exactly, `sql/<query>.sql` provides a DuckDB reference implementation for the tests.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, sha2

from airshed.llm.decontamination import flag_contaminated
from airshed.llm.language import identify_language, learn_profiles
from airshed.llm.licenses import scan_licenses
from airshed.llm.mixing import mix_sources, assign_round_robin_weights
from airshed.llm.near_duplicates import group_near_duplicates
from airshed.llm.notices import build_license_templates
from airshed.llm.quality import QualityRules, judge_quality, learn_ratio_thresholds
from airshed.llm.repeats import remove_repeats
from airshed.llm.style_tree import extract_main_text
from airshed.llm.url_labels import build_seed_labels
from airshed.llm.urls import UrlRule, classify_urls, train_url_model
from airshed.llm.words import normalize_whitespace, word_count
from airshed.sources.dataset import read_table, read_text_table
from airshed.sources.storage import stage

NEAR_DUPLICATE_GROUPS_SQL = (
    files(__package__) / "sql/near_duplicate_groups.sql"
).read_text(encoding="utf-8")
REPEATED_PASSAGES_SQL = (files(__package__) / "sql/repeated_passages.sql").read_text(
    encoding="utf-8"
)

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained on the 75% of documents that are not `held_out`."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_text_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    profiles = learn_profiles(docs.filter(~col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    return group_near_duplicates(
        read_text_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and the edit distance of the closest match."""
    docs = read_text_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    min_distance = get("leaks", 0)["distance"].alias("distance")
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", min_distance, "leaks"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with round-robin source weights of 5, 2 and 1."""
    docs = read_text_table(spark, data_dir, "documents")
    sizes = stage(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    mixed = mix_sources(sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a model trained on the seed labels."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"),
        train_url_model(build_seed_labels(spark)),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    return extract_main_text(read_text_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans and return each document's removed word count and a hash of its remaining text."""
    deduped = remove_repeats(
        read_text_table(spark, data_dir, "documents").select("doc_id", "text"),
        window=20,
    )
    kept_sha256 = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", kept_sha256)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and compression metrics, and whether it passes corpus-specific thresholds."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, QualityRules(floors=learn_ratio_thresholds(docs))).drop(
        "text"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the common licences declared in each document."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), build_license_templates(spark)
    )
