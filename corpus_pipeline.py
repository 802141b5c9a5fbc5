"""Build a training mix from raw documents in five stages, each processing the full output of the previous one.

Each stage takes a session, the documents and the dataset directory. All but the last preserve the `documents` schema.
To write the mix to a new directory: `spark-submit corpus_pipeline.py DATASET OUTPUT`.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from airshed.llm.decontamination import drop_contaminated
from airshed.llm.mixing import expand_copies, mix_sources, assign_round_robin_weights
from airshed.llm.near_duplicates import drop_near_duplicates
from airshed.llm.quality import QualityRules, drop_low_quality, learn_ratio_thresholds
from airshed.llm.queries import SOURCE_WEIGHTS
from airshed.llm.repeats import remove_repeats
from airshed.llm.words import word_count
from airshed.session import session_builder
from airshed.sources.dataset import read_table, read_text_table
from airshed.sources.storage import release_staged, stage_step


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, incompressible, or repetitive relative to others of similar length."""
    return drop_low_quality(docs, QualityRules(floors=learn_ratio_thresholds(docs)))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-word span that occurred earlier, and drop documents that become empty as a result."""
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", struct(docs.drop("text")["*"]).alias("rest")),
        window=50,
    )
    is_changed = col("n_removed") > 0
    metadata = col("rest").withField(
        "n_chars", when(is_changed, length("text")).otherwise(col("rest.n_chars"))
    )
    retained_df = deduped_df.filter(
        ~is_changed | (col("n_removed") < col("n_words"))
    ).withColumn("rest", metadata)
    return retained_df.select(
        *(
            name if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, using the input word count as the budget. Return one row per document copy."""
    sized_df = docs.withColumn("size", word_count(col("text")))
    return expand_copies(
        mix_sources(sized_df, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    ).drop("copies", "taken")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the dataset's `documents` table.

    Each stage reads the previous stage's output from shared storage. That input is released once the stage
    has written its own output.
    """
    docs = read_text_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        previous_docs = docs
        docs = stage_step(partial(apply_stage, spark, docs, sf_dir))
        release_staged(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a dataset's documents into a training mix."
    )
    parser.add_argument(
        "dataset", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.dataset).write.parquet(
        args.output
    )
