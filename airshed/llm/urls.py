"""URL allow/block classification using logistic regression on hashed character n-grams, with rule-based overrides.

The model has one weight per hash bucket regardless of the training data. Inference runs in the JVM without a shuffle.
"""

from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    endswith,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    startswith,
    struct,
    transform,
    when,
)

from airshed.functions.literals import literal_array
from airshed.llm.addresses import extract_host, extract_path
from airshed.sources.storage import create_work_folder

NGRAM_LENGTHS = (3, 4, 5)
HASH_BUCKETS = 1 << 16


class UrlRule(NamedTuple):
    """An allow or block rule that matches a host, including its subdomains, and a path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def _grams(col_name: str) -> Column:
    """Return the character n-grams of the host or path, prefixed with the column name. Digits are normalized to 0."""
    text = concat(lit("."), regexp_replace(lower(col_name), "[0-9]", "0"), lit("."))
    ngrams = concat(
        *(regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}})).")) for n in NGRAM_LENGTHS)
    )
    return transform(ngrams, lambda ngram: concat(lit(f"{col_name}:"), ngram))


def _with_features(df: DataFrame, *passthrough_cols: Column) -> DataFrame:
    url_parts = df.select(
        *passthrough_cols,
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(
        url_parts.withColumn("grams", concat(_grams("host"), _grams("path")))
    )


def train_url_model(
    labelled: DataFrame, reg_param: float = 0.003
) -> LogisticRegressionModel | None:
    """Fit a model that predicts `blocked` from `url`, with L2 regularization strength `reg_param`.

    Rows with a null in either column are dropped, and duplicate rows are kept. Returns None unless both classes are
    present.
    """
    valid_rows = labelled.filter(col("url").isNotNull() & col("blocked").isNotNull())
    if valid_rows.select("blocked").distinct().count() < 2:
        return None
    examples = _with_features(valid_rows, col("blocked").cast("double").alias("label"))
    model = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=60, tol=1e-4
    ).fit(examples)
    # Save and reload the model to drop its training summary. The summary references the SparkSession, which cannot be
    # serialized to tasks once it has observed a query.
    path = f"{create_work_folder(labelled.sparkSession)}/model"
    model.save(path)
    return LogisticRegressionModel.load(path)


def _longest_matching_rule(rules: Iterable[UrlRule]) -> Column:
    """Return the longest rule that matches a row's `host` and `path`, or null. Block rules win ties."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    rule_array = literal_array(
        (rule._asdict() for rule in sorted_rules),
        "verdict string, host string, path string",
    )

    def matches_url(rule: Column) -> Column:
        in_domain = endswith(concat(lit("."), "host"), concat(lit("."), rule["host"]))
        return in_domain & startswith("path", rule["path"])

    return get(F.filter(rule_array, matches_url), 0)


def classify_urls(
    pages: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add each `url`'s `host`, `path`, matching `rule`, `verdict`, and the model's `block_score`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL is blocked when its
    score exceeds `threshold`. The score is 0 if there is no model, or the URL has neither host nor path (such as a
    null URL). Rows are classified independently, so duplicates get the same result.
    """
    input_df = pages.drop("host", "path", "rule", "verdict", "block_score")
    featurized = _with_features(input_df, struct("*").alias("row"))
    score = lit(0.0)
    if model is not None:
        featurized = model.transform(featurized)
        score = when(
            concat("host", "path") != "", vector_to_array(col("probability"))[1]
        ).otherwise(0.0)
    scored = featurized.select(
        "row",
        "host",
        "path",
        _longest_matching_rule(rules).alias("rule"),
        score.alias("block_score"),
    )
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return scored.select(
        "row.*",
        "host",
        "path",
        concat("rule.host", "rule.path").alias("rule"),
        coalesce("rule.verdict", model_verdict).alias("verdict"),
        "block_score",
    )
