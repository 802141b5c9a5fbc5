"""Helpers for building test documents from synthetic words."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.samples import make_df, collect_dicts

SYLLABLES = "ka lo mi ner ust ab tri on vel sha e dor pu gri"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    " two\twords\n",
    "no\N{NO-BREAK SPACE}break ÄÖ 語 \N{CAT} \0 \x1c x",
]


def make_words(count: int, seed: int, syllables: str = SYLLABLES) -> list[str]:
    """Generate `count` random words of one to four syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def make_prose(count: int, seed: int) -> str:
    """Generate a text of `count` random words."""
    return " ".join(make_words(count, seed))


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a DataFrame of texts with their list index as `doc_id`, shuffled across three partitions."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect the rows as dicts, sorted by `id_column`."""
    return sorted(collect_dicts(df), key=lambda row: row[id_column])
