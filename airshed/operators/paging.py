"""Pagination and chunking for processing configuration tables, such as rules or poll runs, in bounded batches."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import TypeVar

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, lit

Item = TypeVar("Item")


def paginate_rows(df: DataFrame, keys: Sequence[str], page_size: int) -> Iterator[Row]:
    """Yield rows ordered by their unique integer keys, using keyset pagination to fetch and hold one page at a time."""
    remaining_df = df
    while True:
        page = remaining_df.orderBy(*keys).take(page_size)
        yield from page
        if len(page) < page_size:
            return
        last_key = array(*(lit(page[-1][key]) for key in keys))
        remaining_df = df.filter(array(*keys) > last_key)


def chunk_items(items: Iterable[Item], chunk_size: int) -> Iterator[list[Item]]:
    """Yield successive lists of at most `chunk_size` items. Empty input yields one empty list."""
    items = iter(items)
    yield list(islice(items, chunk_size))
    while chunk := list(islice(items, chunk_size)):
        yield chunk
