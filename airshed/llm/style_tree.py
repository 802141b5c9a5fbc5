"""Main text extraction using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, in which elements with the same path share a node. A node's importance
is how much its presentation (the sequence of its children) or its content varies across pages, both measured by
entropy. A subtree with no important nodes is part of the site's template and is pruned from every page.

Merging and scoring are aggregations, so no task holds all of a host's pages or its whole tree, regardless of size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    greatest,
    inline,
    least,
    lit,
    ln,
    make_valid_utf8,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType
from xxhash import xxh3_64_intdigest

from airshed.llm.addresses import extract_host
from airshed.llm.batches import rows_to_batch, map_chunks, with_computed_columns
from airshed.llm.dom import ROOT, Page, parse_page
from airshed.llm.pruning import extract_main_blocks
from airshed.operators.skew import salted_join
from airshed.sources.storage import stage

# Each additional style of a node scales its descendants' weight by this factor, shifting the rest to its presentation.
_ATTENUATION = 0.9

# Below this fraction of varying text, a site's pages count as duplicates and a subtree has no page-specific content.
_NEGLIGIBLE_IMPORTANCE = 0.1

_NO_PARENT = -1

# Templates of up to this many nodes are attached to each page in full. For larger ones, each page joins on its nodes.
MAX_INLINE_NODES = 2_000

_NODE_KEY = ["site", "node"]

_OBSERVATION_SCHEMA = pa.schema(
    {
        "site": pa.int64(),
        "node": pa.int64(),
        "parent": pa.int64(),
        "is_style": pa.bool_(),
        "value": pa.int64(),
    }
    | {"chars": pa.int64()}
)
_PAGE_NODE_SCHEMA = pa.schema(
    {"site": pa.int64(), "page": pa.binary(), "node": pa.int64()}
)
_MAIN_TEXT_SCHEMA = pa.schema({"text": pa.string(), "n_chars": pa.int64()})


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a subtree as template.

    Its importance must be below `threshold` times that of the site's main content. It must also occur on at least
    `min_pages` pages (or on all, if the site has fewer), regardless of what fraction of the site that is.
    """

    threshold: float = 0.7
    min_pages: int = 3


def _site_hash() -> Column:
    """Return a hash of the page's host, or null if it has none."""
    host = extract_host(col("url"))
    return when(host != "", xxhash64(host)).alias("site")


def _iter_page_observations(page: Page) -> Iterator[tuple]:
    """Yield each node's style hash with its subtree's character count, and each distinct text hash with its own."""
    styles = defaultdict(list)
    chars = defaultdict(int)
    text_lengths = defaultdict(int)
    edges = {
        e: (e.node, e.parent.node if e.parent else _NO_PARENT)
        for e in page.elements
        if e.chars
    }
    for element, edge in edges.items():
        styles[edge] += element.child_labels
        chars[edge] += element.chars
    for element, text in page.blocks:
        # Strip digits so that texts differing only in dates or counters hash the same.
        text_lengths[
            edges[element],
            xxh3_64_intdigest(text.encode().translate(None, b"0123456789")) >> 1,
        ] += len(text)
    for edge, labels in styles.items():
        yield *edge, True, xxh3_64_intdigest(",".join(labels).encode()) >> 1, chars[
            edge
        ]
    for (edge, text_hash), length in text_lengths.items():
        yield *edge, False, text_hash, length


def _build_observation_batch(chunk: pa.RecordBatch) -> pa.RecordBatch:
    pages = zip(chunk["site"].to_pylist(), map(parse_page, chunk["text"].to_pylist()))
    return rows_to_batch(
        ((site, *row) for site, page in pages for row in _iter_page_observations(page)),
        _OBSERVATION_SCHEMA,
    )


def _aggregate_shared_nodes(pages: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the nodes shared by enough of a site's pages, with entropy-based scores that exclude descendants."""
    pages_with_host = pages.select(
        _site_hash(), make_valid_utf8("html").alias("text")
    ).filter(col("site").isNotNull())
    is_style = col("is_style")
    page_freq = col("seen_on")
    avg_length = when(~is_style, col("chars") / page_freq).otherwise(0)
    # Entropy of a text's distribution over pages. Dividing the text's length by its perplexity distinguishes rotating
    # texts from unique ones as soon as they repeat.
    text_entropy = ln(page_freq)
    nodes = (
        map_chunks(pages_with_host, _build_observation_batch, _OBSERVATION_SCHEMA)
        .groupBy("site", "node", "parent", "is_style", "value")
        .agg(count("*").alias("seen_on"), F.sum("chars").alias("chars"))
        .groupBy("site", "node", "parent")
        .agg(
            F.sum(when(is_style, page_freq)).alias("pages"),
            count_if(is_style).alias("styles"),
            F.sum(when(is_style, page_freq * ln(page_freq))).alias("style_sameness"),
            F.sum(when(is_style, col("chars"))).alias("chars"),
            F.sum(when(~is_style, col("chars")).otherwise(0)).alias("own_chars"),
            F.sum(avg_length).alias("distinct_chars"),
            F.sum(avg_length * exp(-text_entropy)).alias("novel_chars"),
        )
    )
    nodes = stage(nodes.filter(col("pages") > 1))
    sites = nodes.filter(col("node") == ROOT).select(
        "site", col("pages").alias("site_pages")
    )
    node_pages = col("pages")
    site_pages = col("site_pages")
    is_common = node_pages >= least(lit(rules.min_pages), site_pages)
    presentation = 1 - col("style_sameness") / (node_pages * ln(node_pages))
    # Normalized to 0 if every text occurs on all pages, and 1 if each occurs on only one.
    content = coalesce(
        (site_pages * try_divide("novel_chars", "distinct_chars") - 1)
        / (site_pages - 1),
        lit(0),
    )
    # Round so that floating-point summation order cannot affect ties.
    scores = {"presentation": F.round(presentation, 9), "content": F.round(content, 9)}
    return (
        salted_join(nodes, sites, ["site"], spread_by=["node"])
        .filter(is_common)
        .withColumns(scores)
    )


def _sum_over_children(nodes: DataFrame, value: Column) -> DataFrame:
    """Sum `value` over `nodes` by parent, returning a `total` for each parent node."""
    children = nodes.filter(col("parent") != _NO_PARENT)
    return children.groupBy("site", col("parent").alias("node")).agg(
        F.sum(value).alias("total")
    )


def _with_node_weights(nodes: DataFrame) -> DataFrame:
    """Add each node's own `weight` (importance times characters) and the fraction `inherited` from its descendants."""
    chars = col("chars")
    own_chars = col("own_chars")
    # Text in subtrees that occur on too few pages to be in the tree counts as entirely page-specific.
    rare_chars = chars - own_chars - coalesce("total", lit(0))
    inherited = when(chars > own_chars, F.pow(lit(_ATTENUATION), "styles")).otherwise(
        1.0
    )
    weight = (1 - inherited) * chars * col("presentation") + inherited * (
        own_chars * col("content") + rare_chars
    )
    new_cols = {"rare_chars": rare_chars, "inherited": inherited, "weight": weight}
    return (
        nodes.join(_sum_over_children(nodes, chars), _NODE_KEY, "left")
        .withColumns(new_cols)
        .drop("total")
    )


def _iter_ancestor_jumps(nodes: DataFrame) -> Iterator[DataFrame]:
    """Yield each node's `ancestor` 1, 2, 4, ... levels up (pointer jumping), multiplying `inherited` along the path."""
    jump = nodes.filter(col("parent") != _NO_PARENT).select(
        *_NODE_KEY, col("parent").alias("ancestor"), "inherited"
    )
    yield jump
    while not (pending := jump.filter(col("ancestor") != ROOT)).isEmpty():
        next_hop = jump.toDF("site", "ancestor", "further", "passed_on")
        doubled = salted_join(
            pending, next_hop, ["site", "ancestor"], spread_by=["node"]
        )
        inherited = (col("inherited") * col("passed_on")).alias("inherited")
        jump = stage(
            doubled.select(*_NODE_KEY, col("further").alias("ancestor"), inherited)
        )
        yield jump


def _sum_over_descendants(
    nodes: DataFrame, value: Column, jumps: Sequence[DataFrame], share: Column
) -> DataFrame:
    """Sum `value` over `nodes` into a `total` for each ancestor, scaling by `share` at each jump.

    Each jump doubles the number of levels covered, so the number of joins is logarithmic in tree depth.
    """
    totals = _sum_over_children(nodes, value)
    propagated = struct(
        col("ancestor").alias("node"), (share * col("total")).alias("total")
    )
    for jump in jumps:
        partial_sums = totals.join(jump, _NODE_KEY, "left").select(
            "site", inline(array(struct("node", "total"), propagated))
        )
        totals = (
            partial_sums.filter(col("node").isNotNull())
            .groupBy(*_NODE_KEY)
            .agg(F.sum("total").alias("total"))
        )
    return totals


def _compute_importance_cutoffs(nodes: DataFrame, threshold: float) -> DataFrame:
    """Compute each site's `cut_off`, below which a node is unimportant. It is 0 if the site's pages are duplicates."""
    own_text = struct(col("distinct_chars").alias("chars"), "content")
    rare_text = struct(
        col("rare_chars").cast("double").alias("chars"), lit(1.0).alias("content")
    )
    chars, content = col("chars"), col("content")
    main_content = F.min(struct(-F.round(chars * content, 6), content))["content"]
    has_variation = F.round(F.sum(chars * (content - _NEGLIGIBLE_IMPORTANCE)), 6) > 0
    texts = nodes.select("site", inline(array(own_text, rare_text)))
    return texts.groupBy("site").agg(
        when(has_variation, threshold * main_content).otherwise(0.0).alias("cut_off")
    )


def build_site_style_trees(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Build each `site`'s style tree: one row per `node`, with `parent`, `pages`, `importance` and a `noisy` flag."""
    nodes = stage(_with_node_weights(_aggregate_shared_nodes(pages, rules)))
    jumps = list(_iter_ancestor_jumps(nodes))

    descendant_weights = _sum_over_descendants(
        nodes, col("weight"), jumps, share=col("inherited")
    )
    weight = col("weight") + col("inherited") * coalesce("total", lit(0))
    with_cutoffs = salted_join(
        nodes,
        _compute_importance_cutoffs(nodes, rules.threshold),
        ["site"],
        spread_by=["node"],
    )
    importance = F.round(weight / col("chars"), 9)
    scored = stage(
        with_cutoffs.join(descendant_weights, _NODE_KEY, "left")
        .withColumn("importance", importance)
        .drop("total")
    )

    has_rare_text = col("rare_chars") > _NEGLIGIBLE_IMPORTANCE * col("chars")
    is_important = (greatest("importance", "content") >= col("cut_off")) | has_rare_text
    important_counts = _sum_over_descendants(
        scored.filter(is_important), lit(1), jumps, share=lit(1)
    )
    is_noisy = (~is_important & col("total").isNull()).alias("noisy")
    return scored.join(important_counts, _NODE_KEY, "left").select(
        *_NODE_KEY, "parent", "pages", "importance", is_noisy
    )


def _prune_boilerplate(chunk: pa.RecordBatch) -> Iterator[tuple[str, int]]:
    for html, noisy_nodes in zip(chunk["text"].to_pylist(), chunk["noisy"].to_pylist()):
        text = "\n\n".join(
            extract_main_blocks(parse_page(html), frozenset(noisy_nodes or ()))
        )
        yield text, len(text)


def _build_page_node_batch(chunk: pa.RecordBatch) -> pa.RecordBatch:
    pages = zip(
        chunk["site"].to_pylist(),
        chunk["page"].to_pylist(),
        map(parse_page, chunk["text"].to_pylist()),
    )
    nodes = (
        (site, digest, node)
        for site, digest, page in pages
        for node in {e.node for e in page.elements}
    )
    return rows_to_batch(nodes, _PAGE_NODE_SCHEMA)


def _join_templates(
    rows: DataFrame, templates: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join each page's `row` to its template.

    The templates of a whole crawl are too large to broadcast. Instead, pages with a hot key or a null site are
    salted, and the template is replicated for each salt.
    """
    row_schema = rows.schema["row"].dataType
    salt_cols = [
        col("row")[field.name]
        for field in row_schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    return salted_join(
        rows, stage(templates), join_keys, salt_cols, how="left", min_part_rows=1
    )


def _with_page_noisy_nodes(rows: DataFrame, noisy_nodes: DataFrame) -> DataFrame:
    """Attach to each page's `row` only the site's `noisy` nodes that occur on that page. Requires an extra parse."""
    html = make_valid_utf8("row.html")
    rows = stage(rows.withColumn("page", unhex(sha2(html, 256))))
    nodes = stage(
        map_chunks(
            rows.select("site", "page", html.alias("text")),
            _build_page_node_batch,
            _PAGE_NODE_SCHEMA,
        ).distinct()
    )
    matched = salted_join(nodes, noisy_nodes, _NODE_KEY, spread_by=["page"])
    return _join_templates(
        rows,
        matched.groupBy("site", "page").agg(collect_list("node").alias("noisy")),
        ["site", "page"],
    )


def _with_templates(
    pages: DataFrame, noisy_nodes: DataFrame, handed_nodes: int
) -> DataFrame:
    """Return each page as a `row` struct, with a list that covers its `noisy` nodes and does not grow with the site."""
    rows = pages.select(_site_hash(), struct("*").alias("row"))
    node_list = collect_list("node").alias("noisy")
    large_sites = (
        noisy_nodes.groupBy("site")
        .agg((count("*") > handed_nodes).alias("is_large"))
        .filter("is_large")
    )
    if large_sites.isEmpty():
        return _join_templates(
            rows, noisy_nodes.groupBy("site").agg(node_list), ["site"]
        ).select("row", "noisy")

    small_templates = (
        noisy_nodes.join(large_sites, "site", "left_anti")
        .groupBy("site")
        .agg(node_list)
    )
    joined = _join_templates(
        rows,
        small_templates.unionByName(large_sites, allowMissingColumns=True),
        ["site"],
    )
    inlined = joined.filter(col("is_large").isNull()).select("row", "noisy")
    return inlined.union(
        _with_page_noisy_nodes(
            joined.filter("is_large").select("site", "row"), noisy_nodes
        ).select("row", "noisy")
    )


def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    handed_nodes: int = MAX_INLINE_NODES,
) -> DataFrame:
    """Add the main `text` extracted from each page's full `html`, and its `n_chars`. Sites are keyed by `url` host.

    Character references are decoded, whitespace in a block collapses to one space, and blocks are joined by a blank
    line. Null or empty HTML yields an empty text. A page that has no host, is its host's only page, or is on a site of
    duplicates is pruned using only its own markup (see `pruning`). Duplicate rows count as pages and get the same text.
    `handed_nodes` only selects the join strategy for templates and does not affect results.
    """
    noisy_nodes = stage(
        build_site_style_trees(pages, rules).filter("noisy").select(*_NODE_KEY)
    )
    joined = _with_templates(
        pages.drop(*_MAIN_TEXT_SCHEMA.names), noisy_nodes, handed_nodes
    )
    extracted = with_computed_columns(
        joined,
        _prune_boilerplate,
        _MAIN_TEXT_SCHEMA,
        text=make_valid_utf8("row.html"),
        noisy=col("noisy"),
    )
    return extracted.select("row.*", *_MAIN_TEXT_SCHEMA.names)
