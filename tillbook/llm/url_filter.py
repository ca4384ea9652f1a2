"""URL filtering by allow and block rules, falling back to a decision tree of path templates per host.

Paths are normalized into *shapes*, with placeholders for numbers and ids, and infrequent segments become
the wildcard ``*``. A node then splits at the first segment, at any depth, where the labels of some branch
differ significantly from the rest: into branches with a higher bad rate, a lower bad rate, and the others.
Each child is tested again, so branches that do not differ from each other stay merged, as ``{any}``.
The trees of all hosts are built in the same loop, and a node that cannot split becomes a leaf. A node's
*purity* is its rate of bad labels smoothed towards its parent's, and its templates are blocked if that is high.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    translate,
    try_divide,
    when,
)

from tillbook.llm.corpus import ShuffleCleanupStaging, materialize_result
from tillbook.operators.groups import union_all
from tillbook.operators.lookup import salted_left_join
from tillbook.storage.scratch import Staging

ALLOW, BLOCK = "allow", "block"

_COUNT_COLUMNS = ("n_pages", "n_labelled", "n_bad")
_NODE_KEY = ["host", "node"]
_BRANCH_KEY = [*_NODE_KEY, "place", "branch"]
_HEX_ID = r"(?i)(?<![0-9a-z-])(?=[a-f-]*+\d)(?=[\d-]*+[a-f])[0-9a-f-]{8,}+(?![0-9a-z-])"


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for learning the template tree.

    A segment stays literal if at least ``min_pages`` pages share it within a node. A branch is split off if
    its rate of bad labels is at least ``min_z`` standard errors from its siblings'. The parent's purity is a
    prior with a weight of ``smoothing`` labels, and templates with ``reject_purity`` or higher are blocked.
    """

    min_pages: int = 5
    min_z: float = 3.0
    smoothing: float = 5.0
    reject_purity: float = 0.7


DEFAULT_TREE_CONFIG = TemplateTreeConfig()


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. The host runs from the first ``://`` to ``/``, ``?`` or ``#``."""
    parts = (
        regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(next(parts), ascii_uppercase, ascii_lowercase), next(parts)


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule. Block rules take precedence in a tie."""
    host, path = col("host"), col("path")
    best_match = when(lit(False), array(lit("")))
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        best_match = best_match.when(
            matches, lit([rule.host + rule.path, rule.verdict])
        )
    return best_match


def _path_shape(path: Column) -> Column:
    """Replace hex ids and numbers in the path with placeholders. Literal braces and asterisks are percent-encoded."""
    for char in "*{}":
        path = replace(path, lit(char), lit(f"%{ord(char):X}"))
    return regexp_replace(regexp_replace(path, _HEX_ID, "{id}"), r"\d+", "{n}")


def _aggregate_counts(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column, prefix: str = ""
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS), *extra_aggs
    )


def _with_node_stats(
    staging: Staging, shapes: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Add the node-level counts to each shape, and replace the parent's ``purity`` with the node's."""
    nodes = _aggregate_counts(
        shapes, _NODE_KEY, F.max("purity").alias("purity"), prefix="node_"
    )
    smoothed = (col("node_n_bad") + config.smoothing * col("purity")) / (
        col("node_n_labelled") + config.smoothing
    )
    return staging.write(
        salted_left_join(
            shapes.drop("purity"), nodes.withColumn("purity", smoothed), _NODE_KEY
        )
    )


def _explode_branches(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Explode shapes into one ``branch`` per 1-based segment position ``place``. An empty branch marks the path's end."""
    segments = array_append(regexp_extract_all("shape", lit("/[^/]*"), 0), "")
    exploded = shapes.select("*", posexplode(segments).alias("place", "branch")).drop(
        "shape"
    )
    exploded = exploded.withColumn("place", col("place") + 1)
    support = exploded.groupBy(*_BRANCH_KEY).agg(F.sum("n_pages").alias("support"))
    is_literal = (col("support") >= config.min_pages) | (col("branch") == "")
    generalised = when(is_literal, col("branch")).otherwise("/*")
    return (
        salted_left_join(exploded, support, _BRANCH_KEY)
        .withColumn("branch", generalised)
        .drop("support")
    )


def _split_side(config: TemplateTreeConfig) -> Column:
    """Run a two-proportion z-test of a branch against the rest of its node: ``+``, ``-``, or null if not significant."""
    n_branch = col("n_labelled")
    n_node = col("node_n_labelled")
    bad_rate = try_divide("node_n_bad", n_node)
    excess = col("n_bad") - n_branch * bad_rate
    variance = n_branch * bad_rate * (1 - bad_rate) * (1 - try_divide(n_branch, n_node))
    is_significant = (variance > 0) & (excess * excess >= config.min_z**2 * variance)
    return when(is_significant, when(excess > 0, "+").otherwise("-"))


def _assign_leaf_nodes(
    staging: Staging, shapes: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Assign each shape to its leaf node. Each iteration makes one split in every node that can still be split."""
    leaves = []
    is_mixed = expr("node_n_bad BETWEEN 1 AND node_n_labelled - 1")
    while True:
        shapes = _with_node_stats(staging, shapes, config)
        branches = staging.write(_explode_branches(shapes.filter(is_mixed), config))
        branch_counts = _aggregate_counts(
            branches, [*_BRANCH_KEY, "node_n_labelled", "node_n_bad"]
        )
        significant_branches = staging.write(
            branch_counts.select(
                *_BRANCH_KEY, _split_side(config).alias("side")
            ).dropna()
        )
        if significant_branches.isEmpty():
            return union_all(*leaves, shapes)
        splits = significant_branches.groupBy(*_NODE_KEY).agg(
            F.min("place").alias("place")
        )
        sides = (
            salted_left_join(branches, significant_branches, _BRANCH_KEY)
            .select("shape_no", "place", "side")
            .dropna()
        )
        with_splits = staging.write(
            salted_left_join(shapes, splits, _NODE_KEY).join(
                sides, ["shape_no", "place"], "left"
            )
        )
        leaves.append(with_splits.filter(isnull("place")).select(*shapes.columns))
        child_node = concat("node", "place", coalesce("side", lit("=")))
        active_shapes = with_splits.filter(isnotnull("place")).withColumn(
            "node", child_node
        )
        shapes = active_shapes.select(
            *_NODE_KEY, "shape", "shape_no", *_COUNT_COLUMNS, "purity"
        )


def _with_template(leaves: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Add ``template``: the segments shared by a node's shapes of the same length, with ``{any}`` where they differ."""
    leaves = leaves.withColumn("length", regexp_count("shape", lit("/")))
    template_key = [*_NODE_KEY, "length"]
    segment = when(F.min("branch") == F.max("branch"), F.min("branch")).otherwise(
        "/{any}"
    )
    segments = (
        _explode_branches(leaves, config)
        .groupBy(*template_key, "place")
        .agg(segment.alias("name"))
    )
    template = array_join(sort_array(collect_list(struct("place", "name")))["name"], "")
    return salted_left_join(
        leaves,
        segments.groupBy(*template_key).agg(template.alias("template")),
        template_key,
    )


def _learn_templates(urls: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the ``template``, ``node`` and ``purity`` of each distinct host and shape."""
    shape_counts = urls.groupBy("host", "shape").agg(
        count("*").alias("n_pages"),
        count("bad").alias("n_labelled"),
        count_if("bad").alias("n_bad"),
    )
    with ShuffleCleanupStaging(urls.sparkSession) as staging:
        shapes = staging.write(
            shape_counts.withColumn("shape_no", monotonically_increasing_id())
        )
        (global_bad_rate,) = shapes.agg(
            try_divide(F.sum("n_bad"), F.sum("n_labelled") + config.smoothing)
        ).first()
        leaves = _assign_leaf_nodes(
            staging,
            shapes.withColumns(
                {"node": lit(""), "purity": lit(global_bad_rate or 0.0)}
            ),
            config,
        )
        return materialize_result(
            _with_template(staging.write(leaves), config).select(
                "host", "shape", "template", "node", "purity"
            )
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: TemplateTreeConfig = DEFAULT_TREE_CONFIG,
) -> DataFrame:
    """Classify URLs, returning one row per page: ``page_id, host, path, rule, verdict, template, node, purity``.

    ``pages`` needs ``page_id``, ``url`` and the label ``bad``, which is null for unlabelled pages;
    other columns are ignored. The verdict comes from the longest matching rule, falling back to the
    template. URLs that are null or have no ``://`` get an empty host and path, and are classified as
    one group. Without labels no template is blocked. Duplicate rows are each counted and returned.
    Paths are never truncated, and empty input gives no rows. ``node`` lists the splits that lead to
    the page: the segment's position, then ``+`` for a higher bad rate, ``-`` for a lower one or ``=``.
    """
    host, path = parse_host_and_path(col("url"))
    urls = pages.select(
        "page_id", host.alias("host"), path.alias("path"), col("bad").cast("boolean")
    )
    urls = materialize_result(urls.withColumn("shape", _path_shape(col("path"))))
    with_templates = salted_left_join(
        urls, _learn_templates(urls, config), ["host", "shape"]
    )
    rule = _best_matching_rule(rules)
    template_verdict = when(col("purity") >= config.reject_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce(rule[1], template_verdict).alias("verdict")
    return with_templates.select(
        "page_id",
        "host",
        "path",
        rule[0].alias("rule"),
        verdict,
        "template",
        "node",
        "purity",
    )
