"""URL filtering with explicit rules and a learned path template tree, using only SQL functions.

The tree is built per host, one path level at a time, from counts of distinct paths:

1. Replace ID-like segments, and segments with low support at their position, with a wildcard.
2. Merge sibling branches whose labels don't differ significantly, pooling their label counts.
3. Reject a template if its smoothed bad-label rate is high.

Every step is an aggregation or a salted lookup, so the input can be arbitrarily skewed by host.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tripstar.llm.rows import pack_columns, unpack_columns
from tripstar.operators.lookup import lookup
from tripstar.scratch import materialize, materialize_and_measure, temporary_tables

ALLOW, BLOCK = "allow", "block"

_WILDCARD, _DEEPER = "*", "**"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Numbers, dates and hexadecimal IDs, with or without a file extension.
_VARIABLE_SEGMENT_PATTERN = (
    r"^(?:[0-9][0-9_-]*+|(?=[^0-9]*+[0-9])[0-9a-fA-F-]{8,}+)(?:\.\w{1,5})?\z"
)
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains with path prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeParams:
    """Parameters for learning and classifying path templates.

    :param min_support: segments with fewer URLs than this are replaced with a wildcard.
    :param max_depth: if set, all segments beyond this depth collapse into one ``**`` wildcard.
    :param critical_z: critical value of the two-proportion z-test used to compare branches.
    :param prior_labels: pseudo-count for smoothing purity towards the overall bad-label rate.
    :param reject_purity: purity (smoothed bad-label rate) above which a template is blocked.
    """

    min_support: int = 5
    max_depth: int | None = None
    critical_z: float = 1.96
    prior_labels: float = 4.0
    reject_purity: float = 0.6


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    params: TemplateTreeParams = TemplateTreeParams(),
) -> DataFrame:
    """Classify each ``url`` as allowed or blocked.

    Adds ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the
    template's verdict applies; unlabelled templates are allowed. A URL that is null or has no
    ``://`` has an empty host and path. Duplicate rows are each counted and classified.

    :param is_bad: whether a page is labelled as unwanted; null for unlabelled pages.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}.")
    url = col("url")
    rows = pack_columns(
        pages, host=url_host(url), path=url_path(url), bad=is_bad.cast("boolean")
    )
    rows = rows.withColumn("shape", _normalize_path(col("path"), params.max_depth))
    templates = _learn_templates(rows.select("host", "shape", "bad"), params)
    salt_columns = [
        f"row.{name}" for name in ("page_id", "url") if name in pages.columns
    ]
    classified = lookup(rows, templates, ["host", "shape"], spread_by=salt_columns)

    template_verdict = when(col("rejected"), BLOCK).otherwise(ALLOW)
    return unpack_columns(
        classified.withColumn(
            "fitting", _match_longest_rule(rules, col("host"), col("path"))
        ),
        host=col("host"),
        path=col("path"),
        rule=col("fitting.rule"),
        template=col("template"),
        purity=col("purity"),
        verdict=coalesce("fitting.verdict", template_verdict),
    )


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    cases = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _normalize_path(path: Column, max_depth: int | None) -> Column:
    """Split a path into segments and replace ID-like segments with wildcards."""
    segments = regexp_extract_all(path, lit("[^/]+"), 0)
    if max_depth is not None:
        segments = transform(
            F.slice(segments, 1, max_depth + 1),
            lambda segment, level: when(level == max_depth, _DEEPER).otherwise(segment),
        )
    return transform(
        segments,
        lambda segment: when(
            segment.rlike(_VARIABLE_SEGMENT_PATTERN), _WILDCARD
        ).otherwise(segment),
    )


def _learn_templates(rows: DataFrame, params: TemplateTreeParams) -> DataFrame:
    """Return ``template``, ``purity`` and ``rejected`` for each ``host`` and ``shape``."""
    with temporary_tables(rows.sparkSession) as persist_result:
        path_counts = rows.groupBy("host", "shape").agg(
            count("*").alias("urls"),
            count("bad").alias("labelled"),
            count_if("bad").alias("bad"),
        )
        paths = materialize(
            path_counts.withColumns({"template": lit(""), "rest": col("shape")})
        )
        depth, num_labelled, num_bad = paths.agg(
            F.max(size("shape")), *_sum_columns("labelled", "bad")
        ).first()
        while depth:
            paths, depth = materialize_and_measure(
                _grow_level(paths, params), F.max(size("rest"))
            )
            if depth > 1:
                compressed = _compress_paths(paths, params.min_support)
                paths, depth = materialize_and_measure(compressed, F.max(size("rest")))
        paths = paths.drop("rest")

        overall_bad_rate = ((num_bad or 0) + 1) / ((num_labelled or 0) + 2)
        prior_weight = params.prior_labels
        purity = (col("bad") + prior_weight * overall_bad_rate) / (
            col("labelled") + prior_weight
        )
        is_rejected = (col("labelled") > 0) & (purity > params.reject_purity)
        template_counts = paths.groupBy("host", "template").agg(
            *_sum_columns("labelled", "bad")
        )
        classified = template_counts.withColumns(
            {"purity": purity, "rejected": is_rejected}
        ).drop(*_COUNT_COLUMNS)
        path_templates = lookup(
            paths.drop(*_COUNT_COLUMNS),
            classified,
            ["host", "template"],
            spread_by="shape",
        )
        return persist_result(
            path_templates.replace("", "/", "template").hint("rebalance")
        )


def _compress_paths(paths: DataFrame, min_support: int) -> DataFrame:
    """Extend templates through consecutive levels that need no branching decision, in one step.

    Appends the common prefix of all paths below a node. If the node has fewer than ``min_support``
    URLs, appends all remaining segments as wildcards instead.
    """
    node_key = ["host", "template"]
    remaining = col("rest")
    segments_equal = zip_with(
        F.min(remaining), F.max(remaining), lambda first, last: first.eqNullSafe(last)
    )
    paths_by_node = paths.filter(size(remaining) > 0).groupBy(*node_key)
    node_stats = paths_by_node.agg(
        (array_position(array_append(segments_equal, False), False) - 1)
        .cast("int")
        .alias("shared"),
        (F.sum("urls") >= min_support).alias("supported"),
    )
    has_support = col("supported")
    next_segments = when(has_support, F.slice(remaining, 1, "shared")).otherwise(
        transform(remaining, _mask_segment)
    )
    paths_with_stats = lookup(
        paths, materialize(node_stats), node_key, spread_by="shape"
    )
    return _extend_templates(paths_with_stats, next_segments).drop(
        "shared", "supported"
    )


def _extend_templates(paths: DataFrame, segments: Column) -> DataFrame:
    """Append ``segments`` to each ``template`` and drop as many from the start of ``rest``."""
    remaining = F.slice("rest", size(segments) + 1, size("rest"))
    return paths.withColumns(
        {"template": concat_ws("/", "template", segments), "rest": remaining}
    )


def _mask_segment(segment: Column) -> Column:
    return when(segment == _DEEPER, _DEEPER).when(segment.isNotNull(), _WILDCARD)


def _grow_level(paths: DataFrame, params: TemplateTreeParams) -> DataFrame:
    """Extend each path's template by one level."""
    node_key = ["host", "template"]
    segment = col("segment")
    paths = paths.withColumn("segment", get("rest", 0))
    segment_counts = (
        paths.filter(segment != _WILDCARD)
        .groupBy(*node_key, "segment")
        .agg(*_sum_columns(*_COUNT_COLUMNS))
    )
    branches = materialize(segment_counts.filter(col("urls") >= params.min_support))
    branch_names = _merge_siblings(branches, params.critical_z)

    named_paths = lookup(paths, branch_names, [*node_key, "segment"], spread_by="shape")
    return _extend_templates(
        named_paths, array(coalesce("name", _mask_segment(segment)))
    ).drop("segment", "name")


def _merge_siblings(branches: DataFrame, critical_z: float) -> DataFrame:
    """Merge similar sibling branches and return the canonical ``name`` of each branch.

    A node's dominant branch (``trunk``) is the one with the most labels. Siblings with a similar
    bad-label rate are merged under its name. This repeats on the remaining siblings until all are
    assigned. Unlabelled branches are never merged.
    """
    node_key = ["host", "template"]
    segment = col("segment")
    is_unassigned = col("name").isNull()
    dominant_branch = F.max(struct("labelled", "urls", "segment", "bad")).alias("trunk")
    keeps_name = (col("labelled") == 0) | (segment == col("trunk.segment"))
    canonical_name = when(keeps_name, segment).when(
        _matches_dominant_branch(critical_z), col("trunk.segment")
    )
    name_mappings = []
    while True:
        with_dominant = lookup(
            branches,
            branches.groupBy(*node_key).agg(dominant_branch),
            node_key,
            spread_by="segment",
        )
        assignments = with_dominant.withColumn("name", canonical_name).drop("trunk")
        assignments, num_unassigned = materialize_and_measure(
            assignments, count_if(is_unassigned)
        )
        name_mappings.append(
            assignments.filter(~is_unassigned).select(*node_key, "segment", "name")
        )
        if not num_unassigned:
            return reduce(DataFrame.union, name_mappings)
        branches = assignments.filter(is_unassigned).drop("name")


def _matches_dominant_branch(critical_z: float) -> Column:
    """Return whether a two-proportion z-test finds no significant difference from ``trunk``.

    The result is null if either branch has no labels.
    """
    n_branch = nullif("labelled", lit(0))
    n_dominant = nullif("trunk.labelled", lit(0))
    pooled_rate = (col("bad") + col("trunk.bad")) / (n_branch + n_dominant)
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_dominant))
    return (
        F.abs(col("bad") / n_branch - col("trunk.bad") / n_dominant)
        <= critical_z * std_error
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
