"""Filter URLs with a per-host tree of path templates learned from labelled URLs.

Numbers and long ids in a path are normalized to ``{n}`` and ``{id}``. The tree is then built level
by level, for all hosts at once. Among the children of a node:

* those with too few labels, or whose bad-page rate doesn't differ significantly from that of their
  siblings, are merged into the wildcard ``*``, which also matches unseen segments;
* the others get separate branches, which are merged if their rates fall in the same band. A merged
  branch is named ``first|...`` after its first segment.

Merged branches pool their subtrees, and thus their label counts. A template is blocked based on its
*purity*: its bad-page rate smoothed towards the host's rate, which is in turn smoothed towards the
global rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    get,
    least,
    lit,
    nvl2,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from burstwatch.functions.addresses import lower_ascii
from burstwatch.functions.columns import is_true, let
from burstwatch.llm.documents import whole_text
from burstwatch.operators.hot_keys import null_safe_join, skew_aware_join
from burstwatch.sources.folders import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LONG_ID = r"(?<![0-9A-Za-z])[0-9A-Fa-f][0-9A-Fa-f-]{15,}+(?![0-9A-Za-z])"
_NODE_KEY = ["host", "template"]


class Rule(NamedTuple):
    """A fixed verdict for a host and its subdomains, applied to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for fitting and applying a template tree.

    Attributes:
        max_depth: Maximum path depth. Deeper segments are collapsed into a single ``**`` segment.
        min_labels: Minimum number of labelled URLs for a segment to get a separate branch.
        significance: Z-score that a branch's difference from its siblings must exceed.
        bands: Number of equal-width bins for bad-page rates between 0 and 1.
        smoothing: Weight of the prior (the host or global rate), as a pseudo-count of labels.
        reject_purity: Purity at or above which a template is blocked.
    """

    max_depth: int = 6
    min_labels: int = 5
    significance: float = 3.0
    bands: int = 5
    smoothing: float = 4.0
    reject_purity: float = 0.6


@dataclass(frozen=True, eq=False)
class TemplateTree:
    """The fitted template trees of all hosts, stored as DataFrames.

    Attributes:
        levels: One lookup table per level, mapping ``host``, ``template`` and ``segment`` to a
            ``branch``. Segments without an entry fall back to the wildcard.
        templates: The ``labelled`` and ``bad`` URL counts and the ``purity`` of each full template.
    """

    levels: tuple[DataFrame, ...]
    templates: DataFrame
    settings: TreeSettings

    @classmethod
    def fit(
        cls, labelled: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> TemplateTree:
        """Fit the tree on the ``url`` and ``is_bad`` columns, ignoring rows with a null label.

        Duplicate rows all count. URLs are pre-aggregated by host and path before any join.
        """
        with ScratchSpace() as scratch:
            paths = scratch.store(
                labelled.select(
                    _extract_host(), _split_path_segments(settings), "is_bad"
                )
                .groupBy("host", "segments")
                .agg(count("is_bad").alias("labelled"), count_if("is_bad").alias("bad"))
                .where(col("labelled") > 0)
                .withColumn("template", lit(""))
            )
            bad_rate = try_divide(F.sum("bad"), F.sum("labelled"))
            depth, global_rate = paths.agg(F.max(size("segments")), bad_rate).first()
            levels = []
            for level in range(depth or 0):
                levels.append(
                    materialize(_find_significant_branches(paths, level, settings))
                )
                paths = scratch.store(_extend_templates(paths, level, levels[level]))
            templates = materialize(
                _compute_purity(paths, global_rate or 0.0, settings.smoothing)
            )
        return cls(tuple(levels), templates, settings)

    def judge(self, df: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` per ``url``.

        The longest matching rule takes precedence, and block rules win ties. If no rule matches,
        the template determines the verdict. A template without labels is allowed and has a null
        purity. A URL that is null or lacks ``://`` gets an empty host and path. Existing columns
        with the same names as the added ones are overwritten.
        """
        urls = df.select(
            struct("*").alias("row"),
            _extract_host(),
            _extract_path(),
            _split_path_segments(self.settings),
        )
        paths = (
            urls.select("host", "segments").distinct().withColumn("template", lit(""))
        )
        for level, branches in enumerate(self.levels):
            paths = _extend_templates(paths, level, branches)
        wildcard_suffix = repeat(lit("/*"), size("segments") - len(self.levels))
        paths = paths.withColumn("template", concat("template", wildcard_suffix))
        paths = materialize(
            null_safe_join(
                paths, self.templates.select(*_NODE_KEY, "purity"), _NODE_KEY
            )
        )

        rule = _longest_matching_rule(rules)
        is_rejected = is_true(col("purity") >= self.settings.reject_purity)
        verdict = coalesce(rule["verdict"], when(is_rejected, BLOCK).otherwise(ALLOW))
        classified = skew_aware_join(urls, paths, ["host", "segments"])
        classified = classified.withColumns({"rule": rule["name"], "verdict": verdict})
        row = col("row")
        for name in ("host", "path", "rule", "verdict", "template", "purity"):
            row = row.withField(name, col(name))
        return classified.select(row.alias("row")).select("row.*")


def _extract_host() -> Column:
    return lower_ascii(regexp_extract(whole_text("url"), _HOST_AND_PATH, 1)).alias(
        "host"
    )


def _extract_path() -> Column:
    return regexp_extract(whole_text("url"), _HOST_AND_PATH, 2).alias("path")


def _split_path_segments(settings: TreeSettings) -> Column:
    def truncate_to_max_depth(parts: Column) -> Column:
        truncated = F.slice(parts, 2, settings.max_depth)
        exceeds_max_depth = size(parts) > settings.max_depth + 1
        return when(exceeds_max_depth, array_append(truncated, "**")).otherwise(
            truncated
        )

    normalized = regexp_replace(
        regexp_replace(_extract_path(), _LONG_ID, "{id}"), "[0-9]+", "{n}"
    )
    escaped = replace(normalized, lit("*"), lit("%2A"))
    return let(split(escaped, "/"), truncate_to_max_depth).alias("segments")


def _sum_label_counts(
    labelled_alias: str = "labelled", bad_alias: str = "bad"
) -> list[Column]:
    return [F.sum("labelled").alias(labelled_alias), F.sum("bad").alias(bad_alias)]


def _find_significant_branches(
    paths: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Return the branch of each child that differs from its siblings (two-proportion z-test)."""
    children = (
        paths.where(size("segments") > level)
        .groupBy(*_NODE_KEY, get("segments", level).alias("segment"))
        .agg(*_sum_label_counts())
    )
    parents = children.groupBy(*_NODE_KEY).agg(
        *_sum_label_counts("all_labelled", "all_bad")
    )
    bad_rate = expr("bad / labelled")
    pooled_rate = expr("all_bad / all_labelled")
    variance = pooled_rate * (1 - pooled_rate) * expr("1 / labelled - 1 / all_labelled")
    significant = (
        null_safe_join(
            children.where(col("labelled") >= settings.min_labels), parents, _NODE_KEY
        )
        .where(F.abs(bad_rate - pooled_rate) > settings.significance * sqrt(variance))
        .withColumn(
            "band", least(floor(bad_rate * settings.bands), lit(settings.bands - 1))
        )
    )
    branch_name = concat(F.min("segment"), when(count("*") > 1, "|...").otherwise(""))
    branches = significant.groupBy(*_NODE_KEY, "band").agg(branch_name.alias("branch"))
    return null_safe_join(significant, branches, [*_NODE_KEY, "band"]).select(
        *_NODE_KEY, "segment", "branch"
    )


def _extend_templates(paths: DataFrame, level: int, branches: DataFrame) -> DataFrame:
    """Extend each path's template with the branch that matches its segment at this level."""
    extended_template = concat("template", lit("/"), coalesce("branch", lit("*")))
    return (
        paths.withColumn("segment", get("segments", level))
        .join(branches, [*_NODE_KEY, "segment"], "left")
        .withColumn("template", nvl2("segment", extended_template, "template"))
        .drop("segment", "branch")
    )


def _compute_purity(
    paths: DataFrame, global_rate: float, smoothing: float
) -> DataFrame:
    def smooth_rate(prior: Column) -> Column:
        return (col("bad") + smoothing * prior) / (col("labelled") + smoothing)

    templates = paths.groupBy(*_NODE_KEY).agg(*_sum_label_counts())
    hosts = templates.groupBy("host").agg(*_sum_label_counts())
    hosts = hosts.select("host", smooth_rate(lit(global_rate)).alias("host_share"))
    with_host_rate = null_safe_join(templates, hosts, ["host"])
    return with_host_rate.withColumn("purity", smooth_rate(col("host_share"))).drop(
        "host_share"
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest match's ``name`` and ``verdict``, or null. Meant for small rule lists."""
    dotted_host = concat(lit("."), "host")
    cases = [
        when(
            dotted_host.endswith(f".{host}") & col("path").startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return coalesce(*cases, lit(None).cast("struct<name:string,verdict:string>"))
