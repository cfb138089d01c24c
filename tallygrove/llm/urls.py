"""Filter URLs with explicit rules and a learned tree of path templates, using only DataFrame functions.

Each host's paths are generalized from the root down. At every level, variable segments become
wildcards, and branches with statistically similar labels are merged to pool their label counts.
Every step is a grouped count, so a host's URLs are never collected in one task.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    nvl,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from tallygrove.llm.tables import (
    Materializer,
    join_results,
    scratch_tables,
    sized_materializer,
)
from tallygrove.sources.storage import materialize

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches hashes and UUIDs, falling back to any run of digits.
VARIABLE_PART_PATTERN = r"(?i)\b(?=[a-f-]{0,64}[0-9])[0-9a-f][0-9a-f-]{15,63}\b|[0-9]+"
COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """An `allow` or `block` rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError("A rule's verdict is allow or block")


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates.

    A segment with fewer than `min_urls` URLs below it is treated as variable. Branches with at least
    `min_labels` labels are merged unless their bad URL rates differ by more than `z_score` standard
    errors. Path depth is unlimited. A template with at least `min_labels` labels is rejected if its
    bad URL rate, after adding `smoothing` pseudo-counts at its host's rate, is at least `max_purity`.
    """

    min_urls: int = 5
    min_labels: int = 5
    z_score: float = 1.96
    smoothing: float = 4.0
    max_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    examples: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add or replace `host`, `path`, `rule`, `verdict`, `template` and `purity` based on each row's `url`.

    `examples` holds labelled URLs as (url, bad); null labels are ignored. The longest matching rule
    applies, with `block` taking precedence on ties. If no rule matches, the URL is blocked when its
    template is rejected. In a template, `*` is a wildcard and `~news` is `news` plus the siblings
    merged into it.

    All rows are preserved, including duplicates. A URL that is null or lacks `://` gets an empty
    host and path and is allowed. If there are no examples, no template is rejected.
    """
    with scratch_tables(pages.sparkSession, "url-templates") as keep:
        observed = pages.select(
            _masked_url_segments().alias("key"), lit(1).alias("urls"), lit(0), lit(0)
        )
        labelled = examples.filter("bad IS NOT NULL").select(
            _masked_url_segments(), lit(0), lit(1), expr("INT(bad)")
        )
        path_counts = keep(
            _sum_counts(observed.union(labelled).toDF("key", *COUNT_COLUMNS), "key")
        )
        keep = sized_materializer(keep, path_counts.count())
        paths = _with_templates(path_counts, settings, keep)
        scored = paths.select("key", "host", "template").join(
            _compute_purities(paths, settings, keep), ["host", "template"]
        )
        scored = materialize(scored)

    host, path = _parse_host_and_path()
    parsed = pages.withColumns({"host": host, "path": path, "rule": lit(None)})
    template_verdict = when(scored["rejected"], "block").otherwise("allow")
    classified = join_results(
        parsed,
        scored,
        _masked_url_segments(),
        verdict=template_verdict,
        template=scored["template"],
        purity=scored["purity"],
    )
    with_rule = classified.withColumn("rule", _longest_matching_rule(rules))
    return with_rule.withColumns(
        {"rule": col("rule.name"), "verdict": nvl("rule.verdict", "verdict")}
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(nvl("url", lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            reverse=True,
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _masked_url_segments() -> Column:
    """Return a URL's host and path segments, with hashes, UUIDs and numbers in the path masked as `*`."""
    host, path = _parse_host_and_path()
    segments = array_remove(
        split(regexp_replace(path, VARIABLE_PART_PATTERN, "*"), "/"), ""
    )
    return struct(host.alias("host"), segments.alias("segments"))


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in COUNT_COLUMNS)
    )


def _with_templates(
    path_counts: DataFrame, settings: TreeSettings, keep: Materializer
) -> DataFrame:
    """Build each path's `template` by consuming the segments in `rest`. Completed paths skip later iterations."""
    paths = path_counts.selectExpr(
        "*", "key.host", "'' AS template", "key.segments AS rest"
    )
    completed = []
    for step in cycle([_extend_templates, _skip_to_branch_point]):
        completed.append(paths.filter("size(rest) = 0"))
        paths = paths.filter("size(rest) > 0")
        if paths.isEmpty():
            return reduce(DataFrame.unionByName, completed)
        paths = keep(step(paths, settings, keep))


def _skip_to_branch_point(
    paths: DataFrame, settings: TreeSettings, keep: Materializer
) -> DataFrame:
    """Consume non-branching segments in one step, so iterations scale with branch points rather than path length.

    In a branch with too few URLs, all segments become wildcards. Otherwise, the common prefix is kept as is.
    """
    parent_keys = ["host", "template"]
    is_sparse = greatest(F.sum("urls"), F.sum("labelled")) < settings.min_urls
    prefix_length = expr(
        "INT(array_position(zip_with(min(rest), max(rest), (a, b) -> a <=> b) || array(false), false)) - 1"
    )
    branches = keep(
        paths.groupBy(*parent_keys).agg(
            is_sparse.alias("thin"), prefix_length.alias("shared")
        )
    )
    consumed_segments = (
        "if(thin, array_repeat('*', size(rest)), slice(rest, 1, shared))"
    )
    updated_columns = {
        "template": expr(f"concat_ws('/', template, {consumed_segments})"),
        "rest": expr("slice(rest, shared + 1, if(thin, 0, size(rest)))"),
    }
    return (
        paths.join(branches, parent_keys)
        .withColumns(updated_columns)
        .select(*paths.columns)
    )


def _extend_templates(
    paths: DataFrame, settings: TreeSettings, keep: Materializer
) -> DataFrame:
    """Extend the template of every path by one segment."""
    parent_keys = ["host", "template"]
    child_keys = [*parent_keys, "segment"]
    with_segment = paths.withColumns(
        {"segment": expr("rest[0]"), "rest": expr("slice(rest, 2, size(rest))")}
    )
    frequent_segments = _sum_counts(with_segment, *child_keys).filter(
        greatest("urls", "labelled") >= settings.min_urls
    )
    flagged = with_segment.join(
        keep(frequent_segments.select(*child_keys, lit(True).alias("fixed"))),
        child_keys,
        "left",
    )
    generalized = keep(flagged.withColumn("segment", expr("if(fixed, segment, '*')")))

    # Compare each branch to the sibling with the most labels using a two-proportion z-test.
    branches = keep(
        _sum_counts(generalized, *child_keys).filter(
            col("labelled") >= settings.min_labels
        )
    )
    largest_branch = F.max(struct("labelled", "segment", "bad")).alias("main")
    main_branches = keep(
        branches.groupBy(*parent_keys)
        .agg(largest_branch, count("*").alias("branches"))
        .filter("branches > 1")
    )
    pooled_rate = "(bad + main.bad) / (labelled + main.labelled)"
    variance = (
        f"{pooled_rate} * (1 - {pooled_rate}) * (1 / labelled + 1 / main.labelled)"
    )
    is_similar = f"abs(bad / labelled - main.bad / main.labelled) <= {settings.z_score} * sqrt({variance})"
    mergeable = branches.join(main_branches, parent_keys).filter(
        f"segment <> main.segment AND {is_similar}"
    )
    exploded_segments = "explode(array(segment, main.segment)) AS segment"
    merge_mapping = mergeable.selectExpr(
        *parent_keys, exploded_segments, "'~' || main.segment AS merged"
    ).distinct()

    extended = generalized.join(merge_mapping, child_keys, "left")
    extended = extended.withColumn(
        "template", expr("template || '/' || nvl(merged, segment)")
    )
    return extended.select(*paths.columns)


def _compute_purities(
    paths: DataFrame, settings: TreeSettings, keep: Materializer
) -> DataFrame:
    """Compute each template's bad URL rate, smoothed towards its host's rate (itself smoothed towards the global rate)."""
    templates = keep(_sum_counts(paths, "host", "template"))
    global_rate = templates.selectExpr(
        "(nvl(sum(bad), 0) + 1) / (nvl(sum(labelled), 0) + 2)"
    ).first()[0]

    def smooth_rate(prior):
        return try_divide(
            col("bad") + settings.smoothing * prior,
            col("labelled") + settings.smoothing,
        )

    host_rates = keep(
        _sum_counts(templates, "host").select(
            "host", smooth_rate(global_rate).alias("host_rate")
        )
    )
    scored = templates.join(host_rates, "host").withColumn(
        "purity", smooth_rate(col("host_rate"))
    )
    is_rejected = f"host <> '' AND labelled >= {settings.min_labels} AND purity >= {settings.max_purity} AS rejected"
    return keep(scored.selectExpr("host", "template", "purity", is_rejected))
