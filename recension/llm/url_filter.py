"""URL allowlist and blocklist filtering by host and path, implemented as a sort-merge range join in Spark expressions.

A rule's key is its host with the labels reversed, followed by its path: `org.example#/es/`. A URL has one such key
for its host and for each parent domain. A rule matches if and only if its key is a prefix of one of the URL's keys,
that is, if the URL key falls in the interval from the rule key to the rule key followed by 0xFF. Any two intervals
are either nested or disjoint, so a sweep line over the sorted interval endpoints and URL keys can track the open
rules on a stack and look up the matches for each URL key. Rules are never broadcast, and a hot host is spread
across many range partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recension.plans import along
from recension.plans.groups import SkewAwareGroups
from recension.plans.ordered import with_global_window_columns
from recension.plans.scratch import stored

RULE_SCHEMA = "verdict string, host string, path string"
ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Match each row's URL against the rules, adding or replacing the `host`, `path`, `rule` and `verdict` columns.

    The host extends from the first `://` to the next `/`, `?`, `#` or the end of the URL, with A-Z lowercased. The
    path extends from there to the next `?`, `#` or the end. Both are empty if the URL is null or has no `://`.

    `rules` must follow `RULE_SCHEMA`. A rule matches its host and all subdomains when the URL path starts with the
    rule path. The longest match (host plus path) takes precedence, with ties broken by the longer host and then by
    block over allow. If no rule matches, `rule` is null and the verdict is `default`. A null rule path is treated
    as empty, and rules without a host are ignored. Any verdict other than "allow" or "block" raises `ValueError`.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        F.struct("*").alias("page"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    best_rules = stored(
        _find_best_matching_rules(
            parsed.select("host", "path").distinct(), _build_interval_endpoints(rules)
        )
    )

    page = F.col("page")
    for name in ("host", "path", "rule"):
        page = page.withField(name, F.col(name))
    page = page.withField("verdict", F.coalesce("verdict", F.lit(default)))
    return (
        SkewAwareGroups(parsed, ["host", "path"])
        .join(parsed, best_rules, "left")
        .select(page.alias("page"))
        .select("page.*")
    )


def _build_interval_endpoints(rules: DataFrame) -> DataFrame:
    """Return each rule's interval start (`step` 1) and end (`step` -1), with the stack `depth` after each endpoint."""
    if not rules.filter(~F.coalesce("verdict", F.lit("")).isin(ALLOW, BLOCK)).isEmpty():
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    deduplicated_rules = (
        rules.filter("host <> ''")
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    labels = _reverse_host_labels("host")
    start_key = _key(labels, "path")
    # Fields are in precedence order, so the maximum struct is the best match.
    rule = F.struct(
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        F.concat("host", "path").alias("name"),
    )
    endpoints = deduplicated_rules.select(
        F.size(labels).alias("labels"),
        rule.alias("rule"),
        F.stack(
            F.lit(2),
            start_key,
            F.lit(1),
            F.concat(start_key, F.lit(b"\xff")),
            F.lit(-1),
        ).alias("key", "step"),
    )
    return stored(
        with_global_window_columns(endpoints, ["key"], depth=along.running_sum("step"))
    )


def _find_best_matching_rules(host_paths: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the best `rule` and its `verdict` for each host and path that matches at least one rule."""
    max_depth, label_counts = endpoints.agg(
        F.max("depth"), F.collect_set("labels")
    ).first()
    labels = _reverse_host_labels("host")
    probes = (
        host_paths.withColumn(
            "labels", F.explode(F.lit(sorted(label_counts)).cast("array<int>"))
        )
        .filter(F.col("labels") <= F.size(labels))
        .select(
            "host",
            "path",
            _key(F.slice(labels, 1, F.col("labels")), "path").alias("key"),
            F.lit(0).alias("step"),
        )
    )
    # Level n of the stack holds the rule most recently opened at depth n.
    levels = {
        f"level_{n}": along.last_non_null(f"IF(step = 1 AND depth = {n}, rule, NULL)")
        for n in _depth_range(max_depth)
    }
    sweep_events = with_global_window_columns(
        probes.unionByName(endpoints.drop("labels"), allowMissingColumns=True),
        ["key", "-step", "host"],
        height=along.last_non_null("depth"),
        **levels,
    )
    stack = F.slice(F.array(*levels), 1, F.col("height").cast("int"))
    return (
        sweep_events.filter("step = 0 AND height > 0")
        .groupBy("host", "path")
        .agg(F.max(F.element_at(stack, -1)).alias("best"))
        .selectExpr("host", "path", "best.name AS rule", "best.verdict")
    )


def _depth_range(max_depth: int | None) -> range:
    return range(1, (max_depth or 1) + 1)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reverse_host_labels(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: str) -> Column:
    """Build the binary range join key.

    `#` is a safe separator because hosts and paths cannot contain it, and 0xFF is a safe upper bound because it
    never occurs in UTF-8.
    """
    return F.concat(F.array_join(labels, "."), F.lit("#"), path).cast("binary")
