"""Parse robots.txt files into rule tables and check whether URLs may be fetched.

Rules are plain prefixes without wildcards, and the first matching rule takes precedence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    explode_outer,
    flatten,
    get,
    inline_outer,
    lag,
    left,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import parse_number
from tallyhouse.functions.text import strip
from tallyhouse.functions.urls import percent_decode, url_origin, url_target
from tallyhouse.operators.evaluation import evaluate_once
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.search import with_floor_index

USER_AGENT = "Mozilla/5.0"

_AGENT, _DELAY = "user-agent", "crawl-delay"
_RULE_DIRECTIVES = ("allow", "disallow")
_DIRECTIVES = (*_RULE_DIRECTIVES, _DELAY, "request-rate")
# Sentinel directive name for an empty line. Real directive names cannot contain a colon.
_END_OF_GROUP = ":"
# This byte never occurs in UTF-8 and sorts after every byte that does.
_PREFIX_END_SENTINEL = b"\xff"


def parse_rule_groups(robots: DataFrame) -> DataFrame:
    """Parse successfully fetched files into `(origin, group_no, agents, rules, crawl_delay)` rows.

    A group consists of consecutive user-agent lines and their directives, up to an empty line or
    the next group. Groups without directives are dropped. All steps share one shuffle by origin.
    Assumes one file per origin.
    """
    name, value = col("name"), col("value")
    file_window = Window.partitionBy("origin").orderBy("line_no")
    is_group_start = (name == _AGENT) & ~lag(name).over(file_window).eqNullSafe(_AGENT)
    rule = struct(
        "line_no",
        ((name == "allow") | (value == "")).alias("allow"),
        value.alias("prefix"),
    )
    return (
        _parse_robots_lines(robots)
        .withColumn("is_break", is_group_start | (name == _END_OF_GROUP))
        .withColumn("block", count_if("is_break").over(file_window))
        .groupBy("origin", "block")
        .agg(
            collect_set(when(name == _AGENT, lower(value))).alias("agents"),
            sort_array(collect_list(when(name.isin(*_RULE_DIRECTIVES), rule))).alias(
                "rules"
            ),
            F.max(when(name == _DELAY, parse_number(value))).alias("crawl_delay"),
            bool_or(name.isin(*_DIRECTIVES)).alias("has_directive"),
        )
        .filter((size("agents") > 0) & col("has_directive"))
        .withColumn(
            "group_no", row_number().over(Window.partitionBy("origin").orderBy("block"))
        )
        .select("origin", "group_no", "agents", "rules", "crawl_delay")
    )


def parse_rule_rows(robots: DataFrame) -> DataFrame:
    """Return one row per group, agent and rule. Groups without rules are kept with `rule_no` 0."""
    return (
        parse_rule_groups(robots)
        .withColumn("agent", explode("agents"))
        .select(
            "origin",
            "group_no",
            "agent",
            posexplode_outer("rules").alias("index", "rule"),
        )
        .withColumn("rule_no", zeroifnull(col("index") + 1))
        .select("origin", "group_no", "agent", "rule_no", "rule.allow", "rule.prefix")
    )


def build_site_policies(robots: DataFrame, user_agent: str = USER_AGENT) -> DataFrame:
    """Build `(origin, robots_status, crawl_delay, bounds, rulings)` per site for `user_agent`.

    Uses the first group whose agent is a substring of the user agent's product name, falling back
    to the first `*` group. The sorted `bounds` split URL targets into ranges, and `rulings` holds
    whether the range starting at each bound is allowed, or null if no rule matches it.
    """
    product = lit(user_agent.split("/")[0].lower())
    is_default = array_contains("agents", "*")
    policy = struct("rules", "crawl_delay")
    site_rules = (
        parse_rule_groups(robots)
        .filter(is_default | exists("agents", lambda agent: product.contains(agent)))
        .groupBy("origin")
        .agg(min_by(policy, struct(is_default, "group_no")).alias("terms"))
        .select("origin", "terms.*")
    )
    sites = robots.select("origin", col("status").alias("robots_status"))
    return sites.join(_build_prefix_ranges(site_rules), "origin", "left")


def with_robots_verdicts(urls: DataFrame, policies: DataFrame) -> DataFrame:
    """Add `origin`, `allowed` and `reason` for each `url`, using `build_site_policies` output.

    A missing robots.txt allows all URLs; a 401, 403 or server error disallows all URLs.

    Uses one join, followed by a binary search for each URL target in its site's range bounds.
    """
    url, status = col("url"), col("robots_status")
    target = url_target(url).cast("binary")
    parsed_urls = urls.withColumns({"origin": url_origin(url), "_target": target})
    joined = lookup_join(parsed_urls, policies.drop("crawl_delay"), ["origin"], "left")
    with_range_index = with_floor_index(joined, "bounds", "_target", "_at")
    with_rule_result = evaluate_once(with_range_index, ruling=get("rulings", "_at"))

    is_unsuccessful = ~_is_success_status(status)
    is_missing = status.between(400, 499) & ~status.isin(401, 403)
    allowed = coalesce(when(is_unsuccessful, is_missing), "ruling", lit(True))
    reason = (
        when(status.isNull(), "no_policy")
        .when(is_unsuccessful, "status")
        .when(col("ruling").isNotNull(), "rule")
        .otherwise("no_match")
    )
    verdict_columns = allowed.alias("allowed"), reason.alias("reason")
    return with_rule_result.select(*urls.columns, "origin", *verdict_columns)


def _build_prefix_ranges(site_rules: DataFrame) -> DataFrame:
    """Replace each site's `rules` with `bounds` and `rulings`, reusing the partitioning by origin.

    In byte order, targets sharing a prefix form a contiguous range. At its lower bound, the first
    rule for that prefix or any of its shorter prefixes applies. At its upper bound, only rules for
    the shorter prefixes apply.
    """
    prefix, subprefix = col("prefix"), col("cut")
    prefix_lengths = array_distinct(transform("rules.prefix", lambda x: length(x)))
    encoded_rule = when(
        subprefix == prefix, 2 * col("line_no") + col("allow").cast("int")
    )

    def build_boundary(bound: Column, encoded_rules: Column) -> Column:
        return struct(
            bound.alias("bound"), (F.min(encoded_rules) % 2 == 1).alias("ruling")
        )

    range_start = build_boundary(prefix.cast("binary"), col("rule"))
    upper_bound = concat(prefix.cast("binary"), lit(_PREFIX_END_SENTINEL))
    range_end = build_boundary(upper_bound, when(subprefix != prefix, col("rule")))
    delay = F.max("crawl_delay").alias("crawl_delay")
    return (
        site_rules.withColumn("lengths", prefix_lengths)
        .select("origin", "crawl_delay", "lengths", inline_outer("rules"))
        .withColumn("length", explode_outer("lengths"))
        .filter(prefix.isNull() | (col("length") <= length(prefix)))
        .withColumn("cut", left(prefix, "length"))
        .withColumn(
            "rule", F.min(encoded_rule).over(Window.partitionBy("origin", "cut"))
        )
        .groupBy("origin", "prefix")
        .agg(
            delay,
            when(prefix.isNotNull(), array(range_start, range_end)).alias("edges"),
        )
        .groupBy("origin")
        .agg(delay, sort_array(flatten(collect_list("edges"))).alias("edges"))
        .selectExpr(
            "origin", "crawl_delay", "edges.bound AS bounds", "edges.ruling AS rulings"
        )
    )


def _is_success_status(status: Column) -> Column:
    return status.between(200, 299)


def _parse_robots_lines(robots: DataFrame) -> DataFrame:
    """Return `(origin, line_no, name, value)` for user-agent lines, directives and empty lines."""
    lines = robots.filter(_is_success_status(col("status"))).select(
        "origin", posexplode(split("body", r"\r\n|\r|\n")).alias("line_no", "line")
    )
    parts = split(substring_index("line", "#", 1), ":", 2)
    name = when(col("line") == "", _END_OF_GROUP).when(
        size(parts) == 2, lower(strip(get(parts, 0)))
    )
    return (
        evaluate_once(lines, name=name, value=get(parts, 1))
        .filter(col("name").isin(_AGENT, _END_OF_GROUP, *_DIRECTIVES))
        .select(
            "origin",
            "line_no",
            "name",
            percent_decode(strip(col("value"))).alias("value"),
        )
    )
