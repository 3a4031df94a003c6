"""URL filtering with allow/block rules, then trust and distrust propagation over the host graph.

Trust is personalised PageRank from trusted hosts along links (Gyöngyi et al., VLDB 2004).
Distrust is the same from blocked hosts along reversed links (Krishnan and Raj, AIRWeb 2006), so a
host is penalised for its outbound links, not its inbound links.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chandlery.functions import column_map, literal, literal_list, aliased_columns
from chandlery.operators.joins import broadcast_if_small, lookup
from chandlery.operators.reshape import union_all
from chandlery.sources.scratch import materialize, materialize_narrow

ALLOW, BLOCK = "allow", "block"

_ABSOLUTE_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?(//[^\s"'<>]+)"""
)
_HOST_BYTES = "64 + octet_length(host)"


def url_host(url: str) -> str:
    """Return SQL for the host: from the first `://` up to `/`, `?` or `#`, with A-Z lower-cased."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = f"regexp_extract(coalesce({url}, ''), '://([^/?#]*)', 1)"
    return f"translate({host}, '{uppercase}', '{uppercase.lower()}')"


def url_path(url: str) -> str:
    """Return SQL for the path: everything after the host up to `?` or `#`."""
    return f"regexp_extract(coalesce({url}, ''), '://[^/?#]*([^?#]*)', 1)"


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return a (`url`, `href`) row for every link in a page's `html` that specifies a host."""
    hrefs_expr = f"regexp_extract_all(html, {literal(_ABSOLUTE_LINK_PATTERN)}, 1)"
    # explode_outer stops Spark from inferring a filter that would evaluate the regex twice.
    links = pages.selectExpr("url", f"explode_outer({hrefs_expr}) AS href").filter(
        "href IS NOT NULL"
    )
    return links.selectExpr("url", "concat('https:', href) AS href")


def infer_title_links(pages: DataFrame) -> DataFrame:
    """Infer a link from each page to the page with the same title and the lowest id.

    The schema matches `extract_page_links`. A republished page is treated as linking to its source.
    Use this when a crawl has few cross-host links, but not when unrelated pages share titles such
    as "Home".
    """
    titles = pages.selectExpr(
        "page_id",
        "url",
        "nullif(regexp_extract(html, '<title>([^<]*)', 1), '') AS title",
    )
    sources = titles.groupBy("title").agg(
        *aliased_columns(href="min_by(url, struct(page_id, url))")
    )
    return lookup(titles, sources, "title", "inner").select("url", "href")


def build_rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    """Build the rules DataFrame for `apply_rules` from a small rule-to-verdict mapping."""
    pairs = literal_list(part for pair in rules.items() for part in pair)
    return spark.sql(
        f"SELECT explode(map({pairs})::map<string, string>) AS (rule, verdict)"
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each `page_id` with its `host`, `path`, longest matching `rule` and its `verdict`.

    A rule such as `example.net/en/` matches that host and all its subdomains by path prefix. Ties
    in length are broken alphabetically, and a rule listed with both verdicts blocks. This scales to
    any number of rules, because a URL only looks up prefixes whose length equals that of a rule
    for one of its domains.
    """
    rules = rules.filter("rule IS NOT NULL")
    if not rules.filter(
        f"NOT coalesce(verdict IN ('{ALLOW}', '{BLOCK}'), false)"
    ).isEmpty():
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}")
    rules = materialize(
        rules.groupBy("rule").agg(*aliased_columns(verdict="max(verdict)"))
    )
    rule_lengths = rules.select(
        *aliased_columns(domain="substring_index(rule, '/', 1)", size="length(rule)")
    )
    max_labels = (
        rule_lengths.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    )
    domains_expr = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )

    url_columns = aliased_columns(host=url_host("url"), path=url_path("url"))
    parsed_urls = materialize(pages.select("page_id", *url_columns))
    url_domains = parsed_urls.selectExpr(
        "host", "path", f"explode(array_distinct({domains_expr})) AS domain"
    )
    prefixes = lookup(
        url_domains, rule_lengths.distinct(), "domain", "inner"
    ).selectExpr("host", "path", "left(domain || path, size) AS rule")
    longest_match = aliased_columns(best="min(struct(-length(rule), rule, verdict))")
    matches = (
        lookup(prefixes, rules, "rule", "inner")
        .groupBy("host", "path")
        .agg(*longest_match)
    )
    return lookup(parsed_urls, matches, ["host", "path"]).select(
        "page_id", "host", "path", "best.rule", "best.verdict"
    )


def seeds_by_rules(rule_matches: DataFrame) -> DataFrame:
    """Return each `host` from `apply_rules` with its pages' majority verdict, if any, as `seed`."""
    cases = (
        f"WHEN 2 * count_if(verdict = '{v}') > count(*) THEN '{v}'"
        for v in (ALLOW, BLOCK)
    )
    return rule_matches.groupBy("host").agg(
        *aliased_columns(seed=f"CASE {' '.join(cases)} END")
    )


def seeds_by_name(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return a blocked `seed` for each `host` whose name contains a keyword as a whole word."""
    hosts = pages.select(*aliased_columns(host=url_host("url"), seed=literal(BLOCK)))
    keywords_expr = f"array({literal_list(keywords)})::array<string>"
    return hosts.filter(
        f"arrays_overlap(split(host, '[^a-z]+'), {keywords_expr})"
    ).distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` in `seeds` or `links` (url, href).

    Links are deduplicated to one edge per source and target host, and self-loops are dropped. Each
    seed type starts with a total score equal to the number of hosts, so the mean score is at most
    1; scores that reach dangling nodes are not redistributed. Power iteration stops when the mean
    change per host falls to `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie below 1 and tolerance above 0")
    host_pairs = links.select(
        *aliased_columns(source=url_host("url"), target=url_host("href"))
    )
    edges = materialize(
        host_pairs.filter("source <> target AND '' NOT IN (source, target)").distinct()
    )
    bidirectional_edges = edges.selectExpr(
        "inline(array(struct(source, target, true), struct(target AS source, source AS target, "
        "false))) AS (host, receiver, is_forward)"
    )
    degrees = bidirectional_edges.groupBy("host").agg(
        *aliased_columns(n_out="count_if(is_forward)", n_in="count_if(NOT is_forward)")
    )
    host_seeds = (
        seeds.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(*aliased_columns(seed="max(seed)"))
    )
    hosts = materialize_narrow(host_seeds.join(degrees, "host", "full"))
    n_hosts, n_trusted, n_blocked = hosts.selectExpr(
        "count(*)", f"count_if(seed = '{ALLOW}')", f"count_if(seed = '{BLOCK}')"
    ).first()
    initial_scores = {
        "trust": f"if(seed = '{ALLOW}', {literal(n_hosts / max(n_trusted, 1))}, 0)",
        "distrust": f"if(seed = '{BLOCK}', {literal(n_hosts / max(n_blocked, 1))}, 0)",
    }
    bidirectional_edges = broadcast_if_small(
        bidirectional_edges, f"{_HOST_BYTES} + octet_length(receiver)"
    )

    scores = hosts.withColumns(column_map(**initial_scores))
    total_change = float("inf")
    while total_change > tolerance * n_hosts:
        contributions = lookup(bidirectional_edges, scores, "host", "inner").selectExpr(
            "receiver AS host",
            "if(is_forward, trust / n_out, 0) AS trust_in",
            "if(is_forward, 0, distrust / n_in) AS distrust_in",
        )
        # Sum as decimals so that the result does not depend on row order.
        inflow_aggs = {
            f"{metric}_in": f"double(sum({metric}_in::decimal(28, 15)))"
            for metric in initial_scores
        }
        state_aggs = {
            name: f"max({name})" for name in ("seed", "n_out", "n_in", *initial_scores)
        }
        new_scores = {
            metric: f"({1 - damping} * {initial_score} + {damping} * coalesce({metric}_in, 0))"
            for metric, initial_score in initial_scores.items()
        }
        change_expr = " + ".join(
            f"abs({new_scores[metric]} - {metric})" for metric in initial_scores
        )
        scores = materialize_narrow(
            scores.unionByName(contributions, allowMissingColumns=True)
            .groupBy("host")
            .agg(*aliased_columns(**state_aggs, **inflow_aggs))
            .select(
                "host",
                "seed",
                "n_out",
                "n_in",
                *aliased_columns(change=change_expr, **new_scores),
            )
        )
        total_change = scores.selectExpr("coalesce(sum(change), 0)").first()[0]
    return scores.select("host", "seed", "trust", "distrust")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    links: DataFrame | None = None,
    min_distrust: float = 0.1,
    distrust_ratio: float = 2.0,
) -> DataFrame:
    """Return the rows of `apply_rules` with a `verdict`, `reason` and host scores for every page.

    A page with no matching `rule` is classified by its host. It is blocked if the host is a
    `blocked_seed`, or if its `distrust` is at least `min_distrust` and exceeds `distrust_ratio`
    times its trust. Otherwise it is allowed, with reason `unsuspected` if distrust is below
    `min_distrust`, or `trust` if only its trust prevents the block.

    Seeds combine `seeds_by_rules` with the optional `seeds` (a `host` and a `seed` verdict); a host
    with both verdicts is blocked. `links` defaults to `extract_page_links`. A URL that is null or
    has no `://` gets an empty host and path and is allowed. Long URLs are not truncated. Every row
    is classified, including duplicates and rows with a null id; extra columns are ignored.
    """
    rule_matches = materialize(apply_rules(pages, rules))
    extra_seeds = [] if seeds is None else [seeds.select("host", "seed")]
    links = extract_page_links(pages) if links is None else links
    scores = propagate_trust(
        links, union_all([seeds_by_rules(rule_matches), *extra_seeds])
    )
    reason = f"""CASE
        WHEN rule IS NOT NULL THEN 'rule'
        WHEN seed = '{BLOCK}' THEN 'blocked_seed'
        WHEN distrust < {min_distrust} THEN 'unsuspected'
        WHEN distrust > {distrust_ratio} * trust THEN 'distrust'
        ELSE 'trust'
    END"""
    verdict = f"coalesce(verdict, if(reason IN ('blocked_seed', 'distrust'), '{BLOCK}', '{ALLOW}'))"
    return (
        lookup(rule_matches, broadcast_if_small(scores, _HOST_BYTES), "host")
        .withColumns(column_map(reason=reason))
        .withColumns(column_map(verdict=verdict))
        .select(
            "page_id", "host", "path", "rule", "verdict", "reason", "trust", "distrust"
        )
    )
