"""Test URL rules on handwritten cases and trust propagation against a linear solver.

All hosts are fictitious.
"""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from chandlery.llm import jobs
from chandlery.llm.recipe import SPAM_WORDS, URL_RULES
from chandlery.llm.urls import (
    apply_rules,
    classify_urls,
    propagate_trust,
    build_rule_table,
)
from tests.compare import collect_sorted_rows
from tests.llm.samples import collect_by_id, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 200_000 + "net"
    long_path = "/" * 400_000
    cases = {
        f"x://{long_host}{long_path}": (long_host, long_path, "net/", "block"),
        "http://A.Example.NET/en/x?q=/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, None),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "x://org/fr/#://net/": ("org", "/fr/", "org/fr/", "allow"),
        "http://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages_df = spark.createDataFrame(
        [(page_id, url, None) for page_id, url in enumerate(cases)], PAGES_SCHEMA
    )
    result_df = apply_rules(pages_df, build_rule_table(spark, URL_RULES))
    actual = collect_by_id(result_df, "host", "path", "rule", "verdict", key="page_id")
    assert actual == dict(enumerate(cases.values()))


def test_supports_large_blocklist_dataframe(spark):
    blocklist_df = spark.range(200_000).selectExpr(
        "'h' || id || '.test' AS rule", "'block' AS verdict"
    )
    allowlist_df = build_rule_table(
        spark, dict.fromkeys(["h7.test/ok", "h8.test", "a.h9.test"], "allow")
    )
    urls = [
        "h7.test/okay",
        "w.h7.test/o",
        "h8.test",
        "b.a.h9.test/",
        "xh7.test/",
        "h200000.test/",
    ]
    pages_df = spark.createDataFrame(
        [(page_id, f"x://{url}", None) for page_id, url in enumerate(urls)],
        PAGES_SCHEMA,
    )
    actual = collect_sorted_rows(
        apply_rules(pages_df, blocklist_df.union(allowlist_df)), "page_id", "verdict"
    )
    assert [verdict for _, verdict in actual] == [
        "allow",
        "block",
        "block",
        "allow",
        None,
        None,
    ]
    with pytest.raises(ValueError, match="allow or block"):
        apply_rules(pages_df, build_rule_table(spark, {"test/": "deny"}))


def test_scores_satisfy_pagerank_equations(spark):
    rng, n_hosts, damping = random.Random(1), 30, 0.4
    edges = [
        (rng.randrange(25), rng.choice([0, rng.randrange(n_hosts)])) for _ in range(120)
    ]
    seeds = ["allow"] * 3 + ["block"] * 2 + [None] * 25
    links_df = spark.createDataFrame(
        [(f"x://{src}/", f"x://{dst}/") for src, dst in edges], ["url", "href"]
    )
    seeds_df = spark.createDataFrame(
        list(zip(map(str, range(n_hosts)), seeds)), ["host", "seed"]
    )
    actual = collect_by_id(
        propagate_trust(links_df, seeds_df, damping), "trust", "distrust", key="host"
    )

    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)
    for column, (seed_type, graph) in enumerate(
        [("allow", adjacency), ("block", adjacency.T)]
    ):
        seed_vector = (
            np.array([seed == seed_type for seed in seeds])
            * n_hosts
            / seeds.count(seed_type)
        )
        transition = (graph / np.maximum(graph.sum(1, keepdims=True), 1)).T
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transition, (1 - damping) * seed_vector
        )
        assert [actual[str(n)][column] for n in range(n_hosts)] == pytest.approx(
            expected, abs=0.01
        )


def test_blocks_hosts_linking_to_spam_but_not_hosts_linked_from_spam(spark):
    rows = [
        (1, "http://casino.test/", '<a href="http://victim.test/">'),
        (
            2,
            "http://affiliate.test/",
            "x" * 200_000 + "<A class=b HREF='//casino.test/win'>",
        ),
        (
            3,
            "http://doorway.org/en/",
            "<a href=https://affiliate.test><a href='/home'>",
        ),
        (4, "http://doorway.org/fr/", ""),
        (5, "http://victim.test/", None),
        (5, "http://victim.test/", None),
        (None, None, '<a href="http://casino.test/">'),
    ]
    pages_df = add_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    seeds_df = spark.createDataFrame([("casino.test", "block")], ["host", "seed"])
    classified_df = classify_urls(
        pages_df, build_rule_table(spark, URL_RULES), seeds_df
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict", "reason") == [
        (None, "allow", "unsuspected"),
        (1, "block", "blocked_seed"),
        (2, "block", "distrust"),
        (3, "block", "distrust"),
        (4, "allow", "rule"),
        *[(5, "allow", "unsuspected")] * 2,
    ]


def test_job_matches_reference_linear_solution(spark, larger_sample):
    def find_longest_rule(host, path):
        rule_parts = {rule: rule.split("/", 1) for rule in URL_RULES}
        matching_rules = [
            rule
            for rule, (domain, path_prefix) in rule_parts.items()
            if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")
        ]
        return max(matching_rules, key=len, default=None)

    pages = (
        pq.read_table(f"{larger_sample}/pages.parquet").sort_by("page_id").to_pylist()
    )
    hosts, rule_verdicts, first_host_by_title, edges = {}, {}, {}, set()
    for page in pages:
        host, path = re.search(r"://([^/?#]*)([^?#]*)", page["url"]).groups()
        host = hosts[page["page_id"]] = host.lower()
        rule_verdicts[page["page_id"]] = URL_RULES.get(find_longest_rule(host, path))
        edges |= {
            (host, dst) for dst in re.findall(r'href="https?://([^/"]+)', page["html"])
        }
        if title := re.search("<title>([^<]+)", page["html"]):
            edges.add((host, first_host_by_title.setdefault(title[1], host)))
    page_counts = Counter(hosts.values())
    verdict_counts = Counter(
        (hosts[page_id], rule_verdicts[page_id]) for page_id in hosts
    )
    seeds = {
        host: verdict
        for (host, verdict), count in verdict_counts.items()
        if 2 * count > page_counts[host]
    }
    seeds |= {
        host: "block"
        for host in page_counts
        if set(re.findall("[a-z]+", host)) & {*SPAM_WORDS}
    }

    adjacency = np.array(
        [
            [src != dst and (src, dst) in edges for dst in page_counts]
            for src in page_counts
        ]
    )
    scores = []
    for seed_type, graph in (("allow", adjacency), ("block", adjacency.T)):
        seed_vector = np.array([seeds.get(host) == seed_type for host in page_counts])
        transition = (graph / np.maximum(graph.sum(1, keepdims=True), 1)).T
        teleport = 0.15 * seed_vector * len(page_counts) / max(seed_vector.sum(), 1)
        scores.append(
            dict(
                zip(
                    page_counts,
                    np.linalg.solve(
                        np.eye(len(page_counts)) - 0.85 * transition, teleport
                    ),
                )
            )
        )
    trust, distrust = scores
    distrusted_hosts = {
        host for host in page_counts if distrust[host] >= max(0.1, 2 * trust[host])
    }
    blocked_seeds = {host for host in seeds if seeds[host] == "block"}
    assert distrusted_hosts - blocked_seeds

    for use_credits, blocked_hosts in (
        (True, distrusted_hosts | blocked_seeds),
        (False, blocked_seeds),
    ):
        actual = collect_by_id(
            jobs.url_verdicts(spark, larger_sample, use_credits),
            "verdict",
            key="page_id",
        )
        host_verdicts = {
            host: "block" if host in blocked_hosts else "allow" for host in page_counts
        }
        assert actual == {
            page_id: rule_verdicts[page_id] or host_verdicts[host]
            for page_id, host in hosts.items()
        }


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            spark.createDataFrame([], PAGES_SCHEMA), build_rule_table(spark, {})
        ).count()
        == 0
    )
