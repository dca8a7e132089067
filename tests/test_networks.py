"""Test the graph jobs against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from burstwatch.operators.graphs import (
    BYTES_PER_TASK,
    bipartite_core,
    connected_components,
)
from burstwatch.operators.networks import propagate_bot_scores
from burstwatch.plans import investigation
from tests.awkward_tables import NUL_BYTE_VARIANTS
from tests.builders import T0, to_multiset, event, make_dataframe, result, write_tables
from tests.sql_check import row_counts, run_sql


def expected_k_core(
    edges: set[tuple[str, str]], min_degree: int
) -> set[tuple[str, str]]:
    while True:
        host_degrees, url_degrees = Counter(ip for ip, _ in edges), Counter(
            url for _, url in edges
        )
        remaining_edges = {
            (ip, url)
            for ip, url in edges
            if min(host_degrees[ip], url_degrees[url]) >= min_degree
        }
        if remaining_edges == edges:
            return edges
        edges = remaining_edges


@pytest.mark.parametrize("bytes_per_task", [2_800, BYTES_PER_TASK])
def test_connected_components_of_chain_star_and_cycle(spark, bytes_per_task):
    chain = [f"c{n}" for n in range(200)]
    random.Random(0).shuffle(chain)
    star = ["", *(f"s{n}" for n in range(100))]
    cycle = ["x", "y", "z"]
    edges = [*zip(chain, chain[1:]), *((leaf, star[0]) for leaf in star[1:])]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), ("y", "x"), ("alone", "alone")]
    edges_df = spark.createDataFrame(edges, "node string, other string")

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df, bytes_per_task).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, cycle])
    )


@pytest.mark.parametrize("bytes_per_task", [1_700, BYTES_PER_TASK])
def test_k_core_of_random_bipartite_graph(spark, bytes_per_task):
    rng = random.Random(3)
    edges = {(str(rng.randrange(30)), str(rng.randrange(30))) for _ in range(115)}
    expected = expected_k_core(edges, 3)
    assert 0 < len(expected) < len(edges)
    edges_df = spark.createDataFrame(sorted(edges), "ip string, url string")
    assert to_multiset(
        bipartite_core(edges_df, "ip", "url", 3, bytes_per_task)
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("tables", "broadcast"), [("sample", "10m"), ("awkward", "-1")]
)
def test_click_farm_core_matches_brute_force(spark, data_dirs, tables, broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    data_dir = data_dirs[tables]
    edges_sql = """
        SELECT ip, url FROM recorded_events WHERE event_type = 'click' AND ip NOT NULL AND url <> ''
        GROUP BY ALL HAVING count(DISTINCT id) >= 2"""
    core_edges = expected_k_core(set(row_counts(run_sql(edges_sql, data_dir))), 3)
    degrees = Counter(
        node for ip, url in core_edges for node in (("host", ip), ("url", url))
    )
    assert core_edges
    assert to_multiset(investigation.click_farm_core(spark, data_dir)) == Counter(
        (*node, degree) for node, degree in degrees.items()
    )


def test_k_core_distinguishes_urls_that_differ_after_nul_byte(spark, tmp_path):
    edges = [(ip, url) for ip in NUL_BYTE_VARIANTS for url in ("u1", "u2", "u3")] + [
        ("other", "u1\x00x")
    ]
    events = [event(ip, T0, url=url) for ip, url in edges * 2]
    core_df = investigation.click_farm_core(
        spark, write_tables(tmp_path, recorded_events=events)
    )
    nodes = [*NUL_BYTE_VARIANTS, "u1", "u2", "u3"]
    assert to_multiset(core_df, "node", "core_ties") == {(node, 3): 1 for node in nodes}


def test_bot_rings_link_hosts_transitively_by_exact_url_match(spark, tmp_path):
    edges = [
        ("a", "u"),
        ("a\x00x", "u"),
        ("a\x00x", "v"),
        ("a\x00y", "v"),
        ("alone", "u\x00x"),
    ]
    results = [result(event(ip, T0, url=url), True) for ip, url in edges * 5]
    results += [result(event("four", T0, url="u"), n < 4) for n in range(9)]
    results += [
        result(event(ip, T0, url=url), True) for ip, url in [(None, "u"), ("b", "")] * 5
    ]
    rings_df = investigation.bot_rings(
        spark, write_tables(tmp_path, labelled_events=results)
    )
    assert to_multiset(rings_df) == {
        **{(ip, "a", 3, 2): 1 for ip in ("a", "a\x00x", "a\x00y")},
        ("alone", "alone", 1, 1): 1,
    }


def test_bot_score_propagation_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    hosts = [None, "", *map(str, range(40))]
    urls = [None, "", *map(str, range(40))]
    visits = [
        (rng.choice(hosts), rng.choice(urls), rng.random() < 0.06) for _ in range(90)
    ] * 2
    visits += [
        ("hermit", "own page", False),
        ("lone bot", "its page", True),
        ("0", "", True),
    ]
    results = [result(event(ip, T0, url=url), is_bot) for ip, url, is_bot in visits]

    valid_visits = [
        (ip, url, is_bot) for ip, url, is_bot in visits if ip is not None and url
    ]
    bots = {ip for ip, _, is_bot in valid_visits if is_bot}
    urls_by_host = defaultdict(set)
    hosts_by_url = defaultdict(set)
    for ip, url, _ in valid_visits:
        urls_by_host[ip].add(url)
        hosts_by_url[url].add(ip)
    host_scores = {ip: float(ip in bots) for ip in urls_by_host}
    for _ in range(10):
        url_scores = {
            url: fmean(map(host_scores.get, visitors))
            for url, visitors in hosts_by_url.items()
        }
        host_scores |= {
            ip: 0.85 * fmean(map(url_scores.get, urls_by_host[ip]))
            for ip in urls_by_host.keys() - bots
        }

    data_dir = write_tables(tmp_path, labelled_events=results)
    score_rows = investigation.suspicion_spread(spark, data_dir).collect()
    assert sorted(row[:3] for row in score_rows) == sorted(
        (ip, ip in bots, len(visited_urls)) for ip, visited_urls in urls_by_host.items()
    )
    assert {row["ip"]: row["score"] for row in score_rows} == pytest.approx(
        host_scores, abs=1e-12
    )
    salted_df = propagate_bot_scores(
        make_dataframe(spark, results, "labelled_events"), 10, 0.85, edges_per_salt=1
    )
    assert dict(salted_df.select("ip", "score").collect()) == pytest.approx(
        host_scores, abs=1e-12
    )
