import random
from collections import defaultdict
from statistics import fmean

import pytest

from flowsurge.operators import graphs
from flowsurge.schemas import VPN_IPS
from tests.builders import (
    KICKOFF,
    at,
    make_flow,
    flows,
    make_df,
    listed,
    collect_sorted_rows,
)


def test_connected_components_handles_chains_stars_and_self_loops(as_if_large):
    nodes = list(range(400))
    random.Random(4).shuffle(nodes)
    chain = nodes[:150]
    star = nodes[150:398]
    pair = nodes[398:]
    star_edges = [(max(star), leaf) for leaf in star]
    edges = [*zip(chain, chain[1:]), *star_edges, pair, pair[::-1], (500, 500)]
    expected = [
        (n, min(group))
        for group in (chain, star, pair)
        for n in group
        if n != min(group)
    ]
    assert collect_sorted_rows(
        graphs.connected_components(make_df(edges, "a int, b int"))
    ) == sorted(expected)


def test_restream_ring_edges_require_shared_kickoff():
    listed_ips_df = listed(
        {
            KICKOFF: ["10.0.0.9", "10.0.0.10", "10.0.5.1", "10.0.0.300"],
            at("20:00"): ["10.0.0.9", "10.0.1.1", "10.0.2.1", "10.0.3.1", "10.0.4.1"],
            at("22:00"): ["10.0.0.11"],
        }
    )
    vpn_rows = [
        ("10.0.0.9", True, "tunnel"),
        ("10.0.1.1", True, "tunnel"),
        ("10.0.1.1", True, None),
        ("10.0.2.1", True, "Tunnel"),
        ("10.0.3.1", False, "tunnel"),
        ("10.0.4.1", True, None),
        ("10.0.5.1", True, "10.0.0"),
    ]
    ring_members = [
        (ip, "10.0.0.10", 3) for ip in ("10.0.0.10", "10.0.0.9", "10.0.1.1")
    ]
    singletons = [
        (ip, ip, 1)
        for ip in ("10.0.0.11", "10.0.2.1", "10.0.3.1", "10.0.4.1", "10.0.5.1")
    ]
    rings_df = graphs.find_restream_rings(listed_ips_df, make_df(vpn_rows, VPN_IPS))
    assert collect_sorted_rows(rings_df) == sorted(ring_members + singletons)


def test_propagated_suspicion_scores_match_python_reference():
    rng = random.Random(5)
    sources = [
        (
            f"10.0.{rng.randrange(8)}.{rng.randrange(12)}",
            rng.choice([None, 1, 1, 1, 2, 3]),
        )
        for _ in range(120)
    ]
    suspects = {ip for ip, _ in sources[:9]}
    ips_by_group = defaultdict(set)
    for ip, asn in sources:
        for group in filter(None, [ip.rpartition(".")[0], asn]):
            ips_by_group[group].add(ip)
    scores = {ip: float(ip in suspects) for ip, _ in sources}
    for _ in range(10):
        group_means = [
            (ips, fmean(scores[ip] for ip in ips)) for ips in ips_by_group.values()
        ]
        scores = {
            ip: (
                (ip in suspects) + fmean(mean for ips, mean in group_means if ip in ips)
            )
            / 2
            for ip in scores
        }

    ignored_flows = [
        make_flow(KICKOFF, "nodot"),
        make_flow(KICKOFF, None),
        make_flow(KICKOFF, ipv6="2001:db8::1"),
    ]
    flows_df = flows(
        [make_flow(None, ip, asn=asn) for ip, asn in sources] + ignored_flows
    )
    scores_df = graphs.propagate_suspicion_scores(
        flows_df, listed({KICKOFF: suspects, at("20:00"): suspects})
    )
    actual = scores_df.collect()
    assert {row.ip: row.score for row in actual} == pytest.approx(scores, abs=1e-12)
    assert sorted(row.ip for row in actual if row.listed) == sorted(suspects)
