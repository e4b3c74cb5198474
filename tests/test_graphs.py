"""Test the iterative graph algorithms against brute-force reference results."""

from collections import defaultdict

import numpy as np
import pytest

from tallyloom.operators import graph
from tallyloom.plans.actors.reports import compute_costar_pagerank
from tallyloom.plans.events.reports import build_identity_groups
from tallyloom.sources.raw import read_raw
from tests.support import make_df, collect_sorted_rows


def brute_force_groups(user_device_pairs):
    groups = []
    devices_by_user = defaultdict(set)
    for user, device in user_device_pairs:
        if user is not None:
            devices_by_user[user] |= {device} - {None}
    for user, devices in devices_by_user.items():
        overlapping = [group for group in groups if group[1] & devices]
        groups = [group for group in groups if not group[1] & devices]
        users = {user}.union(*(group[0] for group in overlapping))
        groups.append((users, devices.union(*(group[1] for group in overlapping))))
    return sorted(
        (u, min(users), len(users), len(devices))
        for users, devices in groups
        for u in users
    )


@pytest.mark.parametrize(("batch_size", "most_passes"), [(5, 15), (10_000, 1)])
def test_identity_groups_converge_on_long_chains_in_few_iterations(
    spark, sample_dir, monkeypatch, configure, batch_size, most_passes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)})
    chain = [(user, -user - step) for user in range(1, 600) for step in (0, 1)]
    edge_cases = [
        (-5, None),
        (None, -1),
        (-(2**63), 0),
        (2**63 - 1, 0),
        (2**63 - 1, 0),
        (None, 0),
    ]
    usage_df = read_raw(spark, sample_dir, "web_events").select("user_id", "device_id")
    usage_df = usage_df.union(
        make_df(spark, "user_id bigint, device_id bigint", chain + edge_cases)
    )
    calls = []
    original_lowest_connected = graph._lowest_connected

    def spy_lowest_connected(edges, seed):
        calls.append(seed)
        return original_lowest_connected(edges, seed)

    monkeypatch.setattr(graph, "_lowest_connected", spy_lowest_connected)
    assert collect_sorted_rows(build_identity_groups(usage_df)) == brute_force_groups(
        collect_sorted_rows(usage_df)
    )
    assert len(calls) <= most_passes


def test_nearest_seeds_picks_closest_seed_and_breaks_ties_by_smallest_id(spark):
    links = ["by", "bc", "cd", "de", "ef", "fa", "yz", "zf", "qr"]
    rows = [(member, link) for link in links for member in link] + [
        ("q", None),
        ("b", None),
    ]
    memberships_df = make_df(spark, "member string, link string", rows * 2)
    seeds_df = make_df(spark, "member string", [("b",), ("a",), ("a",), ("alone",)])
    assert collect_sorted_rows(
        graph.nearest_seeds(memberships_df, "member", "link", seeds_df)
    ) == [
        ("a", 0, "a"),
        ("alone", 0, "alone"),
        ("b", 0, "b"),
        ("c", 1, "b"),
        ("d", 2, "b"),
        ("e", 2, "a"),
        ("f", 1, "a"),
        ("y", 1, "b"),
        ("z", 2, "a"),
    ]


def test_nearest_seeds_traverses_salted_hubs_and_entire_chains(spark, monkeypatch):
    monkeypatch.setattr(graph, "NEIGHBOURS_PER_SHARD", 4)
    chain = [(member, member + step) for member in range(13) for step in (0, 1)]
    hub = [(-member, 0) for member in range(1, 30)]
    memberships_df = make_df(spark, "member int, link int", chain + hub)
    result_df = graph.nearest_seeds(
        memberships_df, "member", "link", make_df(spark, "member int", [(0,)])
    )
    assert collect_sorted_rows(result_df) == [
        (n, n if n >= 0 else 1, 0) for n in range(-29, 13)
    ]


def test_nearest_seeds_has_no_hop_limit(spark, configure):
    # Each iteration processes one row, so AQE replanning after every stage only adds overhead.
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"}
    )
    chain = [(member, member + step) for member in range(201) for step in (0, 1)]
    memberships_df = make_df(spark, "member int, link int", chain)
    result_df = graph.nearest_seeds(
        memberships_df, "member", "link", make_df(spark, "member int", [(0,)])
    )
    assert collect_sorted_rows(result_df) == [(hops, hops, 0) for hops in range(201)]


def test_costar_pagerank_matches_exact_solution_within_tolerance(
    spark, sample_dir, monkeypatch
):
    # Use small shards to force salting of the hub film and the highest-degree actors.
    monkeypatch.setattr(graph, "NEIGHBOURS_PER_SHARD", 16)
    hub = [(f"extra{i}", "epic") for i in range(300)]
    chain = [(f"link{i}", f"scene{i + step}") for i in range(40) for step in (0, 1)]
    edge_cases = [
        ("extra0", "scene0"),
        ("solo", "monologue"),
        ("", ""),
        (None, "epic"),
        ("nobody", None),
    ]
    credits_df = read_raw(spark, sample_dir, "actor_films").select("actorid", "filmid")
    credits_df = credits_df.union(
        make_df(spark, "actorid string, filmid string", hub + chain + edge_cases * 2)
    )

    pairs = np.array(
        [pair for pair in collect_sorted_rows(credits_df) if None not in pair]
    )
    actors, actor_index = np.unique(pairs[:, 0], return_inverse=True)
    films, film_index = np.unique(pairs[:, 1], return_inverse=True)
    incidence = np.zeros((len(actors), len(films)))
    incidence[actor_index, film_index] = 1
    transition = (incidence / incidence.sum(axis=1, keepdims=True)) @ (
        incidence / incidence.sum(axis=0)
    ).T
    exact_scores = np.linalg.solve(
        np.eye(len(actors)) - 0.85 * transition.T, np.full(len(actors), 0.15)
    )

    actor_ids, n_films, scores = zip(
        *collect_sorted_rows(compute_costar_pagerank(credits_df)), strict=True
    )
    assert list(actor_ids) == list(actors)
    assert list(n_films) == list(incidence.sum(axis=1))
    assert scores == pytest.approx(tuple(exact_scores), rel=1e-3)
    assert np.mean(scores) == pytest.approx(1)
