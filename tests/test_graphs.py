"""Tests comparing connected components, one-to-one assignment and the similarity join with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from counterfoil import settings
from counterfoil.operators.assignment import greedy_assignment, maximum_assignment
from counterfoil.operators.components import connected_components
from counterfoil.operators.frames import create_local_df
from counterfoil.operators.similarity import find_similar_sets
from counterfoil.session import configured
from tests.support import brute_force
from tests.support.spark import to_multiset, collect_tuples

CANDIDATE_SCHEMA = "grp int, grade int, entry_id bigint, line_id bigint"


def make_random_candidates(num_groups, max_size):
    """Generate the edges of small random bipartite graphs in which entry and line ids overlap."""
    rng = random.Random(2)
    candidates = {}
    for group in range(num_groups):
        size = rng.randint(1, max_size)
        for _ in range(rng.randint(1, 3 * size)):
            entry, line = (100 * group + rng.randrange(size) for _ in range(2))
            candidates[group, entry, line] = rng.randrange(3)
    return [
        (group, grade, entry, line)
        for (group, entry, line), grade in candidates.items()
    ]


@pytest.mark.parametrize("few_links", [50_000, 20])
def test_connected_components_on_path_star_and_cycle_graphs(spark, few_links):
    edges = [(n, n + 1) for n in range(150)] + [(999, leaf) for leaf in range(200, 300)]
    edges += [(1000 + n, 1000 + (n + 1) % 7) for n in range(7)] + [
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    nodes_by_component = defaultdict(set)
    with configured(spark, {settings.TASK_LINKS.key: few_links}):
        for node, component in collect_tuples(
            connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
        ):
            nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == brute_force.find_connected_components(edges)


def test_greedy_assignment_equals_sequential_greedy(spark, any_limits):
    candidates = make_random_candidates(40, 7) + [
        (99, 1, -entry, -line) for entry in range(1, 7) for line in range(1, 6)
    ]
    assignment_df = greedy_assignment(
        create_local_df(spark, candidates, CANDIDATE_SCHEMA), ["grp"], ["grade"]
    )
    expected = brute_force.match_greedily(candidate[1:] for candidate in candidates)
    assert to_multiset(assignment_df.select("grade", "entry_id", "line_id")) == Counter(
        expected
    )


@pytest.mark.parametrize(
    ("portion", "groups", "largest"), [(50_000, 400, 30), (6, 25, 6)]
)
def test_maximum_assignment_is_one_to_one_with_maximum_cardinality(
    spark, portion, groups, largest
):
    cycle = [(0, 0, -1 - n, -1 - (n + step) % 5) for n in range(5) for step in (0, 1)]
    candidates = make_random_candidates(groups, largest) + cycle
    with configured(spark, {settings.TASK_LINKS.key: portion}):
        assignment_df = maximum_assignment(
            create_local_df(spark, candidates, CANDIDATE_SCHEMA), ["grp"]
        )
        pairs = collect_tuples(assignment_df.select("entry_id", "line_id"))
    edges = [candidate[2:] for candidate in candidates]
    assert set(pairs) <= set(edges)
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({line for _, line in pairs})
        == brute_force.max_matching_size(edges)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_similarity_join_finds_all_pairs_meeting_jaccard_threshold(
    spark, any_limits, threshold
):
    rng = random.Random(4)
    sets = {
        f"{n:03d}": set(rng.sample("abcdefghijklm", rng.randint(1, 12)))
        for n in range(120)
    }
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    df = create_local_df(
        spark, zip(sets, map(list, sets.values())), "id string, tokens array<string>"
    )
    assert to_multiset(find_similar_sets(df, threshold)) == Counter(
        pair for pair in scored_pairs if pair[2] >= threshold
    )
