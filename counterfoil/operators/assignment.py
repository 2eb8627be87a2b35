"""Bipartite matching: select candidate pairs so that each invoice is used at most once.

The greedy and maximum operators both take one row per candidate, with ``entry_id`` and ``line_id``. They resolve
the unambiguous cases, which are the vast majority, with joins, and solve the remaining conflicts in tasks on
size-bounded batches. No step requires an entire supplier or connected component to fit in one task.

When every invoice in one set is compatible with every invoice in another, the candidates need not be enumerated.
They can be passed as *hubs* (complete bipartite subgraphs): one DataFrame per side with its id and a ``hub``
column, where every entry is a candidate for every line in the same hub.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    concat,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from counterfoil import settings
from counterfoil.operators.components import connected_components
from counterfoil.operators.frames import (
    keep_least,
    map_partition_rows,
    create_local_df,
    union_all,
)
from counterfoil.operators.joins import join_lookup, split_by_group_size
from counterfoil.operators.sequences import with_row_number, with_running_totals
from counterfoil.storage.scratch import materialize

PAIR_ID_COLUMNS = ("entry_id", "line_id")

Pair = tuple[int, int]


def with_clusters(pairs: DataFrame) -> DataFrame:
    """Add ``cluster``, the connected component id shared by pairs that are linked through common invoices."""
    edges = pairs.withColumns(
        {"a": concat(lit("e"), "entry_id"), "b": concat(lit("l"), "line_id")}
    )
    return join_lookup(
        edges, connected_components(edges).toDF("a", "cluster"), ["a"]
    ).drop("a", "b")


def with_degrees(pairs: DataFrame) -> DataFrame:
    """Add ``entry_id_pairs`` and ``line_id_pairs``: the number of pairs that each of the two invoices appears in."""
    result = pairs
    for id_col in PAIR_ID_COLUMNS:
        result = join_lookup(
            result,
            pairs.groupBy(id_col).agg(F.count("*").alias(f"{id_col}_pairs")),
            [id_col],
        )
    return result


def _filter_unassigned(candidates: DataFrame, accepted: DataFrame) -> DataFrame:
    for id_col in PAIR_ID_COLUMNS:
        candidates = join_lookup(
            candidates, accepted.select(id_col), [id_col], "left_anti"
        )
    return materialize(candidates)


def _solve_groups(
    candidates: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    solver: Callable[[list[Pair]], list[Pair]],
) -> DataFrame:
    """Apply ``solver`` to each group's candidates, sorted by ``order``. The caller must ensure groups are small."""

    def solve_partition(rows: Iterator[dict]) -> Iterator[Pair]:
        for _, group_rows in groupby(rows, itemgetter(*group_keys)):
            yield from solver(list(map(itemgetter(*PAIR_ID_COLUMNS), group_rows)))

    partitioned = (
        candidates.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, *order)
        .select(*group_keys, *PAIR_ID_COLUMNS)
    )
    return map_partition_rows(
        partitioned, solve_partition, "entry_id bigint, line_id bigint"
    )


def _solve_greedy(candidates: list[Pair]) -> list[Pair]:
    accepted, matched_lines = {}, set()
    for entry, line in candidates:
        if entry not in accepted and line not in matched_lines:
            accepted[entry] = line
            matched_lines.add(line)
    return list(accepted.items())


def greedy_assignment(
    candidates: DataFrame, group_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the greedy matching: scan candidates in ``order`` and accept each whose invoices are both unmatched.

    An invoice must not appear in more than one group. Ties are broken by id. Two steps alternate, and each
    accepts only pairs that a sequential scan would. First, any candidate that ranks first for both of its
    invoices is accepted. Then a task scans the top-ranked remaining candidates of each group.
    """
    order = [*order, *PAIR_ID_COLUMNS]
    batch_size = settings.TASK_LINKS.of(candidates.sparkSession)
    remaining, accepted = candidates.select(*dict.fromkeys([*group_keys, *order])), []
    while True:
        best_per_entry, best_per_line = (
            keep_least(remaining.select(order), [id_col], order)
            for id_col in PAIR_ID_COLUMNS
        )
        accepted.append(
            materialize(
                best_per_entry.join(
                    best_per_line, list(PAIR_ID_COLUMNS), "left_semi"
                ).select(*PAIR_ID_COLUMNS)
            )
        )
        remaining = _filter_unassigned(remaining, accepted[-1])
        if remaining.isEmpty():
            break
        small, large = split_by_group_size(remaining, group_keys, batch_size)
        accepted.append(_solve_groups(small, group_keys, order, _solve_greedy))
        if large is None:
            break
        top_ranked = with_row_number(large, group_keys, order, "place").filter(
            col("place") <= batch_size
        )
        accepted.append(
            materialize(_solve_groups(top_ranked, group_keys, order, _solve_greedy))
        )
        remaining = _filter_unassigned(large, accepted[-1])
    return candidates.join(union_all(accepted), list(PAIR_ID_COLUMNS), "left_semi")


def _solve_maximum_matching(candidates: list[Pair]) -> list[Pair]:
    """Compute a maximum matching in memory, using BFS to find an augmenting path from each entry in turn."""
    adjacency = defaultdict(list)
    line_by_entry = {}
    entry_by_line = {}
    dead_end_lines = set()
    for entry, line in candidates:
        adjacency[entry].append(line)
    for root in adjacency:
        predecessors = {}
        queue = deque([root])
        free_line = None
        while queue and free_line is None:
            entry = queue.popleft()
            for line in adjacency[entry]:
                if line in predecessors or line in dead_end_lines:
                    continue
                predecessors[line] = entry
                if line not in entry_by_line:
                    free_line = line
                    break
                queue.append(entry_by_line[line])
        if free_line is None:
            dead_end_lines.update(predecessors)
        while free_line is not None:
            entry = entry_by_line[free_line] = predecessors[free_line]
            line_by_entry[entry], free_line = free_line, line_by_entry.get(entry)
    return list(line_by_entry.items())


def _rank_hub_members(members: DataFrame, *order: str) -> tuple[DataFrame, DataFrame]:
    """Return the members with their row number within the hub (``place``), and each hub's size (``members``)."""
    members = materialize(members)
    return with_row_number(members, ["hub"], order, "place"), members.groupBy(
        "hub"
    ).agg(F.count("*").alias("members"))


def pair_by_rank(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """In each hub, pair the first entry with the first line, the second with the second, and so on."""
    return (
        _rank_hub_members(entries, "entry_id")[0]
        .join(_rank_hub_members(lines, "line_id")[0], ["hub", "place"])
        .drop("place")
    )


def generate_greedy_candidates(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return a small superset of the pairs formed when each entry in turn takes the lowest unmatched line in its hubs.

    Each line must belong to only one hub. The n-th entry of a hub then gets the line at rank n - k, where k is the
    number of earlier entries matched in other hubs. k is bounded both by the number of earlier entries that belong
    to another hub and by the number of lines in those hubs.
    """
    ranked_lines, hub_sizes = _rank_hub_members(lines, "line_id")
    entry_hubs = materialize(join_lookup(entries, hub_sizes, ["hub"], "inner"))
    other_hubs = entry_hubs.select("entry_id", struct("hub", "members").alias("other"))
    overlaps = entry_hubs.join(other_hubs, "entry_id").filter(
        col("hub") != col("other.hub")
    )
    other_capacity = (
        overlaps.select("hub", "other")
        .distinct()
        .groupBy("hub")
        .agg(F.sum("other.members").alias("elsewhere"))
    )
    multi_hub_flags = entry_hubs.groupBy("entry_id").agg(
        (F.count("*") > 1).cast("int").alias("torn")
    )
    flagged = materialize(
        join_lookup(entry_hubs, other_capacity, ["hub"]).join(
            multi_hub_flags, "entry_id"
        )
    )
    ranked_entries = with_running_totals(
        flagged, ["hub"], ["entry_id"], turn=lit(1), torn_so_far=col("torn")
    )
    min_rank = col("turn") - least(col("torn_so_far") - col("torn"), col("elsewhere"))
    max_rank = least("turn", "members")
    candidate_ranks = ranked_entries.filter(min_rank <= max_rank).select(
        "hub", "entry_id", explode(sequence(min_rank, max_rank)).alias("place")
    )
    return candidate_ranks.join(ranked_lines.hint("merge"), ["hub", "place"]).drop(
        "place"
    )


def _expand_frontier_via_hubs(
    frontier: DataFrame,
    hubs: Sequence[DataFrame],
    visited: DataFrame,
    matching: DataFrame,
) -> DataFrame:
    """Distribute each hub's unvisited lines round-robin across its frontier entries, unmatched lines first."""
    entries, entry_counts = _rank_hub_members(
        hubs[0].join(frontier, "entry_id"), "entry_id"
    )
    unvisited = hubs[1].join(visited, "line_id", "left_anti")
    matched_entries = matching.select(*PAIR_ID_COLUMNS).toDF("holder", "line_id")
    lines, _ = _rank_hub_members(
        unvisited.join(matched_entries, "line_id", "left"), "holder", "line_id"
    )
    assigned_lines = join_lookup(lines, entry_counts, ["hub"], "inner").withColumn(
        "place", (col("place") - 1) % col("members") + 1
    )
    return join_lookup(assigned_lines, entries, ["hub", "place"], "inner")


def _find_augmenting_paths(
    candidates: DataFrame, hubs: Sequence[DataFrame], matching: DataFrame, seed: int
) -> DataFrame:
    """Return the new pairs along vertex-disjoint augmenting paths, each of which matches one more entry.

    Runs a multi-source BFS with one tree per unmatched entry. A line joins the first tree to reach it, and
    a tree stops when it reaches an unmatched line. If none does, the matching is already maximum.
    """
    empty_path = array().cast("array<struct<entry_id: bigint, line_id: bigint>>")
    entries = union_all(df.select("entry_id") for df in (candidates, *hubs[:1]))
    unmatched_entries = entries.distinct().join(matching, "entry_id", "left_anti")
    frontier = unmatched_entries.select(
        col("entry_id").alias("root"), "entry_id", empty_path.alias("moves")
    )
    visited = create_local_df(candidates.sparkSession, [], "line_id bigint")
    paths = []
    while True:
        hub_edges = (
            [_expand_frontier_via_hubs(frontier, hubs, visited, matching)]
            if hubs
            else []
        )
        extended_paths = union_all(
            [join_lookup(candidates, frontier, ["entry_id"], "inner"), *hub_edges]
        ).select(
            "line_id",
            xxhash64(lit(seed), *PAIR_ID_COLUMNS).alias("lot"),
            "root",
            array_append("moves", struct(*PAIR_ID_COLUMNS)).alias("moves"),
        )
        path_per_line = keep_least(
            join_lookup(extended_paths, visited, ["line_id"], "left_anti"),
            ["line_id"],
            ["lot"],
        )
        visited = materialize(
            union_all(
                [
                    path_per_line.join(matching, "line_id", "left"),
                    visited.select("line_id"),
                ]
            )
        )
        newly_visited = visited.filter(col("root").isNotNull())
        paths.append(
            keep_least(
                newly_visited.filter(col("entry_id").isNull()), ["root"], ["lot"]
            )
        )
        frontier = join_lookup(newly_visited, paths[-1], ["root"], "left_anti").select(
            "root", "entry_id", "moves"
        )
        if frontier.isEmpty():
            return materialize(union_all(paths).select(inline("moves")))


def _solve_maximum_matching_distributed(
    clusters: DataFrame, batch_size: int
) -> DataFrame:
    """Solve one hash bucket of each cluster in a task, then augment that matching to a maximum over the full cluster."""
    bucket_counts = clusters.groupBy("cluster").agg(
        ceil(F.count("*") / batch_size).alias("portions")
    )
    first_bucket = join_lookup(clusters, bucket_counts, ["cluster"]).filter(
        pmod(xxhash64(*PAIR_ID_COLUMNS), "portions") == 0
    )
    initial_matching = _solve_groups(
        first_bucket, ["cluster"], PAIR_ID_COLUMNS, _solve_maximum_matching
    )
    return augment_matching(initial_matching, clusters)


def augment_matching(
    matching: DataFrame, candidates: DataFrame, hubs: Sequence[DataFrame] = ()
) -> DataFrame:
    """Extend a matching to a maximum matching over the explicit candidates and those implied by the hubs."""
    matching, candidates = (
        materialize(pairs.select(*PAIR_ID_COLUMNS)) for pairs in (matching, candidates)
    )
    for iteration in count():
        new_pairs = _find_augmenting_paths(candidates, hubs, matching, iteration)
        if new_pairs.isEmpty():
            break
        matching = materialize(
            matching.join(new_pairs, "entry_id", "left_anti").unionByName(new_pairs)
        )
    return matching


def maximum_assignment(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return a maximum-cardinality matching of the candidates. An invoice must not appear in more than one group.

    Invoices with a single candidate are matched first, which never reduces the size of the result. Groups
    that are small after that are solved within tasks. Large groups are split into connected components,
    and any component that is still too large is solved with joins.
    """
    batch_size = settings.TASK_LINKS.of(candidates.sparkSession)
    degree_one_pairs = (
        with_degrees(candidates)
        .filter(least("entry_id_pairs", "line_id_pairs") == 1)
        .select(*PAIR_ID_COLUMNS)
    )
    forced_pairs = materialize(
        keep_least(keep_least(degree_one_pairs, ["entry_id"]), ["line_id"])
    )

    small, large = split_by_group_size(
        _filter_unassigned(
            candidates.select(*group_keys, *PAIR_ID_COLUMNS), forced_pairs
        ),
        group_keys,
        batch_size,
    )
    matchings = [
        forced_pairs,
        _solve_groups(small, group_keys, PAIR_ID_COLUMNS, _solve_maximum_matching),
    ]
    if large is not None:
        small, large = split_by_group_size(
            materialize(with_clusters(large)), ["cluster"], batch_size
        )
        matchings.append(
            _solve_groups(small, ["cluster"], PAIR_ID_COLUMNS, _solve_maximum_matching)
        )
    if large is not None:
        matchings.append(_solve_maximum_matching_distributed(large, batch_size))
    return candidates.join(union_all(matchings), list(PAIR_ID_COLUMNS), "left_semi")
