"""Multi-source shortest path search with no limit on path length."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import RepeatedJoin, can_broadcast, skew_join
from flowlens.operators.ordered import first_row
from flowlens.sources.scratch import ScratchTable, read_scratch_tables

_MAX_RELAXATION_STEPS = 16


@dataclass(frozen=True)
class PathRules:
    """Rules for extending and comparing paths. Edges run from ``address`` to ``next_address``.

    The search keeps the minimum ``cost`` for each value of ``keys``, which include the address reached. ``follow``
    maps paths joined with their outgoing edges to candidate paths to the edges' destinations. ``concatenate``
    combines each edge with its predecessor, in the ``before`` column, into a single equivalent edge.
    """

    keys: Sequence[str]
    cost: Sequence[str]
    follow: Callable[[DataFrame], DataFrame]
    concatenate: Callable[[DataFrame], DataFrame]

    def cheapest(self, candidates: DataFrame) -> DataFrame:
        """Return the lowest-cost candidate for each key."""
        return first_row(candidates, self.keys, self.cost)


def _filter_improved_paths(
    candidates: ScratchTable, known: DataFrame, rules: PathRules
) -> DataFrame:
    """Return candidates cheaper than any known path. Small sets are broadcast to avoid shuffling all of ``known``."""
    if can_broadcast(known.sparkSession, candidates.size):
        known = known.join(
            F.broadcast(candidates.frame.select(*rules.keys)),
            list(rules.keys),
            "left_semi",
        )
    combined = known.withColumn("is_new", F.lit(False)).unionByName(
        candidates.frame.withColumn("is_new", F.lit(True))
    )
    return (
        first_row(combined, rules.keys, [*rules.cost, "is_new"])
        .filter("is_new")
        .drop("is_new")
    )


def _run_relaxation_steps(
    steps: list[ScratchTable], join_edges: RepeatedJoin, rules: PathRules
) -> list[ScratchTable]:
    """Run up to ``_MAX_RELAXATION_STEPS`` steps, each storing only the candidates that extend newly improved paths.

    If the search hasn't converged by then, all candidate tables except the last are compacted into one.
    """
    for _ in range(_MAX_RELAXATION_STEPS):
        *previous, candidates = steps
        if not candidates.rows:
            return steps
        frontier = (
            _filter_improved_paths(candidates, read_scratch_tables(previous), rules)
            if previous
            else candidates.frame
        )
        steps = [
            *steps,
            ScratchTable(
                rules.cheapest(rules.follow(join_edges(frontier, candidates.size)))
            ),
        ]
    *previous, candidates = steps
    compacted = ScratchTable(rules.cheapest(read_scratch_tables(previous)))
    for table in previous:
        table.discard()
    return [compacted, candidates]


def _build_shortcut_edges(
    edges: DataFrame, visited: DataFrame, rules: PathRules
) -> list[ScratchTable]:
    """Build shortcuts spanning 1, 2, 4, 8, ... edges into each unvisited address by path doubling.

    Every shortcut is a real path, so it can't change the result. There is at most one per address and length.
    """
    order_by = [
        *(name for name in edges.columns if name not in ("address", "next_address")),
        "address",
    ]
    in_edges = first_row(edges, ["next_address"], order_by)
    levels = [
        ScratchTable(
            in_edges.join(
                visited.selectExpr("address AS next_address"),
                "next_address",
                "left_anti",
            )
        )
    ]
    while levels[-1].rows and 2 ** len(levels) <= levels[0].rows:
        level = levels[-1]
        predecessors = level.frame.selectExpr(
            "next_address AS address", "struct(*) AS before"
        )
        doubled = rules.concatenate(
            skew_join(level.frame, predecessors, ["address"], "inner", 2 * level.size)
        )
        levels.append(ScratchTable(doubled.filter("address != next_address")))
    return levels


def find_min_costs(sources: DataFrame, edges: DataFrame, rules: PathRules) -> DataFrame:
    """Return the minimum cost of reaching each key from ``sources``.

    Transfer graphs are shallow, apart from long chains of single-use wallets. If the initial steps don't converge,
    shortcut edges are added so that such chains are traversed in a logarithmic number of additional steps.
    """
    with RepeatedJoin(edges, ["address"]) as join_edges:
        steps = _run_relaxation_steps(
            [ScratchTable(rules.cheapest(sources))], join_edges, rules
        )
    if steps[-1].rows:
        shortcuts = _build_shortcut_edges(edges, read_scratch_tables(steps), rules)
        with RepeatedJoin(
            edges.unionByName(read_scratch_tables(shortcuts)), ["address"]
        ) as join_edges:
            while steps[-1].rows:
                steps = _run_relaxation_steps(steps, join_edges, rules)
        for table in shortcuts:
            table.discard()
    return rules.cheapest(read_scratch_tables(steps))
