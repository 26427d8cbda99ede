"""Connected components and shortest distances, computed with iterative joins over materialized tables."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log2,
    struct,
    xxhash64,
)

from tallymill.operators.skew import fits_broadcast, skew_safe_join
from tallymill.sources.scratch import materialize, create_scratch_dir

# Breadth-first search (BFS) prunes visited teams after every large frontier, and at least this often.
STEPS_BETWEEN_PRUNING = 6

# BFS finishes on the driver once pruning leaves at most this many memberships (a few megabytes).
TAIL_MEMBERSHIPS = 50_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label every ``node`` with its connected ``component``, identified by one of the component's nodes.

    ``input_edges`` has the columns ``node`` and ``neighbour`` and is treated as undirected. A node with
    only a self-loop forms its own component.

    Each iteration merges nearby nodes and contracts the edges between them. The graph shrinks
    severalfold each time, so even a long chain converges in a few iterations.
    """
    bidirectional_expr = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    edges = materialize(input_edges.selectExpr(bidirectional_expr).distinct())
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(_choose_merge_targets(edges, seed=f"step {len(mappings)}"))
        edges = _contract_edges(edges, mappings[-1])

    labels = mappings.pop()
    for mapping in reversed(mappings):
        merged = skew_safe_join(
            mapping, labels.toDF("component", "merged_into"), ["component"], "left"
        )
        labels = materialize(
            merged.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def _choose_merge_targets(edges: DataFrame, seed: str) -> DataFrame:
    """Map each node to its highest-priority neighbour, then refine the target with two rounds of pointer jumping.

    High-degree nodes take priority, so whole neighbourhoods merge at once. Ties within a degree tier
    are broken by a hash that is reseeded in every iteration.
    """
    priority = struct(
        (-floor(log2(count("*")))).alias("tier"),
        xxhash64("node", lit(seed)).alias("lot"),
        "node",
    )
    targets = materialize(
        skew_safe_join(
            edges, edges.groupBy("node").agg(priority.alias("pick")), ["node"]
        )
        .groupBy(col("neighbour").alias("node"))
        .agg(F.min("pick").alias("pick"))
    )
    for _ in range(2):
        next_hops = skew_safe_join(
            targets.withColumn("via", col("pick.node")),
            targets.toDF("via", "next_pick"),
            ["via"],
        )
        targets = next_hops.select("node", least("pick", "next_pick").alias("pick"))
    return materialize(targets.select("node", col("pick.node").alias("component")))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints with their components, dropping self-loops and duplicate edges.

    Each pass relabels one endpoint and reverses the edge. Edges are symmetric, so both endpoints have
    the same hot keys.
    """
    relabelled = edges
    for _ in range(2):
        relabelled = skew_safe_join(relabelled, mapping, ["node"], probe=edges).select(
            col("neighbour").alias("node"), col("component").alias("neighbour")
        )
    return materialize(relabelled.filter(col("node") != col("neighbour")).distinct())


def bipartite_shortest_distances(memberships: DataFrame, start: str) -> DataFrame:
    """Return every ``member`` with their shortest ``distance`` from ``start``, or null if unreachable.

    ``memberships`` has the columns ``team`` and ``member``; teammates are at distance 1. The BFS alternates
    between members and teams, so it never generates member pairs, and has no depth limit. All levels are
    written to one scratch table, and a deep search only scans the memberships it can still reach.
    """
    spark = memberships.sparkSession
    scratch_dir = create_scratch_dir(memberships.sparkSession)
    remaining = memberships = materialize(memberships)
    all_members = memberships.select("member", lit(None).cast("int").alias("distance"))

    def write_level(members: DataFrame, level: int) -> DataFrame:
        members.write.parquet(f"{scratch_dir}/{level}")
        return (
            spark.read.schema(all_members.schema)
            .parquet(f"{scratch_dir}/{level}")
            .select("member")
        )

    distance = 0
    source = memberships.filter(col("member") == start).select("member").distinct()
    previous = frontier = write_level(
        source.withColumn("distance", lit(distance)), distance
    )
    while not frontier.isEmpty():
        distance += 1
        teams = _expand_frontier(frontier, remaining, "team")
        if not fits_broadcast(teams):
            # The size estimate is inherited from the memberships; materialize to get the actual size.
            teams = materialize(teams)
        # A teammate is at most one step closer to the start, so only the last two levels need excluding.
        unvisited = _expand_frontier(teams, remaining, "member").join(
            previous.union(frontier), "member", "left_anti"
        )
        if distance % STEPS_BETWEEN_PRUNING == 0:
            visited_teams = _expand_frontier(
                _read_levels(all_members, scratch_dir).select("member"),
                remaining,
                "team",
            )
            remaining = materialize(
                skew_safe_join(remaining, visited_teams, ["team"], "left_anti")
            )
        elif not fits_broadcast(teams):
            remaining = materialize(
                skew_safe_join(remaining, teams, ["team"], "left_anti")
            )
        previous = frontier
        frontier = write_level(
            unvisited.withColumn("distance", lit(distance)), distance
        )

        if distance == 2 * STEPS_BETWEEN_PRUNING:
            remaining = _filter_reachable_memberships(frontier, remaining)
        if (
            distance % STEPS_BETWEEN_PRUNING == 0
            and remaining.count() <= TAIL_MEMBERSHIPS
        ):
            write_level(
                spark.createDataFrame(
                    _finish_bfs_locally(frontier, remaining, distance),
                    all_members.schema,
                ),
                distance + 1,
            )
            break
    return (
        all_members.union(_read_levels(all_members, scratch_dir))
        .groupBy("member")
        .agg(F.min("distance").alias("distance"))
    )


def _read_levels(template_df: DataFrame, scratch_dir: str) -> DataFrame:
    return template_df.sparkSession.read.schema(template_df.schema).parquet(
        scratch_dir, recursiveFileLookup=True
    )


def _filter_reachable_memberships(
    frontier: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Keep the memberships reachable from ``frontier``. Hash collisions can only cause false positives."""
    member = xxhash64(lit(0), "member").alias("node")
    team = xxhash64(lit(1), "team").alias("neighbour")
    labels = connected_components(memberships.select(member, team))
    reachable_components = (
        labels.join(frontier.select(member), "node", "left_semi")
        .select("component")
        .distinct()
    )
    nodes = skew_safe_join(labels, reachable_components, ["component"], "left_semi")
    return materialize(
        skew_safe_join(
            memberships.select("*", member), nodes, ["node"], "left_semi"
        ).drop("node")
    )


def _finish_bfs_locally(
    frontier: DataFrame, remaining: DataFrame, distance: int
) -> list[tuple]:
    """Finish the BFS over at most ``TAIL_MEMBERSHIPS`` memberships on the driver, avoiding a Spark job per level."""
    teams_by_member = defaultdict(list)
    members_by_team = defaultdict(list)
    for team, member in remaining.select("team", "member").collect():
        teams_by_member[member].append(team)
        members_by_team[team].append(member)
    level, distances = {
        row["member"]
        for row in _expand_frontier(frontier, remaining, "member").collect()
    }, {}
    while level:
        distances |= dict.fromkeys(level, distance)
        neighbours = (
            node
            for member in level
            for team in teams_by_member[member]
            for node in members_by_team.pop(team, ())
        )
        level, distance = {
            node for node in neighbours if node not in distances
        }, distance + 1
    return list(distances.items())


def _expand_frontier(
    frontier: DataFrame, memberships: DataFrame, target_col: str
) -> DataFrame:
    return (
        skew_safe_join(memberships, frontier, frontier.columns, "left_semi")
        .select(target_col)
        .distinct()
    )
