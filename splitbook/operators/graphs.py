"""Graph algorithms on edge lists. The number of iterations is logarithmic in path length.

Each iteration is materialized, so query plans stay small and losing an executor recomputes at
most one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.operators.joins import lookup_join, union_by_name
from splitbook.sources.workspace import materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable pair of distinct nodes with its shortest `distance` in hops.

    `edges` has two non-null columns, source and destination, whose names are preserved. Uses path
    doubling: once all paths up to length n are known, each longer path up to length 2n is a path
    of exactly length n followed by a known path.
    """
    distinct_edges = edges.toDF("start", "end").filter("start != end").distinct()
    paths = frontier = materialize(
        distinct_edges.withColumn("distance", F.lit(1)), "paths"
    )
    hops = 1
    while not frontier.isEmpty():
        prefixes = frontier.selectExpr("start", "end as via")
        extended_paths = (
            lookup_join(
                prefixes, paths.withColumnRenamed("start", "via"), ["via"], how="inner"
            )
            .filter("start != end")
            .groupBy("start", "end")
            .agg((F.min("distance") + hops).alias("distance"))
        )
        new_paths = materialize(
            extended_paths.join(paths, ["start", "end"], "anti"), "paths"
        )
        hops *= 2
        paths = paths.unionByName(new_paths)
        frontier = new_paths.filter(F.col("distance") == hops)
    return paths.toDF(*edges.columns, "distance")


def aggregate_descendants(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Aggregate the descendants (all other nodes with a path to it) of each `node` that has any.

    `edges` has two non-null columns, child and parent; `node_values` has a node and a numeric
    value. Returns the descendant `count`, the `total` of their values, their maximum distance as
    `depth`, and the number of `direct` children.

    Subtrees of any size or depth are contracted into their parent. Paths are enumerated only in
    the remaining core: nodes on cycles or with multiple parents, and their ancestors.
    """
    distinct_edges = materialize(
        edges.toDF("node", "up").filter("node != up").distinct(), "links"
    )
    parent_summary = distinct_edges.groupBy("node").agg(
        F.max("up").alias("up"), F.expr("count(*) > 1 as forks")
    )
    multi_parent_edges = lookup_join(
        distinct_edges,
        parent_summary.filter("forks").select("node"),
        ["node"],
        how="semi",
    )
    node_attributes = [
        parent_summary.selectExpr(
            "node", "if(forks, null, up) as up", "forks as in_core"
        ),
        multi_parent_edges.selectExpr("up as node", "true as in_core"),
        distinct_edges.selectExpr(
            "up as node", "false as in_core", "true as is_direct"
        ),
    ]
    agg_exprs = "max(up) as up", "max(in_core) as in_core", "count(is_direct) as direct"
    nodes = union_by_name(node_attributes).groupBy("node").agg(*map(F.expr, agg_exprs))
    subtrees = _aggregate_subtrees(
        nodes.join(node_values.toDF("node", "value"), "node", "left")
    )

    non_core_totals = _merge_partial_aggregates(
        subtrees.filter("not in_core").dropna(subset="up"), "up", F.lit(1)
    )
    core_nodes = subtrees.filter("in_core").selectExpr(
        "node", "1L as count", "value as total", "0 as depth"
    )
    node_weights = _merge_partial_aggregates(
        union_by_name([core_nodes, non_core_totals]), "node", F.lit(0)
    )
    core_paths = shortest_paths(
        lookup_join(distinct_edges, core_nodes.select("node"), ["node"], how="semi")
    )
    propagated_totals = _merge_partial_aggregates(
        lookup_join(core_paths, node_weights, ["node"]), "up", F.col("distance")
    )
    descendant_totals = _merge_partial_aggregates(
        union_by_name([non_core_totals, propagated_totals]), "node", F.lit(0)
    )
    return descendant_totals.join(subtrees.select("node", "direct"), "node")


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add `component`, the label of the connected component that contains the row's node.

    `edges` has two non-null columns and is treated as undirected. Each iteration assigns every node
    to a leader at most two hops away, then contracts the graph to the edges between those groups.
    """
    remaining_edges = _simple_graph(edges.toDF("node", "other"))
    contractions = []
    while not remaining_edges.isEmpty():
        leaders = _elect_leaders(remaining_edges, seed=len(contractions))
        contractions.append(leaders)
        partly_relabelled = lookup_join(remaining_edges, leaders, ["node"]).selectExpr(
            "other as node", "leader as other"
        )
        relabelled = lookup_join(partly_relabelled, leaders, ["node"]).selectExpr(
            "leader as node", "other"
        )
        remaining_edges = _simple_graph(relabelled)

    # Resolve contractions in reverse, so the label table grows gradually and `df` is joined once.
    labels = remaining_edges.selectExpr("node", "node as label").limit(0)
    for leaders in reversed(contractions):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = lookup_join(leaders, leader_labels, ["leader"]).selectExpr(
            "node", "coalesce(label, leader) as label"
        )
    labelled = lookup_join(df, labels.toDF(node_col, "component"), [node_col])
    return labelled.withColumn("component", F.coalesce("component", node_col))


def _aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Aggregate each node's subtree along single-parent `up` edges and propagate `in_core` upwards.

    Uses pointer jumping: each iteration sends a node's partial aggregate to the ancestor `hops`
    edges above it, then doubles `hops`. Once the set of receivers stops shrinking, it contains
    exactly the nodes on cycles.
    """
    initial_exprs = "up as far", "1L as count", "value as total", "0 as depth"
    state = materialize(nodes.selectExpr("*", *initial_exprs), "subtrees")
    hops, prev_receiver_count = 1, 0
    while (receiver_count := state.agg(F.count_distinct("far")).first()[0]) not in (
        0,
        prev_receiver_count,
    ):
        with_next_ancestor = lookup_join(
            state, state.selectExpr("node as far", "far as further"), ["far"]
        )
        messages = state.dropna(subset="far").selectExpr(
            "far as node", "count", "total", f"depth + {hops} as depth", "in_core"
        )
        max_agg_cols = ("depth", "in_core", "up", "value", "direct")
        merged = (
            union_by_name([with_next_ancestor, messages])
            .groupBy("node")
            .agg(
                F.max("further").alias("far"),
                *(F.sum(name).alias(name) for name in ("count", "total")),
                *(F.max(name).alias(name) for name in max_agg_cols),
            )
        )
        state = materialize(merged, "subtrees")
        hops = 2 * hops
        prev_receiver_count = receiver_count
    cycle_nodes = state.selectExpr("far as node", "true as loops").distinct()
    in_core = F.expr("in_core or loops is not null")
    return materialize(
        state.join(cycle_nodes, "node", "left").withColumn("in_core", in_core), "trees"
    )


def _merge_partial_aggregates(
    partials: DataFrame, node_col: str, distance: Column
) -> DataFrame:
    return partials.groupBy(F.col(node_col).alias("node")).agg(
        F.sum("count").alias("count"),
        F.sum("total").alias("total"),
        F.max(F.col("depth") + distance).alias("depth"),
    )


def _simple_graph(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(node, other) as node", "greatest(node, other) as other"
    )
    return materialize(canonical_edges.filter("node != other").distinct(), "edges")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node its lowest-hash neighbour as leader, or that neighbour's candidate if lower.

    A star graph of any size contracts in one iteration. Reseeding the hash each iteration keeps
    convergence on long chains independent of the node IDs.
    """
    symmetrize_expr = "inline(array((node, other), (other as node, node as other)))"
    candidates = (
        edges.selectExpr(symmetrize_expr)
        .groupBy("node")
        .agg(F.expr(f"min((xxhash64({seed}, other) as hash, other as name)) as pick"))
    )
    second_hop = candidates.selectExpr("node as picked", "pick as next_pick")
    joined = lookup_join(
        candidates.withColumn("picked", F.col("pick.name")), second_hop, ["picked"]
    )
    leaders = joined.selectExpr("node", "least(pick, next_pick).name as leader")
    return materialize(leaders, "leaders")
