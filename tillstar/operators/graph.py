"""Connected components and PageRank, built from joins and aggregations that handle degree skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join, tiled_join
from tillstar.operators.lineage import (
    IterationMaterializer,
    materialize,
    materialize_with_metrics,
    materialized,
)
from tillstar.operators.pairs import with_group_sizes

# Number of PageRank iterations planned as one query before the lineage is truncated.
CHECKPOINT_INTERVAL = 3
# Groups up to this size are cheaper per iteration as weighted edges than as a per-group sum.
SMALL_GROUP_THRESHOLD = 16
# Approximate maximum number of edges in one adjacency list row.
EDGES_PER_ROW = 4096


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns. Roots get no output row. The algorithm alternates large-star
    and small-star steps (Kiveris et al., 2014), so even a long chain converges in a few iterations.
    """
    links = edges.toDF("one", "other").filter("one <> other")
    links = links.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    materializer = IterationMaterializer()
    links = materializer.store(links.distinct())
    while not _is_star_forest(links):
        links = materializer.store(_small_star(_large_star(links)))
    return links


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    by_node = _symmetrize_edges(links).groupBy("node")
    node_status = by_node.agg(
        F.expr("bool_or(neighbour < node) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = links.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = lookup_join(links, min_neighbours, "root")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = lookup_join(links, min_neighbours, "node")
    node_expr = "if(root = smallest, node, root)"
    return joined.selectExpr(f"{node_expr} AS node", "smallest AS root").distinct()


def co_membership_pagerank(
    memberships: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank over items, weighting each edge by the number of shared groups.

    Takes distinct rows of ``grp`` and ``item``. Returns ``item``, ``neighbours`` and ``score`` for
    items with at least one neighbour.

    Small groups are aggregated into weighted edges once. These are stored as adjacency lists with
    numeric node IDs, so each iteration shuffles little more than partial sums. Large groups are
    never expanded into edges: each member receives the group total minus its own contribution.
    Each iteration is therefore linear in the number of memberships.
    """
    with materialized(
        with_group_sizes(memberships).filter("members > 1")
    ) as with_sizes:
        nodes, metrics = materialize_with_metrics(
            with_sizes.groupBy("item")
            .agg(
                F.expr("sum(members - 1) AS strength"),
                F.expr(f"count_if(members > {SMALL_GROUP_THRESHOLD}) AS large_groups"),
                F.expr(
                    f"max(if(members > {SMALL_GROUP_THRESHOLD}, struct(members, grp), NULL)) AS largest"
                ),
            )
            .withColumn("node", F.monotonically_increasing_id()),
            count="greatest(count(*), 1)",
        )
        node_lookup = nodes.selectExpr(
            "item", "node", "strength", "largest.grp AS home"
        )
        members = materialize(
            lookup_join(with_sizes, node_lookup, "item", "inner").drop("item")
        )
    large_groups = materialize(members.filter(f"members > {SMALL_GROUP_THRESHOLD}"))
    edges = materialize(
        _build_adjacency_lists(
            members.filter(f"members <= {SMALL_GROUP_THRESHOLD}"), nodes
        )
    )
    # A negative-weight self-loop cancels an item's own contribution to its large groups' totals.
    self_loops = nodes.filter("large_groups > 0").selectExpr(
        "node", "strength", "array(node) AS others", "array(-large_groups) AS weights"
    )
    adjacency = edges.drop("home").unionByName(self_loops)

    scores = nodes.select("node", F.lit(1 / metrics["count"]).alias("score"))
    score_expr = (
        f"{(1 - damping) / metrics['count']!r}D + {damping!r}D * sum(sent) AS score"
    )
    materializer = IterationMaterializer()
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = materializer.store(scores)
        scores = (
            _propagate_scores(scores, adjacency, large_groups)
            .groupBy("node")
            .agg(F.expr(score_expr))
        )
    return (
        _count_neighbours(edges, large_groups, nodes).join(scores, "node").drop("node")
    )


def _build_adjacency_lists(small_groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collect each node's small-group neighbours (``others``) and edge ``weights`` into arrays."""
    member_expr = f"struct(node, strength div {EDGES_PER_ROW} + 1 AS parts)"
    adjacency = (
        small_groups.groupBy("grp")
        .agg(F.expr(f"collect_list({member_expr}) AS met"))
        .selectExpr("inline(met)", "met.node AS others")
        .selectExpr("node", "parts", "explode(others) AS other")
        .filter("node <> other")
        .selectExpr("node", "other", "pmod(xxhash64(other), parts) AS part")
        .groupBy("node", "part", "other")
        .agg(F.count("*").alias("weight"))
        .repartition("node", "part")
        .groupBy("node", "part")
        .agg(F.expr("sort_array(collect_list(struct(weight, other))) AS met"))
    )
    return lookup_join(adjacency, nodes, "node", "inner").selectExpr(
        "node",
        "strength",
        "largest.grp AS home",
        "met.other AS others",
        "met.weight AS weights",
    )


def _propagate_scores(
    scores: DataFrame, adjacency: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Return the contributions (``sent``) each ``node`` receives from edges and large groups."""
    edge_contribs = (
        lookup_join(adjacency, scores, "node", "inner")
        .selectExpr(
            "score / strength AS share",
            "weights",
            "posexplode(others) AS (index, other)",
        )
        .selectExpr("other AS node", "weights[index] * share AS sent")
    )
    by_group = lookup_join(large_groups, scores, "node", "inner").groupBy("grp")
    group_contribs = lookup_join(
        large_groups,
        by_group.agg(F.expr("sum(score / strength) AS sent")),
        "grp",
        "inner",
    )
    return edge_contribs.union(group_contribs.select("node", "sent"))


def _count_neighbours(
    edges: DataFrame, large_groups: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Count each item's neighbours without enumerating its largest large group (``home``)."""
    members = large_groups.selectExpr("grp", "node AS other")
    large_pairs = tiled_join(
        large_groups.filter("grp <> home").select("grp", "node", "home"),
        members,
        ["grp"],
    )
    small_pairs = edges.filter("home IS NOT NULL").selectExpr(
        "node", "home", "explode(others) AS other"
    )
    pairs = large_pairs.drop("grp").unionByName(small_pairs).distinct()
    member_lookup = members.withColumnRenamed("grp", "home")
    outside_largest = lookup_join(
        pairs, member_lookup, ["home", "other"], "left_anti"
    ).selectExpr("node", "1 AS n")
    counts = outside_largest.union(
        edges.filter("home IS NULL").selectExpr("node", "size(others)")
    )
    return nodes.join(
        counts.groupBy("node").agg(F.sum("n").alias("n")), "node", "left"
    ).selectExpr(
        "node",
        "item",
        "coalesce(largest.members - 1, 0) + coalesce(n, 0) AS neighbours",
    )
