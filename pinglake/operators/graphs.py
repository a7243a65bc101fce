"""Join-based graph algorithms. Each iteration is written to shared storage, so executor loss costs one iteration."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.operators.skew import lookup_join
from pinglake.session import cached, task_count
from pinglake.sources.parquet import save
from pinglake.workspace import materialize, create_scratch_folder


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.expr("min(low) AS smallest")
    )
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "nvl(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.expr("min(low) AS smallest"))
    return edges.join(min_neighbours, "high").selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``edges`` (``src``, ``dst``) to the smallest node in its ``component``.

    The smallest nodes themselves are omitted. Uses the alternating star contraction of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which needs about log n iterations even for one long chain.
    """
    oriented_edges = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    stars = materialize(oriented_edges.distinct())
    while True:
        endpoints = stars.selectExpr(
            "stack(2, high, true, low, false) AS (node, is_leaf)"
        )
        node_status = endpoints.groupBy("node").agg(
            F.expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
        )
        if node_status.filter("unsettled").isEmpty():
            return stars.selectExpr("high AS node", "low AS component")
        stars = materialize(_small_star(_large_star(stars)).distinct())


def find_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` and 1-based ``depth`` of each ``node`` in a forest defined by a nullable ``parent``.

    Uses pointer jumping, so chains of length n take log n iterations.
    """
    state = materialize(
        links.selectExpr(
            "node",
            "nvl(parent, node) AS root",
            "nvl2(parent, 2, 1) AS depth",
            "parent IS NULL AS done",
        )
    )
    while not state.filter("NOT done").isEmpty():
        ancestors = state.selectExpr(
            "node AS root", "struct(root, depth, done) AS ahead"
        )
        updated = lookup_join(state.filter("NOT done"), ancestors, ["root"]).selectExpr(
            "node",
            "nvl(ahead.root, root) AS root",
            "depth + nvl(ahead.depth, 1) - 1 AS depth",
            "nvl(ahead.done, true) AS done",
        )
        state = materialize(state.filter("done").unionByName(updated))
    return state.drop("done")


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for each ``node`` that can reach a target along ``edges`` (``src``, ``dst``).

    Ties are broken by the smallest ``target``. ``targets`` needs a ``node`` column, and its nodes are omitted from
    the result. Runs a multi-source breadth-first search backwards from the targets, writing each node once.
    """
    spark = edges.sparkSession
    incoming = materialize(edges.selectExpr("src", "dst AS node").distinct())
    levels_dir = create_scratch_folder(spark, "levels")
    level = targets.distinct().selectExpr("node", "0 AS hops", "node AS target")
    for hops in count(1):
        frontier = save(level, levels_dir.path(str(hops)))
        visited = (
            spark.read.schema(frontier.schema)
            .option("recursiveFileLookup", "true")
            .parquet(levels_dir.uri)
        )
        if frontier.isEmpty():
            return visited.filter("hops > 0")
        predecessors = (
            incoming.join(frontier, "node")
            .groupBy("src")
            .agg(F.expr("min(target) AS target"))
        )
        level = predecessors.selectExpr(
            "src AS node", f"{hops} AS hops", "target"
        ).join(visited, "node", "left_anti")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over ``edges`` (``src``, ``dst``, ``weight``), starting from uniform scores.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. Dangling nodes (no outgoing edges) distribute their
    score across all nodes, so the scores always sum to 1.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, src, 0L, weight, dst, weight, 0L) AS (node, weight_in, weight_out)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.expr("sum(weight_in) AS weight_in"),
            F.expr("sum(weight_out) AS weight_out"),
        )
    )
    num_nodes = max(nodes.count(), 1)
    edge_shares = edges.join(
        nodes.selectExpr("node AS src", "weight_out"), "src"
    ).selectExpr("src AS node", "dst", f"{damping}D * weight / weight_out AS share")
    # Zero-weight self-loops keep nodes without incoming edges in each iteration's result.
    shares = edge_shares.union(
        nodes.filter("weight_in = 0").selectExpr("node", "node AS dst", "0D AS share")
    )

    scores = nodes.selectExpr("node", f"1D / {num_nodes} AS score")
    # Partition and sort the edges once, so only the scores are shuffled in each iteration.
    with cached(
        shares.repartition(task_count(edges.sparkSession), "node").sortWithinPartitions(
            "node"
        )
    ) as partitioned:
        for _ in range(iterations):
            contributions = partitioned.join(scores, "node").groupBy(
                F.expr("dst AS node")
            )
            incoming_scores = materialize(
                contributions.agg(F.expr("sum(share * score) AS score"))
            )
            # Redistribute the score lost to damping and dangling nodes uniformly.
            residual = incoming_scores.selectExpr(
                f"(1 - sum(score)) / {num_nodes}"
            ).scalar()
            scores = incoming_scores.withColumn("rest", residual).selectExpr(
                "node", "score + rest AS score"
            )
    return nodes.join(scores, "node")
