"""Connected components and PageRank, implemented with iterative joins."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.frames import union_by_name
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import RollingCheckpoint, materialize

_ITERATIONS_PER_PLAN = 5
_BROADCAST_NODES = 500_000


def connected_components(edges: DataFrame, max_task_edges: int = 200_000) -> DataFrame:
    """Return each ``node`` linked by ``edges`` (``a``, ``b``) and its ``component``, the component's smallest node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node is mapped to its neighbour with the
    lowest hash, which shrinks the graph by a constant factor per iteration even if it is one long chain. Once at most
    ``max_task_edges`` edges remain, another iteration is not worth its overhead, so one task finishes with union-find.
    """
    contractions, checkpoint = [], RollingCheckpoint()
    edges = checkpoint.replace(_drop_self_loops(edges))
    while edges.count() > max_task_edges:
        contraction = materialize(_min_neighbours(edges, seed=len(contractions)))
        contractions.append(contraction)
        for endpoint in ("a", "b"):
            edges_with_root = join_lookup(
                edges,
                contraction.withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
            )
            edges = edges_with_root.withColumn(endpoint, F.col("root")).drop("root")
        edges = checkpoint.replace(_drop_self_loops(edges))

    roots = materialize(_union_find(edges))
    for contraction in reversed(contractions):
        resolved = join_lookup(contraction, roots.toDF("root", "final_root"), ["root"])
        # A root missing from later iterations is final: its component was already contracted to a single node.
        roots = resolved.select("node", F.coalesce("final_root", "root").alias("root"))
    roots = materialize(roots)
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return join_lookup(roots, component_ids, ["root"], "inner").select(
        "node", "component"
    )


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    sorted_endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.where(F.col("a") != F.col("b")).select(*sorted_endpoints).distinct()


def _union_find(edges: DataFrame) -> DataFrame:
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parents[find(a)] = find(b)
        if parents:
            columns = {"node": list(parents), "root": [find(node) for node in parents]}
            yield pa.record_batch(
                {
                    name: pa.array(nodes, batch["a"].type)
                    for name, nodes in columns.items()
                }
            )

    return edges.coalesce(1).mapInArrow(find_roots, edges.toDF("node", "root").schema)


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_rank("a"), hash_rank("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("root"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` and its ``score`` after exactly ``iterations`` iterations, starting from uniform scores.

    ``edges`` has one row per ``source`` and ``target`` with a ``weight``. A dangling node (one with no outgoing
    edges) distributes its score evenly across all nodes.
    """
    size = max(nodes.count(), 1)
    transitions = materialize(_build_transition_matrix(nodes, edges, size))
    # Broadcast the scores if they are small enough, to avoid reshuffling the matrix. Otherwise co-partition by source.
    use_broadcast = size <= _BROADCAST_NODES
    transitions = transitions.repartition("target" if use_broadcast else "source")
    scores = transitions.groupBy(F.col("target").alias("node")).agg(
        F.max("even_share").alias("score")
    )
    join_condition = F.col("source").eqNullSafe(F.col("node"))
    updated_score = damping * F.sum(F.col("score") * F.col("share")) + (
        1 - damping
    ) * F.max("even_share")
    checkpoint = RollingCheckpoint()
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(
            scores.hint("broadcast" if use_broadcast else "shuffle_hash"),
            join_condition,
        )
        scores = contributions.groupBy(F.col("target").alias("node")).agg(
            updated_score.alias("score")
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = checkpoint.replace(scores)
    return scores.where(F.col("node").isNotNull())


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, size: int
) -> DataFrame:
    """Build the transition matrix, extended with a virtual node (null id) that aggregates all dangling nodes.

    The virtual node receives the same contributions as the dangling nodes and redistributes them uniformly. This
    limits each iteration to one join and one aggregation, with no separate pass to sum the dangling scores.
    ``even_share`` is what a target receives when a score of 1 is distributed uniformly over all nodes.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = join_lookup(edges, out_weights, ["source"], "inner").select(
        "source", "target", (F.col("weight") / F.col("outgoing")).alias("share")
    )
    dangling_nodes = nodes.join(
        out_weights, F.col("node") == F.col("source"), "left_anti"
    ).toDF("target")
    to_virtual = (
        join_lookup(transitions, dangling_nodes, ["target"], "left_semi")
        .groupBy("source")
        .agg(F.sum("share"))
    )
    from_virtual = union_by_name(
        [
            nodes.select(
                F.col("node").alias("target"), F.lit(1 / size).alias("even_share")
            ),
            dangling_nodes.agg((F.count("*") / size).alias("even_share")),
        ]
    )
    return union_by_name(
        [
            transitions,
            to_virtual.toDF("source", "share"),
            from_virtual.withColumn("share", F.col("even_share")),
        ]
    )
