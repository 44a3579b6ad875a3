"""Connected components and shortest paths for undirected graphs with edge columns ``a`` and ``b``.

Each iteration is materialized to shared storage to truncate lineage and tolerate executor loss.
High-degree nodes are salted in every join.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.skew import HotKeys, skew_aware_join
from rollcall.session import get_shuffle_partitions
from rollcall.sources.files import write_bucketed
from rollcall.sources.folders import Folder
from rollcall.workspace import materialize, materialize_measured, temporary_workspace


def connected_components(
    edges: DataFrame, workspace: Folder | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They never add edges, and shorten a chain geometrically. Only the
    final result is retained, under ``workspace`` if provided.
    """
    oriented = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    with temporary_workspace(edges.sparkSession) as temp_dir:
        current_edges, metrics = materialize_measured(
            oriented.where(F.col("high") != F.col("low")), temp_dir
        )
        while metrics["rows"]:
            next_edges = _small_star(
                _large_star(current_edges, metrics["rows"]), metrics["rows"]
            )
            current_edges, metrics = materialize_measured(
                next_edges, temp_dir, moves=F.count_if("moved")
            )
            if not metrics["moves"]:
                break
        return materialize(
            current_edges.select("high", "low").toDF("node", "root"), workspace
        )


def _large_star(edges: DataFrame, size: int) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return skew_aware_join(
        edges, min_neighbours, ["low"], ["high"], "left", size
    ).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame, size: int) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_min_edge = F.col("low") == F.col("least")
    return (
        skew_aware_join(edges, min_neighbours, ["high"], ["low"], row_count=size)
        .select(
            F.when(is_min_edge, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low"),
            (F.col("moved") | ~is_min_edge).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def nearest_sources(
    edges: DataFrame, sources: DataFrame, workspace: Folder | None = None
) -> DataFrame:
    """Return each reachable ``node`` with its ``distance`` to the nearest ``source``.

    Ties are broken by the smallest source. ``sources`` holds the distinct starting nodes in its
    ``node`` column, and ``edges`` must not contain duplicates.

    Plain breadth-first search takes one iteration per hop. Here unbranched chains are first
    contracted by pointer doubling, so the search takes one iteration per junction instead. Each
    iteration writes only the improved nodes, and the arcs are bucketed to avoid shuffling them.
    Only the final result is retained.
    """
    with temporary_workspace(edges.sparkSession) as temp_dir:
        arcs, arc_count = _arcs_to_junctions(edges, sources, temp_dir)
        hot_keys = HotKeys.find(arcs, ["end"], arc_count)
        junction_arcs = arcs.where("from_junction")
        num_buckets = get_shuffle_partitions(edges.sparkSession)
        regular_arcs = junction_arcs.where(~hot_keys.is_hot()).select(
            "end", "node", "length"
        )
        regular_arcs = write_bucketed(
            regular_arcs.repartition(num_buckets, "end"),
            temp_dir / "arcs",
            "end",
            num_buckets,
        )

        initial_best = F.struct(
            F.lit(0).cast("bigint").alias("distance"), F.col("node").alias("source")
        )
        frontiers, improved_count = [
            sources.select("node", initial_best.alias("best"))
        ], 1
        while improved_count:
            frontier_ends = frontiers[-1].toDF("end", "best")
            candidates = _candidate_distances(regular_arcs.join(frontier_ends, "end"))
            if hot_keys:
                hot_arcs = junction_arcs.where(hot_keys.is_hot())
                candidates = candidates.union(
                    _candidate_distances(
                        hot_keys.join(hot_arcs, frontier_ends, ["node"])
                    )
                )
            visited = reduce(DataFrame.union, frontiers).toDF("reached", "earlier")
            not_improved = (F.col("node") == F.col("reached")) & (
                F.col("best") >= F.col("earlier")
            )
            improved = _min_distance_per_node(candidates).join(
                visited, not_improved, "left_anti"
            )
            frontier, metrics = materialize_measured(improved, temp_dir)
            frontiers, improved_count = [*frontiers, frontier], metrics["rows"]

        junctions = _min_distance_per_node(reduce(DataFrame.union, frontiers))
        chain_arcs = hot_keys.join(
            arcs.where("NOT from_junction"), junctions.toDF("end", "best"), ["node"]
        )
        return materialize(
            junctions.union(
                _min_distance_per_node(_candidate_distances(chain_arcs))
            ).select("node", "best.*"),
            workspace,
        )


def _candidate_distances(arcs: DataFrame) -> DataFrame:
    """Return a candidate for each arc's ``node``: its end's ``best`` distance plus the arc length."""
    candidate = F.col("best").withField(
        "distance", F.col("best.distance") + F.col("length")
    )
    return arcs.select("node", candidate.alias("best"))


def _min_distance_per_node(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("node").agg(F.min("best").alias("best"))


def _arcs_to_junctions(
    edges: DataFrame, sources: DataFrame, temp_dir: Folder
) -> tuple[DataFrame, int]:
    """Follow each edge out of each ``node`` to the next junction, recording ``end`` and ``length``.

    A junction is a source or a node whose degree is not two. Each arc tracks the node after its
    start (``first``) and the node before its end (``last``) to prevent backtracking. Returns the
    completed arcs and the number of directed edges.
    """
    directed_edges = (
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "end")
    )
    grouped_by_node = directed_edges.unionByName(
        sources, allowMissingColumns=True
    ).groupBy("node")
    is_junction = ((F.count("end") != 2) | F.bool_or(F.isnull("end"))).alias("junction")
    nodes, metrics = materialize_measured(
        grouped_by_node.agg(F.count("end").alias("edges"), is_junction),
        temp_dir,
        arcs=F.sum("edges"),
    )
    arc_count = metrics["arcs"] or 0
    junction_flags = nodes.drop("edges")
    start_flags = junction_flags.toDF("node", "from_junction")
    end_flags = junction_flags.toDF("end", "done")
    flagged_edges = skew_aware_join(
        directed_edges, start_flags, ["node"], ["end"], row_count=arc_count
    )
    arcs = skew_aware_join(
        flagged_edges, end_flags, ["end"], ["node"], row_count=arc_count
    ).withColumns(
        {
            "first": F.col("end"),
            "last": F.col("node"),
            "length": F.lit(1).cast("bigint"),
        }
    )
    completed_batches = []
    while True:
        arcs, metrics = materialize_measured(arcs, temp_dir, done=F.count_if("done"))
        completed_batches.append(arcs.where("done"))
        completed_arcs = reduce(DataFrame.unionByName, completed_batches)
        pending_arcs = arcs.where(~F.col("done"))
        # If no arc reached a junction, the remaining arcs belong to isolated cycles.
        if metrics["done"] in (0, metrics["rows"]):
            return completed_arcs, arc_count
        arcs = _extend_arcs(
            pending_arcs,
            pending_arcs.unionByName(completed_arcs).where(~F.col("from_junction")),
        )


def _extend_arcs(arcs: DataFrame, next_arcs: DataFrame) -> DataFrame:
    """Extend each arc with the arc that continues from its end without backtracking."""
    tails = next_arcs.select(
        F.col("node").alias("end"), F.struct(*next_arcs.columns).alias("tail")
    )
    return (
        arcs.join(tails, "end")
        .where(F.col("tail.first") != F.col("last"))
        .select(
            "node",
            "from_junction",
            "first",
            "tail.last",
            "tail.end",
            "tail.done",
            (F.col("length") + F.col("tail.length")).alias("length"),
        )
    )
