"""Graph algorithms over edge tables with the columns `src`, `dst` and, where used, `weight`.

Each iteration is a join and an aggregation. Its result is materialized to shared storage, so
query plans stay short and a lost executor costs at most one iteration. The edges of high-degree
vertices are salted.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import Salting, salted_join
from rosterlake.session import shuffle_partitions
from rosterlake.sources.scratch import cached, materialize, materialize_with_metric

_MOST_BROADCAST_VERTICES = 1 << 20
_HAS_PENDING_MOVE = "wanted != community"


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)), *other_cols
    )


@contextmanager
def _vertex_value_joiner(
    edges: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins vertex values (`id`, ...) to their outgoing edges.

    The edges are partitioned and sorted once, so an iteration shuffles only the values.
    """
    salting = Salting(edges, ["src"])
    keys = salting.join_keys
    salted_edges = salting.spread(edges).repartition(
        shuffle_partitions(edges.sparkSession), *keys
    )
    with cached(salted_edges.sortWithinPartitions(*keys)) as cached_edges:

        def join_edges(values: DataFrame) -> DataFrame:
            return cached_edges.join(
                salting.replicate(values.withColumnRenamed("id", "src")), keys
            )

        yield join_edges


def _zero_weight_self_loops(vertices: DataFrame) -> DataFrame:
    """Build zero-weight self-loops to keep every vertex in aggregations without an outer join."""
    return vertices.select(
        F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("weight")
    )


def _get_vertices(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def page_rank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute weighted PageRank (`id`, `rank`) for a fixed number of iterations; ranks sum to 1.

    Rank that is not propagated along an edge (the teleport share and the rank of dangling
    vertices) is redistributed uniformly. It is measured while each iteration is materialized.
    """
    vertices, vertex_count = materialize_with_metric(_get_vertices(edges), F.count("*"))
    ranks = vertices.withColumn("rank", F.lit(1 / max(vertex_count, 1)))
    if vertex_count == 0:
        return ranks
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = salted_join(edges, out_weights, ["src"], "inner").select(
        "src", "dst", (damping * F.col("weight") / F.col("total")).alias("weight")
    )
    incoming_rank = F.sum(F.col("rank") * F.col("weight")).alias("rank")
    with _vertex_value_joiner(
        materialize(transitions.unionByName(_zero_weight_self_loops(vertices)))
    ) as join_edges:
        for _ in range(iterations):
            contributions = (
                join_edges(ranks).groupBy(F.col("dst").alias("id")).agg(incoming_rank)
            )
            contributions, propagated_rank = materialize_with_metric(
                contributions, F.sum("rank")
            )
            ranks = contributions.withColumn(
                "rank", F.col("rank") + (1 - propagated_rank) / vertex_count
            )
    return ranks


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex that has a neighbour with the smallest `id` of its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). These never increase the edge count, and reduce even a path
    graph to stars in a number of steps that is polylogarithmic in its length.
    """
    oriented_edges = edges.filter("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    oriented_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        # Large-star never raises a vertex's lower-neighbour count, so both steps share hot keys.
        salting = Salting(symmetrize_edges(oriented_edges), ["src"])
        oriented_edges = materialize(
            _small_star(_large_star(oriented_edges, salting), salting)
        )
    vertex_id = F.explode(F.array("src", "dst")).alias("id")
    return oriented_edges.select(vertex_id, F.col("dst").alias("component")).distinct()


def _get_min_neighbours(oriented_edges: DataFrame) -> DataFrame:
    return oriented_edges.groupBy("src").agg(F.min("dst").alias("lowest"))


def _large_star(oriented_edges: DataFrame, salting: Salting) -> DataFrame:
    """Connect each vertex's higher-id neighbours to the minimum of itself and its neighbours."""
    reversed_edges = oriented_edges.selectExpr("dst AS src", "src AS higher")
    joined = salting.join(reversed_edges, _get_min_neighbours(oriented_edges))
    return joined.selectExpr("higher AS src", "coalesce(lowest, src) AS dst").distinct()


def _small_star(oriented_edges: DataFrame, salting: Salting) -> DataFrame:
    """Connect each vertex and its lower-id neighbours to its minimum neighbour."""
    joined = salting.join(oriented_edges, _get_min_neighbours(oriented_edges), "inner")
    new_src = F.when(F.col("dst") == F.col("lowest"), F.col("src")).otherwise(
        F.col("dst")
    )
    return joined.select(new_src.alias("src"), F.col("lowest").alias("dst")).distinct()


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Return whether every vertex with a lower-id neighbour has degree 1."""
    degrees = (
        symmetrize_edges(oriented_edges)
        .groupBy("src")
        .agg(F.count("*").alias("edges"), F.min("dst").alias("lowest"))
    )
    return degrees.filter("lowest < src AND edges > 1").isEmpty()


def detect_communities(edges: DataFrame) -> DataFrame:
    """Detect communities (`id`, `community`) in an undirected graph by weighted label propagation.

    Each vertex adopts the label with the highest total weight among its neighbours, until
    convergence. Ties go to the current label, then to the smallest.

    Updates are synchronous while the intra-community weight keeps reaching a new maximum, but
    alternate iterations allow only moves to smaller labels, to stop neighbours from oscillating.
    Otherwise only an independent set of vertices is updated, which always increases that weight
    and so guarantees termination.

    The larger the graph, the longer its last few vertices take to converge. Those iterations are
    incremental: they shuffle and materialize only the neighbourhoods of updated vertices.
    """
    non_loop_edges = edges.filter("src != dst").select("src", "dst", "weight")
    directed_edges = materialize(symmetrize_edges(non_loop_edges))
    vertices, vertex_count = materialize_with_metric(
        _get_vertices(directed_edges), F.count("*")
    )
    best_weight = -math.inf
    with _vertex_value_joiner(
        directed_edges.unionByName(_zero_weight_self_loops(vertices))
    ) as join_edges:
        proposals = _LabelProposals(
            join_edges, vertices.withColumn("community", F.col("id")), vertex_count
        )
        for iteration in itertools.count():
            if not proposals.restless:
                return proposals.wishes.select("id", "community")
            candidates = proposals.wishes.filter(_HAS_PENDING_MOVE)
            if proposals.inside > best_weight:
                best_weight = proposals.inside
                candidates = (
                    candidates
                    if iteration % 2
                    else candidates.filter("wanted < community")
                )
            else:
                marked = _mark_independent_set(join_edges, candidates, iteration)
                candidates = candidates.join(
                    marked.filter("is_first"), "id", "left_semi"
                )
            proposals.move(candidates.selectExpr("id", "wanted AS community"))


class _LabelProposals:
    """Tracks the current and proposed label of every vertex during label propagation.

    `wishes` holds the proposals, `restless` is the number of vertices with a pending move, and
    `inside` is the total intra-community edge weight.

    A proposal can change only if the vertex or a neighbour changes label. While few vertices are
    affected, only those are recomputed, and the changes are broadcast to avoid shuffling the
    materialized tables.
    """

    def __init__(
        self,
        join_edges: Callable[[DataFrame], DataFrame],
        labels: DataFrame,
        vertex_count: int,
    ):
        self._send = join_edges
        self._few = min(vertex_count // 4, _MOST_BROADCAST_VERTICES)
        self._totals = F.struct(F.count_if(F.expr(_HAS_PENDING_MOVE)), F.sum("inside"))
        self._ask_all(labels)

    def move(self, moves: DataFrame) -> None:
        """Apply the given pending moves (`id`, new `community`) and recompute the proposals."""
        moves, count = materialize_with_metric(moves, F.count("*"))
        if not count:
            return
        if self._moved_count + count <= self._few:
            affected = self._send(moves).select("dst").distinct()
            affected, count = materialize_with_metric(affected, F.count("*"))
            if count <= self._few:
                self._ask_some(affected, moves)
                return
        self._ask_all(
            _upsert_by_id(self.wishes.select("id", "community"), moves, "merge")
        )

    def _ask_all(self, labels: DataFrame) -> None:
        self.wishes, totals = materialize_with_metric(
            _wishes(self._send(labels)), self._totals
        )
        self.restless, self.inside = totals
        self._stored, self._revised = self.wishes, self.wishes.limit(0)
        self._votes, self._moved, self._moved_count = (
            None,
            self._revised["id", "community"],
            0,
        )

    def _ask_some(self, affected: DataFrame, moves: DataFrame) -> None:
        if self._votes is None:
            # Most moves affect a hub vertex. Co-locating its votes enables map-side aggregation.
            votes = self._send(self.wishes).select("src", "dst", "weight", "community")
            self._votes = materialize(votes.repartition("dst", "community"))
        accumulated_moves = _upsert_by_id(self._moved, moves)
        self._moved, self._moved_count = materialize_with_metric(
            accumulated_moves, F.count("*")
        )
        votes = (
            self._votes.join(F.broadcast(affected), "dst", "left_semi")
            .join(F.broadcast(self._moved.toDF("src", "moved_to")), "src", "left")
            .withColumn("community", F.coalesce("moved_to", "community"))
        )
        unaffected = self._revised.join(
            F.broadcast(affected.toDF("id")), "id", "left_anti"
        )
        self._revised, count = materialize_with_metric(
            unaffected.unionByName(_wishes(votes)), F.count("*")
        )
        self.wishes = _upsert_by_id(self._stored, self._revised)
        # Revised proposals are rewritten on every move, so compact them into the base table.
        if count > self._few // 8:
            self._stored = self.wishes = materialize(self.wishes)
            self._revised = self.wishes.limit(0)
        self.restless, self.inside = self.wishes.select(self._totals).first()[0]


def _upsert_by_id(
    target: DataFrame, updates: DataFrame, join_hint: str = "broadcast"
) -> DataFrame:
    """Return `target` with `updates` upserted by `id`."""
    return target.join(
        updates.select("id").hint(join_hint), "id", "left_anti"
    ).unionByName(updates)


def _wishes(labelled_edges: DataFrame) -> DataFrame:
    """Return each vertex's `community`, edge weight `inside` it and proposed label (`wanted`)."""
    best_label = F.min(
        F.struct((-F.col("support")).alias("lack"), "is_new", "community")
    )
    current_label = F.max(
        F.when(
            ~F.col("is_new"), F.struct("community", F.col("support").alias("inside"))
        )
    )
    return (
        labelled_edges.groupBy(F.col("dst").alias("id"), "community")
        .agg(F.sum("weight").alias("support"), F.expr("every(src != dst) AS is_new"))
        .groupBy("id")
        .agg(current_label.alias("own"), best_label["community"].alias("wanted"))
        .select("id", "own.*", "wanted")
    )


def _mark_independent_set(
    join_edges: Callable[[DataFrame], DataFrame], candidates: DataFrame, seed: int
) -> DataFrame:
    """Set `is_first` for candidates that precede all adjacent candidates in seeded hash order."""
    priorities = candidates.select(
        "id", F.struct(F.xxhash64("id", F.lit(seed)), "id").alias("lot")
    )
    by_vertex = join_edges(priorities).groupBy(F.col("dst").alias("id"))
    return by_vertex.agg((F.min("lot")["id"] == F.first("dst")).alias("is_first"))
