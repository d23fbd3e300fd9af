"""Approximate maximum inner product search (MIPS) over a sharded, robust-pruned directed graph.

Each shard is a Vamana graph (Subramanya et al., "DiskANN", NeurIPS 2019). A point is inserted by
searching the graph for it and using the expanded nodes as candidate neighbors. Pruning drops a
candidate if an already selected neighbor is ``alpha`` times closer to it, so the remaining edges
point in diverse directions. Every query runs a beam search in every shard.

Vectors are augmented with an extra coordinate that gives them equal norms within a shard, which
reduces MIPS to nearest-neighbor search.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.kernels.arrow import to_lists, to_matrix, normalize_rows
from linernotes.llm.common.batches import iter_chunks, expand_counts, sizes_to_offsets
from linernotes.llm.common.embeddings import infer_dimensions, is_valid_embedding
from linernotes.scaling.blocks import group_by_block
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.ranking import top_k_per_group

# Padding value for adjacency lists. As an index it selects the last row, which is then masked out.
NO_NODE = -1

_N_ENTRY_POINTS = 16
_EXPANDED_PER_STEP = 4
_SEARCH_BATCH_SIZE = 256
_N_CALIBRATION_QUERIES = 64


@dataclass(frozen=True)
class GraphSettings:
    """Graph build parameters. A node is pruned to ``degree`` edges once it exceeds 1.5x that."""

    degree: int = 32
    beam: int = 64
    alpha: float = 1.2
    shard_rows: int = 65_536
    min_shards: int = 8
    seed: int = 0


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index with one ``(shard, node, vec_ids, embedding, edges)`` row per node."""

    nodes: DataFrame
    n_shards: int
    dimensions: int

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: GraphSettings = GraphSettings()
    ) -> "GraphIndex":
        """Build an index over all valid ``(vec_id, embedding)`` rows.

        A vector is invalid if it is null or zero, contains a null or non-finite value, or differs
        from the most common length. Duplicate ids keep their lexicographically smallest vector. Ids
        are hash-partitioned into shards, and identical vectors in a shard share a node. Rows with a
        null id and extra columns are ignored. Empty input yields an index that returns no results.
        """
        dimensions, n_rows = infer_dimensions(vectors)
        n_shards = max(settings.min_shards, math.ceil(n_rows / settings.shard_rows))
        valid_df = vectors.filter(is_valid_embedding(dimensions)).select(
            *_vector_columns(), _hash_bucket(n_shards, "shard")
        )
        embedding_type = valid_df.schema["embedding"].dataType.simpleString()
        schema = f"shard int, node int, vec_ids array<bigint>, embedding {embedding_type}, edges array<int>"
        shards = valid_df.repartitionById(n_shards, "shard").groupBy("shard")
        nodes = shards.applyInArrow(
            lambda shard: _index(shard, dimensions, settings), schema
        )
        return cls(checkpoint(nodes), n_shards, dimensions)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GraphIndex":
        """Load an index written by ``save``."""
        nodes = spark.read.parquet(path)
        last_row = (
            nodes.select("shard", F.array_size("embedding"))
            .orderBy(F.desc("shard"))
            .first()
        )
        last_shard, dimensions = last_row or (0, 0)
        return cls(nodes, last_shard + 1, dimensions)

    def save(self, path: str) -> None:
        """Write the index to a new Parquet directory so that later jobs can reuse it."""
        self.nodes.write.parquet(path)

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.95, block_rows: int = 65_536
    ) -> DataFrame:
        """Return the approximate top ``k`` per valid query as ``(query_id, rank, vec_id, score)``.

        ``score`` is the exact inner product in double precision, with ties broken by smaller id. A
        query never matches its own id, and returns all other rows if there are at most ``k``.

        Queries are split into blocks of about ``block_rows``. Each block-shard pair is a task that
        widens its beam until a sample of its queries reaches ``recall`` against an exact search of
        the shard.
        """
        valid_queries = queries.filter(is_valid_embedding(self.dimensions)).select(
            *_vector_columns()
        )
        n_blocks = max(math.ceil(valid_queries.count() / block_rows), 1)
        replicated_nodes = self.nodes.select("*", _explode_buckets(n_blocks, "block"))
        replicated_queries = valid_queries.select(
            "*",
            _hash_bucket(n_blocks, "block"),
            _explode_buckets(self.n_shards, "shard"),
        )
        n_tasks = n_blocks * self.n_shards
        task_id = F.col("block").cast("bigint") * self.n_shards + F.col("shard")
        keyed_dfs = (
            df.withColumn("visit", task_id)
            for df in (replicated_nodes, replicated_queries)
        )
        shards, blocks = (
            group_by_block(df, [], "visit", min_tasks=n_tasks) for df in keyed_dfs
        )
        dimensions = self.dimensions
        candidates = shards.cogroup(blocks).applyInArrow(
            lambda shard, block: _search_shard(shard, block, dimensions, k, recall),
            "query_id bigint, vec_id bigint, score double",
        )
        top_k = top_k_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def beam_search(
    points: np.ndarray, edges: np.ndarray, targets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``width`` best nodes found and all expanded nodes for each target.

    Searches use the first nodes as entry points and advance in lockstep. Each one stops once every
    node in its beam has been expanded.
    """
    n_entry_points = min(_N_ENTRY_POINTS, len(edges))
    beam = np.full((len(targets), width), NO_NODE)
    costs = np.full(beam.shape, np.inf, np.float32)
    frontier_costs = costs.copy()
    visited = np.zeros((len(targets), len(edges) + 1), np.int16)
    visited[:, NO_NODE] = 1
    active = np.arange(len(targets))
    expanded_by_step = []
    candidates = np.tile(np.arange(n_entry_points), (len(targets), 1))
    while len(active):
        rows, nodes = _visit_new_nodes(visited, active, candidates)
        node_costs = -np.einsum(
            "ij,ij->i", points.take(nodes, 0), targets.take(active[rows], 0)
        )
        better = np.flatnonzero(node_costs < costs[active].max(axis=1)[rows])
        n_better = np.bincount(rows[better], minlength=len(active))
        new_nodes = np.full((len(active), n_better.max()), NO_NODE)
        new_costs = np.full(new_nodes.shape, np.inf, np.float32)
        indices = expand_counts(n_better)
        new_nodes[indices], new_costs[indices] = nodes[better], node_costs[better]

        best = np.hstack([costs[active], new_costs]).argpartition(width - 1, axis=1)[
            :, :width
        ]
        for current, added in (
            (beam, new_nodes),
            (costs, new_costs),
            (frontier_costs, new_costs),
        ):
            current[active] = np.take_along_axis(
                np.hstack([current[active], added]), best, axis=1
            )

        active = active[np.isfinite(frontier_costs[active]).any(axis=1)]
        n_expand = min(_EXPANDED_PER_STEP, width)
        indices = (
            active[:, None],
            frontier_costs[active].argpartition(n_expand - 1, axis=1)[:, :n_expand],
        )
        expanded = np.where(
            np.isfinite(frontier_costs[indices]), beam[indices], NO_NODE
        )
        frontier_costs[indices] = np.inf
        expanded_by_step.append(np.full((len(targets), n_expand), NO_NODE))
        expanded_by_step[-1][active] = expanded
        candidates = np.where(expanded[..., None] == NO_NODE, NO_NODE, edges[expanded])
        candidates = candidates.reshape(len(active), n_expand * edges.shape[1])
    return beam, np.hstack(expanded_by_step)


def _visit_new_nodes(
    visited: np.ndarray, active: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mark each search's unvisited candidates as visited and return their rows and nodes."""
    flat_visited = visited.ravel()
    indices = (active[:, None] * visited.shape[1] + candidates).ravel()
    unvisited = np.flatnonzero(flat_visited.take(indices) == 0)
    rows, columns = np.divmod(unvisited, candidates.shape[1])
    # Deduplicate within this step: mark each node with its column, so only one occurrence matches.
    flat_visited[indices[unvisited]] = columns + 1
    keep_mask = flat_visited.take(indices[unvisited]) == columns + 1
    return rows[keep_mask], candidates.take(unvisited[keep_mask])


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` of each node's distinct candidates, padded with ``NO_NODE``.

    A candidate is dropped once a selected neighbor is ``alpha`` times closer to it than the node
    is. Candidates that are closer to the node than to any selected neighbor take priority, so a
    cluster of near-duplicates cannot use up the edges needed to leave that cluster.
    """
    candidates = _move_padding_to_end(candidates)
    candidates = candidates[:, : max((candidates != NO_NODE).sum(axis=1).max(), 1)]
    deltas = points[candidates] - points[nodes, None]
    gram = deltas @ deltas.transpose(0, 2, 1)
    sq_dist_to_node = gram.diagonal(axis1=1, axis2=2).copy()
    priority = np.where(
        candidates == NO_NODE, np.inf, sq_dist_to_node.astype(np.float64)
    )
    deferred_priority = priority + sq_dist_to_node.max() + 1
    rows = np.arange(len(nodes))
    neighbors = np.full((len(nodes), degree), NO_NODE)
    for slot in range(degree):
        selected = priority.argmin(axis=1)
        neighbors[:, slot] = np.where(
            np.isfinite(priority[rows, selected]), candidates[rows, selected], NO_NODE
        )
        sq_dist_to_selected = (
            sq_dist_to_node
            + sq_dist_to_node[rows, selected, None]
            - 2 * gram[rows, selected]
        )
        deferred_priority[alpha**2 * sq_dist_to_selected <= sq_dist_to_node] = np.inf
        priority = np.where(
            sq_dist_to_selected <= sq_dist_to_node, deferred_priority, priority
        )
    return neighbors


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build adjacency lists for unit vectors by inserting them in order, in growing batches.

    An extra edge from each node to the next keeps every node reachable regardless of pruning.
    """
    degree, alpha = settings.degree, settings.alpha
    edges = np.full((len(points), degree + degree // 2), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = np.arange(
            n_inserted,
            min(n_inserted + min(n_inserted // 2 + 1, _SEARCH_BATCH_SIZE), len(points)),
        )
        _, expanded = beam_search(
            points, edges[:n_inserted], points[new_nodes], settings.beam
        )
        edges[new_nodes, :degree] = robust_prune(
            points, new_nodes, expanded, degree, alpha
        )
        _add_reverse_edges(points, edges, new_nodes, degree, alpha)
        n_inserted += len(new_nodes)
    return np.column_stack([edges, np.roll(np.arange(len(points), dtype=np.int32), -1)])


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Link the neighbors of new nodes back to them, pruning adjacency lists that overflow."""
    rows, slots = np.nonzero(edges[new_nodes] != NO_NODE)
    heads = edges[new_nodes[rows], slots]
    order = heads.argsort(kind="stable")
    heads = heads[order]
    tails = new_nodes[rows[order]]
    _, edge_rank = expand_counts(np.unique(heads, return_counts=True)[1])
    capacity = edges.shape[1]
    for batch_index in np.unique(edge_rank // degree):
        in_batch = edge_rank // degree == batch_index
        nodes, node_rows = np.unique(heads[in_batch], return_inverse=True)
        incoming = np.full((len(nodes), degree), NO_NODE)
        incoming[node_rows, edge_rank[in_batch] % degree] = tails[in_batch]
        merged = _move_padding_to_end(np.hstack([edges[nodes], incoming]))
        for overflow_rows in iter_chunks(
            np.flatnonzero(merged[:, capacity] != NO_NODE), _SEARCH_BATCH_SIZE
        ):
            merged[overflow_rows, :degree] = robust_prune(
                points, nodes[overflow_rows], merged[overflow_rows], degree, alpha
            )
            merged[overflow_rows, degree:] = NO_NODE
        edges[nodes] = merged[:, :capacity]


def _move_padding_to_end(node_lists: np.ndarray) -> np.ndarray:
    """Sort each row in descending order so that the ``NO_NODE`` padding comes last."""
    return np.sort(node_lists, axis=1)[:, ::-1]


def _vector_columns() -> list[Column]:
    return [F.col("vec_id").cast("bigint"), F.col("embedding")]


def _hash_bucket(n_buckets: int, name: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int").alias(name)


def _explode_buckets(n_buckets: int, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias(name)


def _deduplicate_vectors(
    table: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ids, the index of each id's smallest vector, and those vectors."""
    vectors, vector_indices = np.unique(
        to_matrix(table["embedding"], dimensions), axis=0, return_inverse=True
    )
    order = vector_indices.argsort()
    ids, first_indices = np.unique(table["vec_id"].to_numpy()[order], return_index=True)
    used_indices, vector_indices = np.unique(
        vector_indices[order][first_indices], return_inverse=True
    )
    return ids, vector_indices, vectors[used_indices]


def _mips_transform(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64)
    scaled /= np.linalg.norm(scaled, axis=1).max()
    extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.column_stack([scaled, extra_coordinate]).astype(np.float32)


def _index(shard: pa.Table, dimensions: int, settings: GraphSettings) -> pa.Table:
    """Build one shard's graph, inserting the most central vector first and the rest at random."""
    ids, vector_indices, vectors = _deduplicate_vectors(shard, dimensions)
    points = _mips_transform(vectors)
    sort_keys = np.random.default_rng(settings.seed).random(len(points))
    sort_keys[(points @ points.mean(axis=0)).argmax()] = -1
    order = sort_keys.argsort()
    nodes = order.argsort()[vector_indices]
    offsets = sizes_to_offsets(np.bincount(nodes)).astype(np.int32)
    return pa.table(
        {
            "shard": shard["shard"][: len(order)],
            "node": np.arange(len(order), dtype=np.int32),
            "vec_ids": pa.ListArray.from_arrays(
                offsets, ids[nodes.argsort(kind="stable")]
            ),
            "embedding": to_lists(vectors[order]),
            "edges": to_lists(build_graph(points[order], settings)),
        }
    )


def _tune_beam_width(
    points: np.ndarray, edges: np.ndarray, targets: np.ndarray, k: int, recall: float
) -> int:
    """Increase the beam width until a sample of the queries reaches ``recall``, and return it."""
    samples = targets[:: math.ceil(len(targets) / _N_CALIBRATION_QUERIES)]
    k = min(k, len(points))
    scores = samples @ points.T
    is_true_neighbor = scores >= np.partition(scores, -k, axis=1)[:, [-k]]
    width = 2 * k
    while width < len(points):
        beam, _ = beam_search(points, edges, samples, width)
        n_hits = np.take_along_axis(is_true_neighbor, beam, axis=1).sum(axis=1)
        if np.minimum(n_hits, k).mean() >= recall * k:
            return width
        width += width // 2
    return len(points)


def _search_shard(
    shard: pa.Table, block: pa.Table, dimensions: int, k: int, recall: float
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if shard.num_rows and block.num_rows:
        shard = shard.sort_by("node")
        vectors = to_matrix(shard["embedding"], dimensions)
        points = _mips_transform(vectors)
        edges = to_matrix(shard["edges"], len(shard["edges"][0]))
        ids_by_node = shard["vec_ids"].combine_chunks()
        query_ids, vector_indices, queries = _deduplicate_vectors(block, dimensions)
        queries = queries[vector_indices].astype(np.float64)
        targets = np.pad(normalize_rows(queries), ((0, 0), (0, 1))).astype(np.float32)
        width = _tune_beam_width(points, edges, targets, k + 1, recall)
        batch_size = min(_SEARCH_BATCH_SIZE, (1 << 22) // (width * dimensions))
        for rows in iter_chunks(np.arange(len(queries)), batch_size):
            beam, _ = beam_search(points, edges, targets[rows], width)
            scores = (vectors[beam] * queries[rows, None]).sum(axis=2)
            results.append(
                _top_k_neighbors(query_ids[rows], beam, scores, ids_by_node, k)
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _top_k_neighbors(
    query_ids: np.ndarray,
    beam: np.ndarray,
    scores: np.ndarray,
    ids_by_node: pa.ListArray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` vector ids from the nodes in its beam, excluding its own id."""
    offsets = ids_by_node.offsets.to_numpy()
    flat_ids = ids_by_node.values.to_numpy()
    rows, slots = np.nonzero(beam != NO_NODE)
    nodes = beam[rows, slots]
    hit_indices, positions = expand_counts(np.minimum(np.diff(offsets)[nodes], k + 1))
    rows, scores, ids = (
        rows[hit_indices],
        scores[rows, slots][hit_indices],
        flat_ids[offsets[nodes[hit_indices]] + positions],
    )
    order = np.lexsort((ids, -scores, rows))
    order = order[ids[order] != query_ids[rows[order]]]
    top_k = order[expand_counts(np.bincount(rows[order]))[1] < k]
    return query_ids[rows[top_k]], ids[top_k], scores[top_k]
