"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are first deduplicated into one weighted node, and nodes are hash-partitioned into shards, so exact
duplicates cannot cause skew. Every shard queries every shard's index, with one pair of shards per task. Each task
measures recall against brute force, increases the beam width until it meets the target, verifies cosine similarities in
double precision, and emits only edge counts and a spanning forest. The forests are merged into connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from pitlake.llm.arrays import sizes_to_offsets, concat_ranges
from pitlake.llm.hnsw import Graph
from pitlake.llm.text import to_list_array
from pitlake.operators.components import component_roots, union_find
from pitlake.storage.scratch import intermediates, materialize, save_with_metrics

_CELLS_PER_BATCH = 1 << 20
# With more shard pairs than this, a task processes several pairs sequentially.
_MAX_TASKS = 100_000
# Graph search uses single precision, so its similarity threshold is lowered by this much to allow for rounding.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SearchParams:
    """Parameters for building and searching the HNSW indexes.

    Nodes are split into at least ``min_shards`` shards of up to about ``shard_rows`` nodes each. The recall audit uses
    every ``audit_one_in``-th query plus ``probes`` synthetic queries just within a node's similarity threshold, which
    is the hardest case. A query with at least ``crowd`` matches in a shard falls back to brute force on that shard, as
    do all queries if no beam width up to ``max_beam`` passes the audit, so the beam never caps a vector's match count.
    """

    shard_rows: int = 50_000
    min_shards: int = 4
    degree: int = 16
    build_beam: int = 32
    first_beam: int = 16
    max_beam: int = 512
    min_recall: float = 0.97
    audit_one_in: int = 50
    probes: int = 256
    crowd: int = 4


@dataclass(frozen=True)
class DedupResult:
    """The output rows, with the minimum recall and maximum beam width across all audits."""

    rows: DataFrame
    recall: float
    beam: int


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    search: SearchParams = SearchParams(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DedupResult:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Two rows match if their cosine similarity is at least ``min_cosine``. Vectors that are null, empty or zero, or that
    contain a null or non-finite value, match nothing, and vectors of different dimensions never match. Other columns
    are ignored. Matching uses only the vectors, so duplicate rows match each other. A null id never identifies a
    component, and its row is not kept.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("the least cosine must lie above 0 and not above 1")
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    rows = vectors.select(
        col(id_column).alias("id"), col(vector_column).alias("vector")
    )
    rows = rows.withColumn("usable", expr(f"coalesce({is_valid}, false)"))
    with intermediates(vectors.sparkSession) as save:
        nodes = (
            rows.filter("usable")
            .groupBy("vector")
            .agg(count("*").alias("copies"), F.min("id").alias("first"))
        )
        # Node ids are assigned by the write tasks, so a retry cannot change an id that has already been read.
        nodes = nodes.withColumn("node", monotonically_increasing_id())
        nodes, (num_nodes,) = save_with_metrics(nodes, "count(*)", save=save)
        num_shards = max(-(-num_nodes // search.shard_rows), search.min_shards)
        graphs = save(_build_graphs(nodes.drop("first"), num_shards, search))
        matches = _search_graphs(graphs, num_shards, min_cosine, search)
        matches, (recall, beam) = save_with_metrics(
            matches, "min(recall)", "max(beam)", save=save
        )
        roots = component_roots(matches.select("node", "root")).toDF("node", "root")
        match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
        components = nodes.join(match_counts, "node", "left").join(
            roots, "node", "left"
        )
        n_links = "copies - 1 + coalesce(partners, 0) AS n"
        components = save(
            components.selectExpr(
                "vector", "first", n_links, "coalesce(root, node) AS root"
            )
        )
        labels = save(
            components.groupBy("root").agg(F.min("first").alias("component_id"))
        )
        components = materialize(
            components.join(labels.hint("merge"), "root").select(
                "vector", "n", "component_id"
            )
        )
    valid_rows = (
        rows.filter("usable")
        .join(components.hint("merge"), "vector")
        .select("id", "n", "component_id")
    )
    all_rows = valid_rows.union(rows.filter("NOT usable").selectExpr("id", "0L", "id"))
    result = all_rows.withColumn("kept", expr("coalesce(id = component_id, false)"))
    return DedupResult(
        result.toDF(id_column, "n_links", "component_id", "kept"),
        recall or 1.0,
        beam or 0,
    )


def _build_graphs(nodes: DataFrame, num_shards: int, search: SearchParams) -> DataFrame:
    """Add each node's ``shard`` and its ``neighbours`` in that shard's graph, concatenated across layers."""
    sharded = nodes.selectExpr("*", "size(vector) AS length", "xxhash64(vector) AS lot")
    sharded = sharded.withColumn("shard", pmod("lot", lit(num_shards)).cast("int"))
    schema = f"{sharded.schema.toNullable().toDDL()}, neighbours array<int>"
    grouped = sharded.repartitionById(num_shards, "shard").groupBy("shard", "length")
    return grouped.applyInArrow(lambda table: _build_shard_graph(search, table), schema)


def _search_graphs(
    graphs: DataFrame, num_shards: int, min_cosine: float, search: SearchParams
) -> DataFrame:
    replicated = graphs.withColumn(
        "other", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    pair = expr(
        "int(greatest(shard, other) * (greatest(shard, other) + 1L) DIV 2 + least(shard, other))"
    )
    pairs = replicated.withColumn("pair", pair).repartitionById(
        min(num_shards * (num_shards + 1) // 2, _MAX_TASKS), "pair"
    )
    schema = "node long, partners long, root long, recall double, beam long"
    return pairs.groupBy("pair", "length").applyInArrow(
        lambda table: _find_shard_edges(min_cosine, search, table), schema
    )


def _sort_nodes(table: pa.Table) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in ("shard", "lot", "node")])


def _scale_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled float64 vectors and their norms. Scaling by powers of two is exact and prevents overflow."""
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _build_shard_graph(search: SearchParams, table: pa.Table) -> pa.Table:
    table = _sort_nodes(table)
    vectors, norms = _scale_vectors(table)
    layers = Graph.build(
        (vectors / norms[:, None]).astype(np.float32), search.degree, search.build_beam
    ).layers
    nodes = np.concatenate(
        [np.repeat(np.arange(len(layer)), layer.shape[1]) for layer in layers]
    )
    neighbours = np.concatenate([layer.ravel() for layer in layers])[
        np.argsort(nodes, kind="stable")
    ]
    return table.append_column(
        "neighbours", to_list_array(neighbours, sizes_to_offsets(np.bincount(nodes)))
    )


class _Shard:
    """A shard loaded into a task, with task-local node indices starting at ``offset``."""

    def __init__(self, table: pa.Table, offset: int, degree: int) -> None:
        self.offset, self.size = offset, len(table)
        self.vectors, self.norms = _scale_vectors(table)
        neighbours = table["neighbours"].combine_chunks()
        flat = neighbours.flatten().to_numpy()
        sizes = neighbours.value_lengths().to_numpy()
        levels = np.maximum(concat_ranges(0, sizes) // degree - 1, 0)
        layers = [
            flat[levels == level].reshape(-1, degree if level else 2 * degree)
            for level in range(levels.max() + 1)
        ]
        self.graph = Graph(
            (self.vectors / self.norms[:, None]).astype(np.float32), layers
        )

    def audit(
        self, queries: np.ndarray, min_cosine: float, search: SearchParams
    ) -> tuple[int | None, float]:
        """Return the smallest beam width that meets the recall target (None for brute force) and its mean recall."""
        rng = np.random.default_rng(self.size)
        indexed = self.graph.vectors
        centres = indexed[rng.integers(self.size, size=search.probes)]
        orthogonal = rng.standard_normal(centres.shape, np.float32)
        orthogonal -= centres * np.einsum("pd,pd->p", orthogonal, centres)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6
        )
        probes = min_cosine * centres + (1 - min_cosine**2) ** 0.5 * orthogonal
        queries = np.vstack([queries[:: search.audit_one_in], probes])
        threshold = min_cosine - _ROUNDING_TOLERANCE
        batches = np.array_split(
            queries, len(queries) * self.size // _CELLS_PER_BATCH + 1
        )
        expected = np.concatenate(
            [(batch @ indexed.T >= threshold).sum(axis=1) for batch in batches]
        )
        queries = queries[expected > 0]
        expected = expected[expected > 0]
        beam = search.first_beam
        while beam <= search.max_beam and len(queries):
            retrieved = np.bincount(
                self.graph.search(queries, beam, threshold)[0], minlength=len(queries)
            )
            recall = np.where(
                retrieved >= min(search.crowd, beam), 1, retrieved / expected
            ).mean()
            if recall >= search.min_recall:
                return beam, recall
            beam += (beam + 1) // 2
        return None, 1.0


class _EdgeAccumulator:
    """Tracks each node's weighted degree and union-find root within a task, without storing the edges."""

    def __init__(self, weights: np.ndarray) -> None:
        self._copies = weights
        self.partners = np.zeros(len(weights), np.int64)
        self.roots = np.arange(len(weights))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self.partners, a, self._copies[b])
        np.add.at(self.partners, b, self._copies[a])
        self.roots = union_find(self.roots, a, b)


def _find_shard_edges(
    min_cosine: float, search: SearchParams, table: pa.Table
) -> pa.Table:
    """Find the edges within one shard, or between two shards by searching in both directions."""
    table = _sort_nodes(table)
    shard_ids = table["shard"].to_numpy()
    split = int(np.searchsorted(shard_ids, shard_ids[0], "right"))
    left = _Shard(table[:split], 0, search.degree)
    if split < len(table):
        right = _Shard(table[split:], split, search.degree)
        directions = [(left, right), (right, left)]
    else:
        directions = [(left, left)] if shard_ids[0] == table["other"][0].as_py() else []

    edges = _EdgeAccumulator(table["copies"].to_numpy())
    is_dense = np.zeros(len(table), bool)
    pairs = [np.zeros(0, np.int64)]
    recalls = [1.0]
    beams = [0]
    for source, target in directions:
        beam, recall = target.audit(source.graph.vectors, min_cosine, search)
        recalls.append(recall)
        beams.append(beam or target.size)
        source_is_dense = is_dense[source.offset : source.offset + source.size]
        if beam is None:
            source_is_dense[:] = True
            continue
        query, node = target.graph.search(
            source.graph.vectors, beam, min_cosine - _ROUNDING_TOLERANCE
        )
        source_is_dense[:] = np.bincount(query, minlength=source.size) >= min(
            search.crowd, beam
        )
        query, node = query[~source_is_dense[query]], node[~source_is_dense[query]]
        dot_products = np.einsum(
            "pd,pd->p", source.vectors[query], target.vectors[node]
        )
        is_match = (
            dot_products / (source.norms[query] * target.norms[node]) >= min_cosine
        )
        a = query[is_match] + source.offset
        b = node[is_match] + target.offset
        pairs.append(np.minimum(a, b) * len(table) + np.maximum(a, b))

    a, b = np.divmod(np.unique(np.concatenate(pairs)), len(table))
    is_sparse_edge = (a != b) & ~is_dense[a] & ~is_dense[b]
    edges.add(a[is_sparse_edge], b[is_sparse_edge])
    for source, target in directions:
        _brute_force_dense_queries(source, target, is_dense, min_cosine, edges)
    # Always emit the first node, even without matches, so that the audit metrics are never lost.
    output_indices = np.flatnonzero((edges.partners > 0) | (np.arange(len(table)) == 0))
    return pa.table(
        {
            "node": table["node"].take(output_indices),
            "partners": edges.partners[output_indices],
            "root": table["node"].take(edges.roots[output_indices]),
            "recall": np.full(len(output_indices), min(recalls)),
            "beam": np.full(len(output_indices), max(beams)),
        }
    )


def _brute_force_dense_queries(
    source: _Shard,
    target: _Shard,
    is_dense: np.ndarray,
    min_cosine: float,
    edges: _EdgeAccumulator,
) -> None:
    """Compare dense queries with the whole target shard. If both nodes are dense, the lower index adds the edge."""
    queries = np.flatnonzero(is_dense[source.offset : source.offset + source.size])
    for batch in np.array_split(
        queries, len(queries) * target.size // _CELLS_PER_BATCH + 1
    ):
        cosines = (
            source.vectors[batch]
            @ target.vectors.T
            / np.outer(source.norms[batch], target.norms)
        )
        query, node = np.nonzero(cosines >= min_cosine)
        a = batch[query] + source.offset
        b = node + target.offset
        dedup_mask = ~is_dense[b] | (a < b)
        edges.add(a[dedup_mask], b[dedup_mask])
