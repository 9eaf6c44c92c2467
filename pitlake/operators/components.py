"""Connected components of an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.storage.scratch import intermediates, materialize, save_with_metrics

EDGES_PER_TASK = 500_000


def union_find(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each ``src[i]`` with ``dst[i]`` and return the smallest member of each vertex's set.

    ``roots`` is a previous result, or ``arange`` of the number of vertices.
    """
    roots = roots.copy()
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def component_roots(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each connected ``vertex`` in the two-column edge list ``links`` to the ``root`` of its component.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): every vertex merges into the neighbour with
    the smallest hash, which removes a constant fraction of the vertices regardless of topology. Once at most
    ``links_per_task`` edges remain, union-find resolves them in a single task. Edges with a null endpoint are ignored.
    """
    with intermediates(links.sparkSession) as save:
        links, (edge_count,) = save_with_metrics(
            links.toDF("a", "b").filter("a != b"), "count(*)", save=save
        )
        leader_mappings = []
        while edge_count > links_per_task:
            leaders = save(_choose_leaders(links, seed=f"step {len(leader_mappings)}"))
            leader_mappings.append(leaders)
            for endpoint in "ab":
                links = links.join(
                    leaders.toDF(endpoint, f"leader_{endpoint}").hint("merge"), endpoint
                )
            contracted = links.selectExpr(
                "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
            )
            links, (edge_count,) = save_with_metrics(
                contracted.filter("a != b").distinct(), "count(*)", save=save
            )
        vertex_type = links.schema["a"].dataType.simpleString()
        roots = links.coalesce(1).mapInArrow(
            _resolve_components_locally, f"vertex {vertex_type}, root {vertex_type}"
        )
        for leaders in reversed(leader_mappings):
            roots = leaders.join(
                save(roots).toDF("leader", "root").hint("merge"), "leader", "left"
            )
            roots = roots.selectExpr("vertex", "coalesce(root, leader) AS root")
        return materialize(roots)


def _choose_leaders(links: DataFrame, seed: str) -> DataFrame:
    """Assign each vertex a ``leader``: the vertex with the smallest hash among itself and its neighbours."""
    a, b = (
        f"struct(xxhash64({endpoint}, '{seed}') AS lot, {endpoint} AS vertex)"
        for endpoint in "ab"
    )
    candidates = links.selectExpr(
        "explode(array(a, b)) AS vertex", f"least({a}, {b}) AS best"
    )
    return candidates.groupBy("vertex").agg(F.min("best")["vertex"].alias("leader"))


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in "ab" for batch in batches]
        ).dictionary_encode()
        vertices = endpoints.dictionary
        roots = union_find(
            np.arange(len(vertices)), *endpoints.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch({"vertex": vertices, "root": vertices.take(roots)})
