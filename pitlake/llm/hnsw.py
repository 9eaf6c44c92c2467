"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors (Malkov and Yashunin, 2018).

Inserts and searches are batched, so each traversal step takes only a few vectorised operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pitlake.llm.arrays import run_offsets, concat_ranges

# A beam entry packs a distance, a node id and an expanded flag into one integer, so entries sort by distance.
_EMPTY_SLOT = np.iinfo(np.int64).max
_VISITED_CELLS = 1 << 24
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class Graph:
    """An HNSW index, where ``layers[level][node]`` is a node's adjacency list, padded with -1.

    The vectors must be in random order: each layer holds a prefix of the one below, and node 0 is the entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Graph:
        """Index float32 unit vectors. Each selects ``degree`` neighbours; reverse edges may double that in layer 0."""
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        widths = [2 * degree] + [degree] * len(sizes)
        graph = cls(
            vectors,
            [
                np.full((size, width), -1, np.int32)
                for size, width in zip(sizes, widths)
            ],
        )
        inserted = 1
        while inserted < len(vectors):
            batch = np.arange(
                inserted, min(inserted + min(inserted, graph._step), len(vectors))
            )
            graph._insert(batch, degree, beam)
            inserted += len(batch)
        return graph

    def search(
        self, queries: np.ndarray, beam: int, min_similarity: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of final beam entries with a similarity of at least ``min_similarity``."""
        pairs = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(queries), self._step):
            batch = queries[start : start + self._step]
            nodes = np.zeros((len(batch), 1), np.int64)
            for level in reversed(range(len(self.layers))):
                nodes, similarities = self._walk(
                    self.layers[level], batch, nodes, 1 if level else beam
                )
            query, rank = np.nonzero(similarities >= min_similarity)
            pairs.append(np.stack([query + start, nodes[query, rank]]))
        return tuple(np.hstack(pairs))

    @property
    def _step(self) -> int:
        return min(_VISITED_CELLS // len(self.vectors) + 1, _QUERY_BATCH_SIZE)

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (
            self.vectors.take(nodes, axis=0, mode="wrap") @ queries[:, :, None]
        )[:, :, 0]
        return np.where(nodes >= 0, dot_products, -np.inf)

    def _walk(
        self, layer: np.ndarray, queries: np.ndarray, nodes: np.ndarray, width: int
    ) -> tuple[np.ndarray, ...]:
        """Search best-first from ``nodes``. Return each query's top ``width`` nodes and similarities, nearest first."""
        beams = np.full((len(queries), width), _EMPTY_SLOT)
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        while len(active):
            distances = (
                (2 - self._similarities(queries[active], nodes))
                .view(np.int32)
                .astype(np.int64)
            )
            entries = np.where(
                visited[active[:, None], nodes],
                _EMPTY_SLOT,
                distances << 32 | nodes << 1,
            )
            visited[active[:, None], nodes] = True
            beams[active] = merged = np.sort(
                np.hstack([beams[active], entries]), axis=1
            )[:, :width]
            slots = (merged & 1).argmin(axis=1)
            has_unexpanded = beams[active, slots] & 1 == 0
            active = active[has_unexpanded]
            slots = slots[has_unexpanded]
            nodes = layer[(beams[active, slots] & 0xFFFFFFFF) >> 1]
            beams[active, slots] |= 1
        filled = beams != _EMPTY_SLOT
        distances = np.where(filled, beams >> 32, 0).astype(np.int32).view(np.float32)
        return np.where(filled, (beams & 0xFFFFFFFF) >> 1, -1), np.where(
            filled, 2 - distances, -np.inf
        )

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        nodes = np.zeros((len(batch), 1), np.int64)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            nodes = self._walk(
                layer, self.vectors[batch], nodes, beam if len(new_nodes) else 1
            )[0]
            if len(new_nodes):
                # Other nodes in this batch are not reachable yet, so add the nearest of them as candidates too.
                ranked = np.argsort(
                    -self.vectors[new_nodes] @ self.vectors[new_nodes].T, axis=1
                )[:, : degree + 1]
                peers = np.where(
                    ranked == np.arange(len(new_nodes))[:, None], -1, new_nodes[ranked]
                )
                layer[new_nodes, :degree] = self._select(
                    new_nodes, np.hstack([nodes[: len(new_nodes)], peers]), degree
                )
                self._link_back(layer, new_nodes, degree)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray, degree: int) -> None:
        """Add reverse edges for the new nodes, pruning any adjacency list that exceeds the maximum degree."""
        sources = np.repeat(new_nodes, degree)
        targets = layer[new_nodes, :degree].ravel()
        needs_reverse = (targets >= 0) & ~(layer[targets] == sources[:, None]).any(
            axis=1
        )
        sources = sources[needs_reverse]
        targets = targets[needs_reverse]
        order = np.lexsort(
            [
                -np.einsum("pd,pd->p", self.vectors[sources], self.vectors[targets]),
                targets,
            ]
        )
        offsets = run_offsets(targets[order])
        nodes = targets[order][offsets[:-1]]
        rank = concat_ranges(0, np.diff(offsets))
        incoming = np.full((len(nodes), degree), -1, np.int32)
        nearest = rank < degree
        incoming[np.searchsorted(nodes, targets[order][nearest]), rank[nearest]] = (
            sources[order][nearest]
        )
        candidates = -np.sort(-np.hstack([layer[nodes], incoming]), axis=1)
        max_degree = layer.shape[1]
        layer[nodes] = candidates[:, :max_degree]
        overflowing = np.flatnonzero(candidates[:, max_degree] >= 0)
        for start in range(0, len(overflowing), _QUERY_BATCH_SIZE):
            batch = overflowing[start : start + _QUERY_BATCH_SIZE]
            layer[nodes[batch]] = self._select(
                nodes[batch], candidates[batch], max_degree
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the node than to any already selected, to connect clusters."""
        similarities = self._similarities(self.vectors[nodes], candidates)
        order = np.argsort(-similarities, axis=1)
        candidates, similarities = (
            np.take_along_axis(array, order, axis=1)
            for array in (candidates, similarities)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        preferred = candidates >= 0
        for rank in range(candidates.shape[1] - 1):
            preferred[:, rank + 1 :] &= ~(
                preferred[:, rank, None] & dominates[:, rank, rank + 1 :]
            )
        return np.take_along_axis(
            candidates, np.argsort(~preferred, axis=1, kind="stable")[:, :count], axis=1
        )
