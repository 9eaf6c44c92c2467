"""Naive reference implementations used to verify the corpus operators."""

from __future__ import annotations

import hashlib
import re
import string
from collections import defaultdict

import numpy as np
import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def connected_components(ids: list, edges) -> list:
    """Return the smallest non-null ID in each row's connected component. Edges are pairs of row indices."""
    parent = list(range(len(ids)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    ids_by_root = defaultdict(list)
    for node, row_id in enumerate(ids):
        ids_by_root[find_root(node)] += [] if row_id is None else [row_id]
    min_id_by_root = {
        root: min(member_ids, default=None) for root, member_ids in ids_by_root.items()
    }
    return [min_id_by_root[find_root(node)] for node in range(len(ids))]


def simhash(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    bits = np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64)
    distances = (np.bitwise_count(bits[:a] ^ bits[a]) for a in range(len(bits)))
    return [
        (a, b)
        for a, row_distances in enumerate(distances)
        for b in np.flatnonzero(row_distances <= max_distance)
    ]


def remove_repeated_spans(docs: list[tuple], window: int = 13) -> list[tuple]:
    """Remove spans seen in a lower-ID document and return (ID, word count, removed count, remaining text) rows."""
    min_id_by_ngram = {}
    for doc_id, text in docs:
        words = split_words(text)
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            ngram = " ".join(words[start : start + window])
            min_id_by_ngram[ngram] = min(min_id_by_ngram.get(ngram, doc_id), doc_id)
    rows = []
    for doc_id, text in docs:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if min_id_by_ngram[" ".join(words[start : start + window])] < doc_id:
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        rows.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return rows


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    assign_re = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_re, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def vector_groups(rows: list[tuple], min_cosine: float = 0.9) -> list[tuple]:
    """Cluster vectors by cosine similarity and return (ID, degree, component ID, keep flag) rows."""
    indices_by_dim, edges = defaultdict(list), []
    for row_index, (_, vector) in enumerate(rows):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            indices_by_dim[len(vector)].append(row_index)
    for indices in indices_by_dim.values():
        vectors = np.array(
            [rows[row_index][1] for row_index in indices], np.float32
        ).astype(float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        for i, row_index in enumerate(indices):
            edges += [
                (row_index, indices[j])
                for j in np.flatnonzero(vectors[:i] @ vectors[i] >= min_cosine)
            ]
    ids = [row_id for row_id, _ in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    min_ids = connected_components(ids, edges)
    return [
        (row_id, n, min_id, row_id is not None and row_id == min_id)
        for row_id, n, min_id in zip(ids, degrees, min_ids)
    ]


def lcs_length(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for word_a in a:
        prev_row, row = row, [0]
        for j, word_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if word_a == word_b else max(prev_row[j + 1], row[-1])
            )
    return row[-1]
