"""Tests for SimHash, substring and embedding deduplication against brute-force reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitlake.llm import embeddings, queries, simhash, statements, substrings
from pitlake.llm.hnsw import Graph
from pitlake.sources.literal import literal_table
from pitlake.storage.scratch import materialize
from tests.archives import read_table
from tests.llm import plain
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import assert_matches_sql, assert_rows, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def near_copies():
    rng = random.Random(1)
    originals = [generate_text(rng, 600) for _ in range(8)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 6))
        for _ in range(150)
    ] + [originals[0].upper()] * 80
    return with_edge_case_rows(
        rng, list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    )


def test_simhash_groups_match_brute_force(spark, near_copies):
    ids = [row[0] for row in near_copies]
    fingerprints = [plain.simhash(row[1]) for row in near_copies]
    component_ids = plain.connected_components(
        ids, plain.find_near_duplicate_pairs(fingerprints)
    )
    assert len(set(component_ids)) < len(set(fingerprints))
    actual = collect_tuples(simhash.simhash_groups(table(spark, near_copies)))
    assert_rows(
        [(doc_id, bits % 2**64, component_id) for doc_id, bits, component_id in actual],
        zip(ids, fingerprints, component_ids),
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark, near_copies):
    fingerprints = [plain.simhash(text) for _, text in near_copies]
    groups = plain.connected_components(
        list(range(len(fingerprints))), plain.find_near_duplicate_pairs(fingerprints)
    )
    component_ids = plain.connected_components(
        [row[0] for row in near_copies], plain.find_near_duplicate_pairs(fingerprints)
    )
    docs = table(spark, near_copies)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = collect_tuples(deduplicated_df)
    assert_rows(
        [(groups[near_copies.index(row[:2])], row[0]) for row in rows],
        set(zip(groups, component_ids)),
    )
    assert {row[2:] for row in rows} == {("extra",) * len(CONFLICTING_COLUMN_NAMES)}


@pytest.mark.parametrize(
    ("max_distance", "matched_blocks"), [(3, 2), (3, 1), (0, 1), (5, 2)]
)
def test_tiling_skewed_block_preserves_connected_components(
    spark, max_distance, matched_blocks
):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = list(
        {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(2, 9)))
            for _ in range(600)
        }
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = materialize(
        literal_table(spark, zip(signed_fingerprints), "bits long")
    )
    edges = collect_tuples(
        simhash.find_hamming_edges(
            fingerprints_df, max_distance, matched_blocks, tile_rows=8
        )
    )
    index_by_fingerprint = {bits: i for i, bits in enumerate(signed_fingerprints)}
    actual = plain.connected_components(
        fingerprints,
        [(index_by_fingerprint[a], index_by_fingerprint[b]) for a, b in edges],
    )
    assert actual == plain.connected_components(
        fingerprints, plain.find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_simhash_query_formats_fingerprints_as_16_hex_digits(spark, small_dir):
    docs = read_table(small_dir, "documents")
    ids = [row["doc_id"] for row in docs]
    fingerprints = [plain.simhash(row["text"]) for row in docs]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        plain.connected_components(ids, plain.find_near_duplicate_pairs(fingerprints)),
    )
    assert_rows(queries.simhash_components(spark, small_dir), expected)


@pytest.mark.parametrize("period", range(1, 22))
def test_difference_cover_has_common_shift_for_any_two_positions(period):
    cover = set(substrings.difference_cover(period))
    for a in range(period):
        for b in range(period):
            assert any(
                {(a + shift) % period, (b + shift) % period} <= cover
                for shift in range(period)
            )


@pytest.mark.parametrize(
    ("window", "period", "block_bytes"),
    [(13, 7, 1 << 22), (13, 7, 4000), (5, 5, 9000), (1, 1, 9000)],
)
def test_removes_repeated_passages_at_every_alignment(
    spark, window, period, block_bytes
):
    rng = random.Random(3)
    texts = []
    for first_offset in range(7):
        for second_offset in range(7):
            for length in (12, 13, 55):
                passage = generate_text(rng, length)
                texts.append(
                    f"{generate_text(rng, first_offset)} {passage} {generate_text(rng, rng.randint(0, 2))}"
                )
                texts.append(
                    f"{generate_text(rng, second_offset)}\n{passage}".replace(
                        " ", rng.choice([" ", "\t \r"])
                    )
                )
    frequent_passage = generate_text(rng, 20)
    texts += [
        f"{generate_text(rng, rng.randint(0, 9))} {frequent_passage}"
        for _ in range(150)
    ] + [f"{generate_text(rng, 14)} " * 3, "ha " * 14]
    docs = with_edge_case_rows(
        rng, list(zip(rng.sample(range(-900, 900), len(texts)), texts))
    )
    deduplicated_df = substrings.remove_repeated_passages(
        table(spark, docs), window, period, block_bytes=block_bytes
    )
    assert_rows(deduplicated_df, plain.remove_repeated_spans(docs, window))


def test_repeated_passages_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, medium_dir),
        statements.REPEATED_PASSAGES,
        medium_dir,
    )


def sample_vectors_around(rng, centre, count, noise_std):
    return (
        (centre + noise_std * rng.standard_normal((count, len(centre))))
        .astype(np.float32)
        .tolist()
    )


def test_embedding_groups_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((700, 24))
    vectors = centres.astype(np.float32).tolist()
    vectors += [
        vector
        for centre in centres[:40]
        for vector in sample_vectors_around(rng, centre, 2, 0.1)
    ]
    vectors += (
        sample_vectors_around(rng, centres[40], 400, 0.3)
        + [vectors[41]] * 300
        + [[2 * value for value in vectors[41]]]
    )
    vectors += [[np.cos(step / 3), np.sin(step / 3)] for step in range(8)]
    vectors += [[1.0], [3.0], [-1.0], [3e38] * 3, [1e-44] * 3]
    vectors += [
        None,
        None,
        [],
        [0.0] * 24,
        [0.0] * 24,
        [1.0, None],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ]
    rows = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors),
        (None, vectors[0]),
        (None, [1.0] * 5),
        (None, None),
    ]
    rows += [rows[100], (rows[101][0], vectors[102])]
    result = embeddings.find_embedding_duplicates(
        table(spark, rows, VECTOR_SCHEMA),
        search=embeddings.SearchParams(min_recall=1.0),
    )
    assert_rows(result.rows, plain.vector_groups(rows))


@pytest.mark.parametrize("max_beam", [512, 1])
def test_beam_width_grows_until_near_threshold_pairs_meet_min_recall(spark, max_beam):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((2500, 48))
    rows = list(
        enumerate(
            centres.tolist()
            + [
                sample_vectors_around(rng, centre, 1, 0.42)[0]
                for centre in centres[:1200]
            ]
        )
    )
    search_params = embeddings.SearchParams(
        min_shards=2, degree=4, first_beam=1, max_beam=max_beam
    )
    result = embeddings.find_embedding_duplicates(
        table(spark, rows, VECTOR_SCHEMA), search=search_params
    )
    degrees, expected_degrees = (
        {row[0]: row[1] for row in output}
        for output in (collect_tuples(result.rows), plain.vector_groups(rows))
    )
    assert result.beam > 1 and result.recall >= search_params.min_recall
    assert all(degrees[vec_id] <= count for vec_id, count in expected_degrees.items())
    assert sum(degrees.values()) >= 0.97 * sum(expected_degrees.values()) > 1000


def test_hnsw_layers_shrink_and_search_finds_indexed_vectors():
    vectors = np.random.default_rng(6).standard_normal((3000, 16), np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = Graph.build(vectors, degree=8, beam=24)
    assert [layer.shape for layer in graph.layers] == [
        (3000, 16),
        (375, 8),
        (46, 8),
        (5, 8),
    ]
    for layer in graph.layers:
        assert all(
            len({node, *row[row >= 0]}) == 1 + (row >= 0).sum()
            for node, row in enumerate(layer)
        )
    query, node = graph.search(vectors, 16, 0.9999)
    assert (query == node).all() and len(query) >= 0.99 * len(vectors)


def test_embedding_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_table(small_dir, "embeddings")
    ]
    assert_rows(
        queries.embedding_components(spark, small_dir), plain.vector_groups(rows)
    )


def test_empty_input_returns_empty_results(spark):
    docs = table(spark, [])
    assert (
        simhash.simhash_groups(docs).isEmpty()
        and simhash.drop_near_duplicates(docs).isEmpty()
    )
    assert substrings.remove_repeated_passages(docs).isEmpty()
    assert embeddings.find_embedding_duplicates(
        table(spark, [], VECTOR_SCHEMA)
    ).rows.isEmpty()


def test_handles_all_null_texts_and_embeddings(spark):
    docs = table(spark, [(1, None), (None, None)])
    assert_rows(simhash.simhash_groups(docs), [(1, 0, 1), (None, 0, 1)])
    assert_rows(
        substrings.remove_repeated_passages(docs), [(1, 0, 0, ""), (None, 0, 0, "")]
    )
    assert_rows(
        embeddings.find_embedding_duplicates(
            table(spark, [(1, None)], VECTOR_SCHEMA)
        ).rows,
        [(1, 0, 1, True)],
    )
