"""Tests that encoding and decoding match the sentencepiece library for arbitrary texts and token IDs."""

from __future__ import annotations

import os
import random
import string

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from pitlake.llm import pieces, queries
from tests.archives import read_table
from tests.llm.corpora import generate_text, table, with_edge_case_rows
from tests.llm.plain import sha256
from tests.support import assert_rows, final_plan

many_examples = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@many_examples
@given(
    st.lists(
        st.text() | st.text("  ▁aabthe=-.\n<s>é中😀", max_size=80),
        min_size=1,
        max_size=6,
    )
)
def test_encode_and_decode_match_sentencepiece_for_any_text(library, vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert vocabulary.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@many_examples
@given(
    st.lists(
        st.lists(
            st.integers(0, 31_999)
            | st.integers(0, 262)
            | st.sampled_from([0, 1, 28705])
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_for_any_token_ids(library, vocabulary, id_lists):
    decoded = vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_merge_order_matches_sentencepiece_for_ties_and_long_words(library, vocabulary):
    rng = random.Random(1)
    texts = [
        pattern * count + "x"
        for pattern in (" ", "a", "=", "ab", "中")
        for count in (*range(40), 511, 512, 513, 3001)
    ]
    texts += [
        "".join(rng.choices(string.ascii_letters + "é😀", k=size))
        for size in (500, 520, 20_000)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_edge_case_rows_preserve_columns_and_round_trip(spark, library, vocabulary):
    rng = random.Random(2)
    rows = with_edge_case_rows(
        rng, [(doc_id, generate_text(rng, 40, "de")) for doc_id in range(20)]
    )
    expected = [
        (*row, "extra", ids := library.encode(row[1] or ""), library.decode(ids))
        for row in rows
    ]
    docs = table(spark, rows).withColumnRenamed("lot", "token_ids")
    columns = ("doc_id", "text", "id", "token_ids", "decoded")
    assert_rows(pieces.encode_and_decode(docs, vocabulary).select(*columns), expected)
    assert_rows(
        pieces.decode_ids(pieces.encode_texts(docs, vocabulary), vocabulary).select(
            *columns
        ),
        expected,
    )
    assert pieces.encode_and_decode(table(spark, []), vocabulary).isEmpty()


def test_decode_skips_null_token_ids(spark, library, vocabulary):
    df = table(spark, [(None,), ([None, 272, None],)], "token_ids array<long>")
    assert_rows(
        pieces.decode_ids(df, vocabulary).select("decoded"),
        [("",), (library.decode([272]),)],
    )


def test_digest_query_hashes_every_document_in_one_pass(spark, medium_dir, library):
    encoded = [
        (row["doc_id"], library.encode(row["text"]))
        for row in read_table(medium_dir, "documents")
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded
    ]
    digests = queries.piece_digests(spark, medium_dir)
    assert_rows(digests, expected)
    plan = final_plan(digests)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
