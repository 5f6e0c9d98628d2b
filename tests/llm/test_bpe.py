"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gableworks.llm.bpe import BytePairEncoder, Codec
from gableworks.llm.jobs import MULTILINGUAL_RANKS, encode_and_decode
from gableworks.llm.word_cache import SPLIT_PATTERN, WordCache, read_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXT, row_multiset, edge_case_texts, table


@pytest.fixture(scope="module")
def ranks():
    lines = map(bytes.split, read_vocabulary(MULTILINGUAL_RANKS).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def forgetful_cache(ranks):
    return WordCache(BytePairEncoder(ranks, leaf_bytes=1).encode_all, max_bytes=2000)


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(st.none() | EDGE_CASE_TEXT, max_size=5))
def test_word_cache_with_tree_reduction_matches_tiktoken(
    library, forgetful_cache, texts
):
    ids = forgetful_cache(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert ids == [library.encode_ordinary(text or "") for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_join_is_exact_and_associative_for_random_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = {
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    }
    tokens = [b"a", b"b", *rng.sample(sorted(multibyte_tokens), len(multibyte_tokens))]
    encoder = BytePairEncoder(
        {token: rank for rank, token in enumerate(tokens)}, leaf_bytes=2, leaf_ids=3
    )
    for _ in range(50):
        parts = [
            bytes(rng.choices(b"ab", (9, 1), k=rng.randrange(40))) for _ in range(3)
        ]
        a, b, c = map(encoder.reduce, parts)
        expected = encoder.merge(b"".join(parts))
        assert (
            encoder.join(encoder.join(a, b), c)
            == encoder.join(a, encoder.join(b, c))
            == expected
        )
        assert encoder.decode(
            np.array([tokens.index(token) for token in expected], int)
        ) == b"".join(parts)


def test_edge_case_rows_round_trip(spark, library):
    codec = Codec(spark, MULTILINGUAL_RANKS)
    rows = [*edge_case_texts(), (5, "<|endoftext|>" + "=-" * 3000)]
    encoded = table(spark, rows, clashing=True).withColumn("ids", codec.encode("text"))
    results = encoded.select("text", "ids", codec.decode("ids")).collect()
    assert Counter(text for text, _, _ in results) == Counter(text for _, text in rows)
    for text, ids, decoded in results:
        assert (
            ids == library.encode_ordinary(text or "")
            and decoded == (text or "").encode()
        )
    assert table(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    invalid_ids = spark.createDataFrame(
        [(None,), ([0, None, -3, 10**6, 0],)], "ids array<int>"
    )
    assert [
        bytes(row[0]) for row in invalid_ids.select(codec.decode("ids")).collect()
    ] == [b"", b"!!"]


def test_corpus_encoding_matches_tiktoken(spark, corpus_dir, documents, library):
    expected = Counter()
    for doc in documents:
        text = doc["text"] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected[doc["doc_id"], len(ids), *digests] += 1
    assert row_multiset(encode_and_decode(spark, corpus_dir), "*") == expected
