"""Tests for ORC token files against the tokenizers library and an independent ORC reader."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from gableworks.llm.jobs import TOKENIZER, write_token_files
from gableworks.llm.token_files import read_tokens, build_text_encoder, write_tokens
from gableworks.llm.word_cache import read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXT,
    row_multiset,
    edge_case_texts,
    random_text,
    table,
)


def encode_token_ids(texts, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [(*encoding.ids, end_id) for encoding in encodings]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = read_vocabulary(TOKENIZER).decode()
    return build_text_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(EDGE_CASE_TEXT, max_size=5))
@example(texts=["<|endoftext", "|>", "\xa0", " ", "zq"])
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    cached_encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        cached_encoder(pa.array(texts, pa.string())).to_lists().to_pylist() == expected
    )


def test_corpus_round_trips_through_token_files(spark, corpus_dir, documents):
    docs = sorted(documents, key=lambda doc: doc["doc_id"])
    encoded_docs = encode_token_ids([doc["text"] for doc in docs], TOKENIZER, 0)
    expected = [
        (doc["doc_id"], start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc, token_ids, start in zip(
            docs, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]
    assert row_multiset(write_token_files(spark, corpus_dir), "*") == Counter(expected)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_have_contiguous_offsets_across_files(spark, tmp_path, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [*edge_case_texts(), (5, "it's  the end<|endoftext|> or  not\n\n")]
    write_tokens(table(session, rows, clashing=True), str(tmp_path), name, end_id=7)
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1
    stored = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    expected = zip(
        (doc_id for doc_id, _ in rows),
        encode_token_ids([text for _, text in rows], name, 7),
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored) == Counter(expected)
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) for row in stored[:-1]), initial=0)
    )
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored]
    assert sort_keys == sorted(sort_keys)


def test_stripes_are_indexed_read_in_parallel_and_pruned(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    docs = table(session, [(2 * n, random_text(n, 40)) for n in range(5000)])
    write_tokens(docs, str(tmp_path), TOKENIZER, end_id=0, stripe_bytes=64 << 10)
    (file,) = tmp_path.glob("tokens/*.orc")
    orc_file = orc.ORCFile(file)
    assert (
        orc_file.nstripes > 2
        and orc_file.row_index_stride == 1000
        and orc_file.file_version == "0.12"
    )
    assert orc_file.read(["doc_id"])["doc_id"].to_pylist() == list(range(0, 10_000, 2))

    jvm = spark.sparkContext._jvm
    options = jvm.org.apache.orc.OrcFile.readerOptions(
        jvm.org.apache.hadoop.conf.Configuration()
    )
    reader = jvm.org.apache.orc.OrcFile.createReader(
        jvm.org.apache.hadoop.fs.Path(str(file)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0))
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )

    session.conf.set("spark.sql.files.maxPartitionBytes", "128k")
    tokens = read_tokens(session, str(tmp_path))
    assert len(row_multiset(tokens.selectExpr("spark_partition_id()"), "*")) > 2
    lookup = tokens.filter("doc_id = 4242")
    lookup.explain("formatted")
    assert "EqualTo(doc_id,4242)" in capsys.readouterr().out
    assert [tuple(row.ids) for row in lookup.collect()] == encode_token_ids(
        [random_text(2121, 40)], TOKENIZER, 0
    )


def test_specials_as_text_prevents_end_token_injection(spark, tmp_path):
    text, end_id = "not<|endoftext|> yet", 50256
    write_tokens(
        table(spark, [(1, text)]),
        str(tmp_path),
        TOKENIZER,
        end_id,
        specials_as_text=True,
    )
    *ids, last_id = read_tokens(spark, str(tmp_path)).first().ids
    assert last_id == end_id and end_id not in ids
    assert Tokenizer.from_buffer(read_vocabulary(TOKENIZER)).decode(ids) == text


def test_empty_input(spark, tmp_path):
    write_tokens(table(spark, []), str(tmp_path), TOKENIZER, end_id=0)
    assert read_tokens(spark, str(tmp_path)).collect() == []
