"""Tests for language identification, using held-out accuracy and a reference forward pass."""

import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gableworks.llm.arrays import as_ragged_bytes
from gableworks.llm.jobs import identify_languages
from gableworks.llm.language import _count_subwords, _unpack_counts, identify, train
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    row_multiset,
    edge_case_texts,
    random_text,
    table,
)

# Three synthetic languages, each defined by its alphabet.
LETTERS = {"north": "aeioklmnst", "south": "aeiobdgrsz", "east": "аеиоклмнст"}


def make_labelled_docs(stop, first=0):
    languages = list(LETTERS)
    return [
        (n, random_text(n, 5 + n % 60, LETTERS[languages[n % 3]]), languages[n % 3])
        for n in range(first, stop)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train(
        table(spark, make_labelled_docs(600) + edge_case_texts(), clashing=True),
        max_rows=300,
    )


def test_held_out_documents_are_classified_accurately(spark, corpus_dir, documents):
    rows = {row.doc_id: row for row in identify_languages(spark, corpus_dir).collect()}
    assert len(rows) == len(documents)
    correct = []
    for doc in documents:
        row = rows[doc["doc_id"]]
        assert (
            row.held_out == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, doc["text"] or ""))
        )
        if row.held_out and doc["lang"] and row.lang_pred != "und":
            correct.append(row.lang_pred == doc["lang"] and not row.rejected)
    assert np.mean(correct) > 0.95


def test_accepts_known_languages_and_mostly_rejects_unknown_ones(spark, model):
    known_counts = row_multiset(
        identify(table(spark, make_labelled_docs(1300, first=1000)), model),
        "lang",
        "lang_pred",
        "rejected",
    )
    assert sum(known_counts[lang, lang, False] for lang in LETTERS) >= 297
    unknown_docs = table(
        spark, [(n, random_text(n, 80, "漢字仮名交文")) for n in range(50)]
    )
    assert row_multiset(identify(unknown_docs, model), "rejected")[(True,)] >= 45


def test_prediction_uses_full_text(spark, model):
    text = f"{random_text(1, 2000, LETTERS['north'])} {random_text(2, 30_000, LETTERS['south'])}"
    assert (
        identify(table(spark, [(1, text, "north")]), model).first().lang_pred == "south"
    )


def test_every_edge_case_row_gets_a_prediction(spark, model):
    rows = [*edge_case_texts(), (1, "12 + 3 = 15 🙂")]
    predictions = identify(table(spark, rows, clashing=True), model)
    assert row_multiset(predictions, "doc_id", "text") == Counter(rows)
    for text, *prediction in row_multiset(
        predictions, "text", "lang_pred", "score", "rejected"
    ):
        assert (
            prediction[0] in LETTERS
            if any(map(str.isalpha, text or ""))
            else prediction == ["und", 0, True]
        )
    assert_extra_columns_preserved(predictions, ["score"])


def test_training_ignores_row_order_and_duplicates(spark, model):
    retrained = train(
        table(
            spark, make_labelled_docs(600)[::-1] + make_labelled_docs(5) * 100
        ).repartition(4),
        max_rows=300,
    )
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.threshold == model.threshold
    )


def test_empty_and_single_language_inputs(spark):
    docs = table(spark, [(1, "word", "only")])
    empty_docs = table(spark, [])
    assert row_multiset(
        identify(docs, train(empty_docs)), "lang_pred", "score", "rejected"
    ) == {("und", 0, True): 1}
    assert row_multiset(
        identify(docs, train(docs)), "lang_pred", "score", "rejected"
    ) == {("only", 1, False): 1}
    assert identify(empty_docs, train(docs)).collect() == []


def reference_ngram_buckets(text):
    words = (
        b" %b " % word
        for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )
    ngrams = (
        word[pos : pos + n]
        for word in words
        for n in (2, 3, 4)
        for pos in range(len(word) - n + 1)
    )
    return [
        int.from_bytes(ngram, "little") * 2654435761 % 2**32 >> 15 for ngram in ngrams
    ]


def test_training_features_include_every_subword():
    texts = ["a", "Two words, twice two", random_text(1, 50_000), "la " * 70_000]
    buckets, counts = _unpack_counts(
        as_ragged_bytes(_count_subwords(pa.array(texts))).lists()
    )
    for row, text in enumerate(texts):
        row_mask = buckets.owners == row
        assert Counter(
            np.repeat(buckets.values[row_mask], counts[row_mask]).tolist()
        ) == Counter(reference_ngram_buckets(text))


def test_scores_match_reference_forward_pass(spark, model):
    for row in identify(
        table(spark, [(n, random_text(n, n)) for n in range(1, 30)]), model
    ).collect():
        buckets = reference_ngram_buckets(row.text)
        calibration = model.calibration
        evidence = len(buckets) / (len(buckets) + calibration.half_evidence)
        exp_logits = np.exp(
            model.embeddings[buckets].mean(axis=0)
            @ model.weights
            * calibration.sharpness
            * evidence
        )
        assert row.lang_pred == model.languages[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-3)


def test_scores_are_calibrated(spark):
    def add_label_noise(rows):
        return [
            (n, text, list(LETTERS)[(n + 1) % 3] if n % 5 == 0 else lang)
            for n, text, lang in rows
        ]

    predictions = identify(
        table(spark, add_label_noise(make_labelled_docs(4000, first=3000))),
        train(table(spark, add_label_noise(make_labelled_docs(3000)))),
    )
    mean_score, accuracy = predictions.selectExpr(
        "avg(score)", "avg(int(lang = lang_pred))"
    ).first()
    assert accuracy == pytest.approx(0.8, abs=0.03) and mean_score == pytest.approx(
        accuracy, abs=0.06
    )


def test_ties_are_broken_alphabetically(spark, model):
    uniform_model = replace(model, embeddings=np.zeros_like(model.embeddings))
    assert row_multiset(
        identify(table(spark, [(1, "word")]), uniform_model), "lang_pred", "score"
    ) == {("east", 1 / 3): 1}


def test_held_out_labels_do_not_affect_predictions(
    spark, corpus_dir, documents, tmp_path
):
    relabelled = [
        doc | {"lang": "xx"} if zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1 else doc
        for doc in documents
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert row_multiset(identify_languages(spark, str(tmp_path)), "*") == row_multiset(
        identify_languages(spark, corpus_dir), "*"
    )
