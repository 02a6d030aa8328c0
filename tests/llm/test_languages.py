"""Test the accuracy and calibration of language identification on held-out data."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import create_documents_df, edge_case_rows
from tests.support import to_sorted_rows, read_sample_rows
from waymark.llm.languages import (
    NUM_FEATURES,
    FtrlOptimiser,
    identify_languages,
    filter_by_language,
    tf_idf,
    train_language_model,
)
from waymark.llm.queries import predicted_languages

# Synthetic languages. The first two share most of their syllables.
SYLLABLES = {
    "aa": "ka ki to mu ne ra su",
    "bb": "ka ki to mu ne ra vo",
    "cc": "да не ми",
}


def make_labelled_texts(seed, count, length):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (n, " ".join(rng.choices(SYLLABLES[lang].split(), k=length)), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_documents_df(
            spark,
            [
                *make_labelled_texts(1, 4000, 6),
                *edge_case_rows(),
                (None, "12", "digits"),
            ],
        )
    )


def test_scores_are_calibrated_on_held_out_texts(spark, model):
    held_out_rows = make_labelled_texts(2, 3000, 6)
    predictions = to_sorted_rows(
        identify_languages(create_documents_df(spark, held_out_rows), model)
    )
    accuracy = np.mean(
        [lang_pred == held_out_rows[doc_id][2] for doc_id, lang_pred, _ in predictions]
    )
    assert model.languages == ("aa", "bb", "cc") and 0.8 < accuracy < 0.95
    assert abs(np.mean([score for _, _, score in predictions]) - accuracy) < 0.04


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, "su " * 50_000),
        (None, "да"),
        (5, "vo vo"),
        (5, "vo vo"),
    ]
    docs = create_documents_df(spark, rows)
    predictions = to_sorted_rows(
        identify_languages(docs, model).selectExpr("doc_id", "lang_pred", "score > 0")
    )
    undetermined = [(doc_id, "und", False) for doc_id in (1, 2, 3)]
    assert predictions == [
        *undetermined,
        (4, "aa", True),
        (5, "bb", True),
        (5, "bb", True),
        (None, "cc", True),
    ]
    assert to_sorted_rows(filter_by_language(docs, model).select("doc_id")) == [
        (4,),
        (5,),
        (5,),
        (None,),
    ]
    assert to_sorted_rows(
        filter_by_language(docs, model, ["aa"]).select("doc_id", "score")
    ) == [(4, "my score")]


def test_l1_penalty_produces_sparse_weights():
    examples = make_labelled_texts(3, 200, 20)
    vectors = [
        tf_idf(text, np.ones(NUM_FEATURES, np.float32)) for _, text, _ in examples
    ]
    labels = [list(SYLLABLES).index(lang) for _, _, lang in examples]
    dense_nnz, sparse_nnz = (
        np.count_nonzero(FtrlOptimiser(l1=l1).fit(vectors, labels, 3)) for l1 in (0, 1)
    )
    assert 0 < sparse_nnz < dense_nnz / 2


@pytest.mark.parametrize(
    ("rows", "guess"),
    [([], "und"), ([(1, "ka", None)], "und"), ([(1, "ka", "aa")], "aa")],
)
def test_handles_insufficient_training_data(spark, rows, guess):
    small_model = train_language_model(create_documents_df(spark, rows))
    docs = create_documents_df(spark, {7: "ki to", 8: "?"})
    assert to_sorted_rows(identify_languages(docs, small_model).drop("score")) == [
        (7, guess),
        (8, "und"),
    ]
    assert to_sorted_rows(filter_by_language(docs, small_model).select("doc_id")) == [
        (7,)
    ]
    assert (
        identify_languages(create_documents_df(spark, []), small_model).collect() == []
    )


@pytest.mark.samples("sf0.01")
def test_job_is_accurate_without_label_leakage(spark, sample, tmp_path):
    docs = {doc["doc_id"]: doc for doc in read_sample_rows(sample, "documents")}
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_rows = [
        (doc_id, doc["text"], "hidden" if doc_id in held_out_ids else doc["lang"])
        for doc_id, doc in docs.items()
    ]
    create_documents_df(spark, masked_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = predicted_languages(spark, str(tmp_path)).filter("held_out").collect()
    assert {row.doc_id for row in predictions} == held_out_ids
    assert (
        np.mean([row.lang_pred == docs[row.doc_id]["lang"] for row in predictions])
        >= 0.99
    )
