"""Test the quality classifier's solver against a known optimum and check held-out accuracy."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paytally.llm import queries
from paytally.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    ngram_indicators,
    score_quality,
    with_labels,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def test_solver_finds_maximum_margin():
    # The maximum-margin separator of 1 and 3 has weight 1 and bias -2; 0.5 and 9 lie outside the margin.
    examples = [(np.array([0]), np.array([value])) for value in (0.5, 1.0, 3.0, 9.0)]
    labels = np.array([-1.0, -1, 1, 1])
    weights, bias = dual_coordinate_descent(
        examples, labels, 100, tolerance=1e-6, max_epochs=5000
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-3)


def test_ngram_indicators_ignore_duplicates_and_adjacent_texts():
    texts = ["a b c a b c a", "a b c a b c a b c a", *EDGE_CASE_TEXTS]
    features, offsets = ngram_indicators(pa.array(texts))
    batched = [
        text_features.tolist() for text_features in np.split(features, offsets[1:-1])
    ]
    unbatched = [
        ngram_indicators(pa.array([text], pa.string()))[0].tolist() for text in texts
    ]
    assert (
        batched == unbatched
        and unbatched[0] == unbatched[1]
        and unbatched[2:5] == [[]] * 3
    )


def test_duplicate_labels_are_resolved_by_majority_vote(spark):
    label_rows = [
        (0, 0),
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (9, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    labelled_df = with_labels(
        with_conflicting_columns(create_documents_df(spark, "abcd")),
        labels_df,
        "quality",
    )
    assert to_multiset(labelled_df) == {(0, "a", 0): 1, (1, "b", 1): 1}


def test_model_learns_word_order_from_small_sample_and_scores_edge_cases(spark):
    rng = Random(1)
    phrases = ["good not ", "not good "]
    texts = [
        f"{generate_text(rng, 8)} {phrases[i % 2]}{generate_text(rng, 8)}"
        for i in range(2000)
    ]
    labelled_df = create_documents_df(spark, [*texts, None, ""]).withColumn(
        "label", F.col("doc_id") % 2
    )
    model = fit_quality_model(labelled_df, max_fit_rows=200)

    padding = "zz " * 800_000
    texts = [
        *phrases,
        phrases[1],
        padding + phrases[0],
        padding + phrases[1],
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[None] * len(texts)), "score"
    )
    rows = score_quality(docs, model).drop("text").collect()
    (
        negative,
        positive,
        duplicate,
        long_negative,
        long_positive,
        null,
        empty,
        *others,
    ) = (row.score for row in rows)
    assert max(negative, long_negative) < 0.1 and min(positive, long_positive) > 0.9
    assert (
        positive == duplicate
        and null == empty
        and all(0 <= score <= 1 for score in [null, *others])
    )
    assert_conflicting_columns_preserved(rows)


def test_single_class_model_predicts_smoothed_prior(spark):
    docs = create_documents_df(spark, "abc").withColumn("label", F.lit(1))
    assert to_multiset(
        score_quality(docs, fit_quality_model(docs)).select("score")
    ) == {(0.8,): 3}


def test_held_out_accuracy_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    rows = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.95
    )
