"""Test the forward algorithm against exhaustive segmentation, and check held-out accuracy."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from paytally.llm import queries
from paytally.llm.language_id import fit_language_model, identify_languages
from paytally.llm.lattice import MAX_WORD_BYTES, Lattice, PieceTrie
from paytally.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    *" a,ab,ba,abab,aa,é".encode().split(b","),
]
WORDS = ["a", "abab", "aaaaab", "béba", "c"]
LOG_PROBS = np.log(
    np.random.default_rng(1).dirichlet([1] * len(PIECES), 3).T, dtype=np.float32
)


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    prefix_ids = (
        piece_id for piece_id, piece in enumerate(PIECES) if data.startswith(piece)
    )
    segmentations = [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in enumerate_segmentations(data[len(PIECES[piece_id]) :])
    ]
    return segmentations if data else [[]]


def test_likelihoods_and_expected_counts_sum_over_all_segmentations():
    log_likelihoods = []
    counts = np.zeros(len(PIECES))
    word_frequencies = np.arange(1, 6)
    for word, frequency in zip(WORDS, word_frequencies):
        segmentations = enumerate_segmentations(f" {word}".encode())
        probs = np.exp(
            [
                LOG_PROBS[segmentation].sum(axis=0, dtype=float)
                for segmentation in segmentations
            ]
        )
        log_likelihoods.append(np.log(probs.sum(axis=0)))
        for segmentation, prob in zip(segmentations, probs[:, 0]):
            np.add.at(counts, segmentation, frequency * prob / probs[:, 0].sum())
    lattice = Lattice(PieceTrie(PIECES), pa.array(WORDS))
    assert lattice.log_likelihoods(LOG_PROBS) == pytest.approx(
        np.array(log_likelihoods), rel=1e-5
    )
    assert lattice.expected_counts(LOG_PROBS[:, :1], word_frequencies) == pytest.approx(
        counts, abs=1e-3
    )


def test_likelihood_includes_every_byte_of_max_length_word():
    lattice = Lattice(PieceTrie(PIECES), pa.array(["c" * MAX_WORD_BYTES]))
    [actual] = lattice.log_likelihoods(LOG_PROBS)
    expected = LOG_PROBS[ord(" ")] + MAX_WORD_BYTES * LOG_PROBS[ord("c")]
    assert actual == pytest.approx(expected, rel=1e-4)


def test_handles_edge_case_long_and_duplicate_rows_and_tied_scores(spark):
    rng = Random(2)
    other_language = {"syllables": "жи ша ко 日 本"}
    ambiguous_text = generate_text(rng, 500)
    training_df = create_documents_df(
        spark,
        [
            ambiguous_text,
            ambiguous_text,
            generate_text(rng, 500, **other_language),
            "unlabelled",
            None,
            "",
        ],
        lang=["bb", "aa", "cc", None, "dd", "ee"],
    )
    model = fit_language_model(
        with_conflicting_columns(training_df),
        get_tokenizer_path(queries.MULTILINGUAL_RANKS),
    )
    assert model.languages == ["aa", "bb", "cc"]

    majority_last_text = (
        generate_text(rng, 100_000)
        + " "
        + generate_text(rng, 300_000, **other_language)
    )
    one_long_word = majority_last_text.replace(" ", "")
    texts = [
        None,
        "",
        "12 + 3 😀",
        "ЖИШАКО",
        "ЖИШАКО",
        majority_last_text,
        one_long_word,
        ambiguous_text,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[None] * 8, lang=None),
        "score",
        "lang_pred",
    )
    rows = identify_languages(docs, model).drop("text").collect()
    predictions = [(row.lang_pred, round(row.score, 2)) for row in rows]
    assert predictions == [("und", 0)] * 3 + [("cc", 1)] * 4 + [("aa", 0.5)]
    assert_conflicting_columns_preserved(rows)


def test_predicts_undetermined_without_training_labels(spark):
    docs = create_documents_df(spark, ["some words"], lang=None)
    model = fit_language_model(docs, get_tokenizer_path(queries.MULTILINGUAL_RANKS))
    assert identify_languages(docs, model).first()[-2:] == ("und", 0)


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = queries.document_languages(spark, data_dir).where("held_out")
    rows = held_out_df.join(
        queries.read_corpus_table(spark, data_dir), "doc_id"
    ).collect()
    assert 200 < len(rows) < 300
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
