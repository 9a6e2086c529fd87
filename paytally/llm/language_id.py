"""Language identification using unigram models over a fixed, shared vocabulary.

Each language has its own probabilities for the pieces of a public byte-level vocabulary. A word's
likelihood is summed over all its segmentations with the forward algorithm, so each language can
favour different segmentations. The probabilities are learnt by expectation-maximisation from the
word counts of the whole training set; the vocabulary itself is never changed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.arrays import MemoCache, Words, iter_chunk_slices, split_words
from paytally.llm.frames import with_struct_fields
from paytally.llm.lattice import MAX_WORD_BYTES, Lattice, PieceTrie
from paytally.llm.tasks import WorkerCachedObject, map_texts, sanitize_utf8
from paytally.llm.vocabulary import read_tokens
from paytally.sources.workspace import stage

UNDETERMINED = "und"
# Bounds the size of the broadcast model, which holds one value per piece and language.
MAX_LANGUAGES = 512

_MAX_WORD_LENGTH = MAX_WORD_BYTES // 4
_SMOOTHING = 0.01
_WORD_COUNT_CHUNK_BYTES = 1 << 23
_LATTICE_CELLS = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models. ``log_probs`` has one row per trie piece and one column per language."""

    languages: list[str]
    trie: PieceTrie
    log_probs: np.ndarray
    log_priors: np.ndarray


def fit_language_model(
    docs: DataFrame, vocabulary_path: str, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of rows with a language and at least one word."""
    trie = PieceTrie(read_tokens(vocabulary_path))
    labeled = docs.select(
        sanitize_utf8("lang").alias("lang"), sanitize_utf8().alias("text")
    ).dropna()
    partial_counts = labeled.mapInArrow(
        _count_words, "lang string, word string, uses bigint"
    )
    word_counts = stage(
        partial_counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))
    )
    totals = (
        word_counts.groupBy("lang").sum("uses").orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    languages = [row[0] for row in totals]
    prior_counts = np.array([row[1] for row in totals], float)
    log_probs = _normalize_to_log_probs(np.ones((trie.size, len(languages))))
    for _ in range(iterations if languages else 0):
        log_probs = _normalize_to_log_probs(
            _compute_expected_counts(word_counts, trie, languages, log_probs)
            + _SMOOTHING
        )
    return LanguageModel(
        languages, trie, log_probs, _normalize_to_log_probs(prior_counts)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` for the whole ``text``, and its posterior probability as ``score``.

    A text that is null or has no letters gets ``und`` and a score of 0, as does every text if the
    model has no languages. Ties go to the language that sorts first. Duplicate rows and other
    columns are preserved.
    """
    scorer = WorkerCachedObject(docs.sparkSession, _Scorer(model))
    prediction = map_texts(
        lambda texts: scorer.value.guess(texts), "lang_pred string, score double"
    )
    return with_struct_fields(docs, prediction)


def _normalize_to_log_probs(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _words(texts: pa.Array) -> Words:
    """Tokenize into lowercase words, splitting any longer than ``_MAX_WORD_LENGTH`` characters."""
    lowered = pc.utf8_lower(texts)
    words = split_words(lowered)
    if not pc.greater(pc.utf8_length(words.distinct), _MAX_WORD_LENGTH).true_count:
        return words
    long_word_pattern = rf"[^\t-\r ]{{{_MAX_WORD_LENGTH}}}"
    return split_words(pc.replace_substring_regex(lowered, long_word_pattern, r"\0 "))


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in _split_by_language(batch):
            for chunk in iter_chunk_slices(rows["text"], _WORD_COUNT_CHUNK_BYTES):
                words = _words(rows["text"][chunk])
                counts = np.bincount(words.codes, minlength=len(words.distinct))
                lang = pa.repeat(language, len(counts))
                yield pa.record_batch(
                    {"lang": lang, "word": words.distinct, "uses": counts}
                )


def _compute_expected_counts(
    word_counts: DataFrame, trie: PieceTrie, languages: list[str], log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step. At most one row per piece and language is collected to the driver."""
    cached_model = WorkerCachedObject(word_counts.sparkSession, (trie, log_probs))

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_trie, worker_log_probs = cached_model.value
        totals = np.zeros(worker_log_probs.shape[::-1])
        for batch in batches:
            for language, rows in _split_by_language(batch):
                lang_idx = languages.index(language)
                for chunk in iter_chunk_slices(rows["word"], _LATTICE_CELLS // 8):
                    lattice = Lattice(worker_trie, rows["word"][chunk])
                    frequencies = rows["uses"][chunk].to_numpy()
                    totals[lang_idx] += lattice.expected_counts(
                        worker_log_probs[:, [lang_idx]], frequencies
                    )
        lang_idx, piece_idx = totals.nonzero()
        yield pa.record_batch(
            {
                "piece": piece_idx,
                "column": lang_idx,
                "uses": totals[lang_idx, piece_idx],
            }
        )

    partial_counts = word_counts.mapInArrow(
        accumulate_counts, "piece bigint, column bigint, uses double"
    )
    aggregated = partial_counts.groupBy("piece", "column").sum("uses").toArrow()
    piece_idx, lang_idx, frequencies = (
        values.to_numpy() for values in aggregated.columns
    )
    counts = np.zeros(log_probs.shape)
    counts[piece_idx, lang_idx] = frequencies
    return counts


class _Scorer:
    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._known = MemoCache(self._score_words)

    def guess(self, texts: pa.Array) -> pa.StructArray:
        """Predict the most likely language of each text, with its posterior probability."""
        num_languages = len(self._model.languages)
        best_idx = np.full(len(texts), num_languages)
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if num_languages and has_letter.true_count:
            log_joint = (
                self._log_likelihoods(texts.filter(has_letter)) + self._model.log_priors
            )
            mask = has_letter.to_numpy(zero_copy_only=False)
            best_idx[mask] = log_joint.argmax(axis=1)
            score[mask] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self._model.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(best_idx), score], ["lang_pred", "score"]
        )

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        words = _words(texts)
        scores = (
            self._known(words.distinct)
            .flatten()
            .to_numpy()
            .reshape(len(words.distinct), -1)
        )
        sums = [
            np.add.reduceat(column[words.codes], words.offsets[:-1])
            for column in scores.T
        ]
        return np.stack(sums, axis=1)

    def _score_words(self, words: pa.Array) -> pa.FixedSizeListArray:
        trie = self._model.trie
        log_probs = self._model.log_probs
        num_languages = len(self._model.languages)
        chunks = iter_chunk_slices(words, _LATTICE_CELLS // (num_languages + 8))
        scores = [
            Lattice(trie, words[chunk]).log_likelihoods(log_probs) for chunk in chunks
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.concatenate(scores).ravel(), num_languages
        )
