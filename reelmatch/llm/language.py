"""Language identification for mixed-language text using scripts, word scores and Viterbi decoding."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, make_valid_utf8, struct

from reelmatch.functions.ragged import (
    chunk_slices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ragged_range,
    run_start_mask,
)
from reelmatch.llm import arrays
from reelmatch.llm.tables import text_or_empty

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
# These two limits bound the model size, since the model is sent to every executor.
MAX_LANGUAGES = 1024
MAX_WEIGHTS = 2**22

# Inclusive code point ranges of each script's Unicode blocks.
SCRIPT_RANGES = {
    "latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x0400, 0x052F),),
    "armenian": ((0x0530, 0x058F),),
    "hebrew": ((0x0590, 0x05FF),),
    "arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "devanagari": ((0x0900, 0x097F),),
    "bengali": ((0x0980, 0x09FF),),
    "tamil": ((0x0B80, 0x0BFF),),
    "telugu": ((0x0C00, 0x0C7F),),
    "thai": ((0x0E00, 0x0E7F),),
    "georgian": ((0x10A0, 0x10FF),),
    "hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "ethiopic": ((0x1200, 0x139F),),
    "kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
    "other": ((0x0000, 0x10FFFF),),
}

_N_SCRIPTS = len(SCRIPT_RANGES) + 1
_MAX_NGRAM_LENGTH = 4
_MAX_NGRAM_BUCKETS = 2**18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Fraction of each language's probability mass spread uniformly over all n-grams, seen or unseen.
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.01
# Caps a word's penalty against a language, so a single name or loanword can't start a new span.
_MAX_EVIDENCE = 6.0
# Caps a word's deviation, so a key or an encoded blob can't outweigh the surrounding prose.
_MAX_WORD_DEVIATION = 4.0
# Pseudocount of typical n-grams added to each text, since one or two words are weak evidence.
_MAX_EFFECTIVE_NGRAMS = 40
_EXCLUDED_SCORE = -1e4
_RESULT_SCHEMA = """struct<
    lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>
>"""


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model over hashed character n-grams, with one column per entry in `languages`.

    `weights` has one row of log probabilities per hash bucket. `writes` has one row per script,
    flagging the languages that use it. `typical` is the expected mean n-gram log probability of
    unseen text in each language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray
    typical: np.ndarray


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns. Tasks emit only aggregated n-gram counts.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time.
    If no rows remain, the model has no languages.
    """
    examples = labelled.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    labels = examples.select("lang").distinct().limit(MAX_LANGUAGES + 1)
    languages = sorted(label for (label,) in labels.collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds {MAX_LANGUAGES} languages at most.")
    n_buckets = min(_MAX_NGRAM_BUCKETS, MAX_WEIGHTS // max(1, len(languages)))
    count_features = partial(_count_features, languages=languages, n_buckets=n_buckets)
    sums = (
        examples.mapInArrow(count_features, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), n_buckets + _N_SCRIPTS))
    counts.flat[sums[0].to_numpy()] = sums[1].to_numpy()

    has_data = counts[:, n_buckets:].any(axis=1)
    ngram_counts, letter_counts = np.split(counts[has_data].T, [n_buckets])
    probs = (1 - _SMOOTHING) * ngram_counts / ngram_counts.sum(
        axis=0
    ) + _SMOOTHING / n_buckets
    # Leave-one-out estimate: score each occurrence as if it had been held out of training.
    held_out_probs = np.maximum(
        probs - (1 - _SMOOTHING) / ngram_counts.sum(axis=0), _SMOOTHING / n_buckets
    )
    return LanguageModel(
        languages=tuple(
            label for label, is_trained in zip(languages, has_data) if is_trained
        ),
        weights=np.ascontiguousarray(np.log(probs), np.float32),
        writes=letter_counts >= _MIN_SCRIPT_SHARE * letter_counts.sum(axis=0),
        typical=(ngram_counts * np.log(held_out_probs)).sum(axis=0)
        / ngram_counts.sum(axis=0),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
    output: str = "language",
    max_misfit: float | None = None,
) -> DataFrame:
    """Add a struct column with each text's primary `lang`, a `score` and per-language `spans`.

    A word is a run of letters in one script, and can only be assigned a language that uses that
    script. Viterbi decoding maximizes the sum of word scores minus `switch_penalty` per language
    switch. Each span has `start` and `end` offsets (in code points) and a `lang`. The primary
    language is the one with the most letters. The score, from 0 to 1, is its fraction of all
    letters, each weighted by its span's confidence; letters in unsupported scripts contribute 0.

    Confidence is only relative to the model's languages. If `max_misfit` is set, a text scores 0
    when its log likelihood per n-gram is more than `max_misfit` below the expected value. For this
    check, each word in a supported script is scored under its best-fitting language.

    The result is `und` with score 0 and no spans if the text is null or has no letters, or if the
    model has no languages. Ties are broken alphabetically by language. Rows are processed
    independently and texts are never truncated. Empty input returns no rows.
    """
    if not model.languages:
        return docs.withColumn(
            output, struct(lit(UNDETERMINED), lit(0), array()).cast(_RESULT_SCHEMA)
        )
    # Scale down the chunk size, since score matrices grow with the number of languages.
    chunk_bytes = arrays.CHUNK_BYTES // max(1, len(model.languages) // 8)
    label_texts = partial(
        _label_texts, model=model, switch_penalty=switch_penalty, max_misfit=max_misfit
    )
    return docs.withColumn(
        output, arrays.make_text_udf(label_texts, _RESULT_SCHEMA, chunk_bytes)("text")
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi label for each row of `scores`, split into sequences by `lengths`.

    All sequences are decoded as one batch. They are sorted longest first, so those still active at
    any step form a prefix.
    """
    longest_first = np.argsort(-lengths)
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    first_rows = lengths_to_offsets(lengths)[longest_first]
    rows = first_rows[ragged_range(0, batch_sizes)] + lengths_to_segment_ids(
        batch_sizes
    )
    starts = lengths_to_offsets(batch_sizes).tolist()
    steps = list(zip(starts, starts[1:], batch_sizes[1:].tolist()))

    # Forward pass: compute the score of the best path ending at each label and word.
    path_scores = np.ascontiguousarray(scores[rows].T)
    for prev_start, start, batch_size in steps:
        prev_scores = path_scores[:, prev_start : prev_start + batch_size]
        prev_scores -= prev_scores.max(axis=0)
        path_scores[:, start : start + batch_size] += np.maximum(
            prev_scores, -switch_penalty
        )

    labels = path_scores.argmax(axis=0)
    positions = np.arange(len(rows))
    for prev_start, start, batch_size in reversed(steps):
        next_labels = labels[start : start + batch_size]
        same_label = (
            path_scores[next_labels, positions[prev_start : prev_start + batch_size]]
            >= -switch_penalty
        )
        np.copyto(
            labels[prev_start : prev_start + batch_size], next_labels, where=same_label
        )
    ordered_labels = np.empty_like(labels)
    ordered_labels[rows] = labels
    return ordered_labels


class _TokenizedTexts:
    """A batch of texts split into words. `kinds` holds each word's vocabulary id."""

    def __init__(self, texts: pa.Array) -> None:
        code_points, self.text_offsets = arrays.flatten_code_points(texts)
        scripts = arrays.map_code_points(code_points, _get_script_id, np.uint8)
        self.starts, self.ends = arrays.nonzero_runs(scripts, self.text_offsets)
        word_offsets = lengths_to_offsets(self.ends - self.starts)
        encoded = arrays.binary_array(
            code_points[scripts != 0], word_offsets
        ).dictionary_encode()
        self.kinds = encoded.indices.to_numpy()

        data, offsets = arrays.flatten_bytes(encoded.dictionary)
        self._points = data.view(code_points.dtype)
        self._offsets = offsets // code_points.itemsize
        word_starts = self._offsets[:-1]
        self.scripts = arrays.map_code_points(
            self._points[word_starts], _get_script_id, np.uint8
        )
        is_letter = arrays.map_code_points(self._points, str.isalpha, bool)
        self.n_letters = np.add.reduceat(is_letter, word_starts)
        self.framed_lengths = np.diff(self._offsets) + 2

    def grams(self, n_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield the n-gram bucket at every position and a mask of within-word n-grams.

        Positions cover the distinct words, lowercased and padded with a boundary marker at each end.
        """
        word_ids = lengths_to_segment_ids(self.framed_lengths).astype(np.int32)
        is_inner = ~run_start_mask(word_ids) & (word_ids == np.roll(word_ids, -1))
        is_inner[-1:] = False
        padded = np.zeros(len(word_ids), np.uint32)
        padded[is_inner] = arrays.map_code_points(self._points, _lower_case, np.uint32)
        hashes = np.full(len(padded), _HASH_MULTIPLIER)
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes += np.roll(padded, -shift)
            hashes *= _HASH_MULTIPLIER
            within_word = word_ids == np.roll(word_ids, -shift)
            within_word[len(within_word) - shift :] = False
            yield ((hashes >> 32) * n_buckets >> 32).view(np.int64), within_word


def _get_script_id(character: str) -> int:
    """Return the 1-based script id of a letter or combining mark, or 0 for any other character."""
    if unicodedata.category(character)[0] not in "LM":
        return 0
    code_point = ord(character)
    scripts = enumerate(SCRIPT_RANGES.values(), 1)
    return next(
        script_id
        for script_id, ranges in scripts
        for low, high in ranges
        if low <= code_point <= high
    )


def _lower_case(character: str) -> int:
    return ord(character.lower()[0])


def _count_features(
    batches: Iterator[pa.RecordBatch], languages: list[str], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's non-zero n-gram counts and per-script letter counts for each language."""
    counts = np.zeros((len(languages), n_buckets + _N_SCRIPTS))
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        sizes = arrays.byte_lengths(batch["text"])
        for label_id, language in enumerate(labels.dictionary.to_pylist()):
            ngram_counts, letter_counts = np.split(
                counts[languages.index(language)], [n_buckets]
            )
            rows = np.flatnonzero(labels.indices.to_numpy() == label_id)
            for chunk in chunk_slices(sizes[rows], arrays.CHUNK_BYTES):
                words = _TokenizedTexts(batch["text"].take(rows[chunk]))
                frequencies = np.bincount(words.kinds)
                letter_counts += np.bincount(
                    words.scripts, frequencies * words.n_letters, _N_SCRIPTS
                )
                frequencies = np.repeat(frequencies.astype(float), words.framed_lengths)
                for buckets, within_word in words.grams(n_buckets):
                    ngram_counts += np.bincount(
                        buckets, frequencies * within_word, n_buckets
                    )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})


def _compute_log_likelihoods(
    words: _TokenizedTexts, model: LanguageModel
) -> np.ndarray:
    """Sum the n-gram log probabilities for each distinct word and language."""
    position_weights = np.zeros(
        (words.framed_lengths.sum(), len(model.languages)), np.float32
    )
    for buckets, within_word in words.grams(len(model.weights)):
        weights = model.weights.take(buckets, axis=0)
        weights[np.flatnonzero(~within_word)] = 0
        position_weights += weights
    return np.add.reduceat(
        position_weights, lengths_to_offsets(words.framed_lengths)[:-1]
    )


def _compute_deviations(
    words: _TokenizedTexts, log_likelihoods: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Compute how far each text's mean n-gram log probability is below the expected value."""
    n_ngrams = sum(
        np.maximum(words.framed_lengths - shift, 0)
        for shift in range(_MAX_NGRAM_LENGTH)
    )
    uses_script = model.writes[words.scripts]
    deviations = model.typical - log_likelihoods / n_ngrams[:, None]
    min_deviations = deviations.min(
        axis=1, where=uses_script, initial=_MAX_WORD_DEVIATION
    )
    n_scored = n_ngrams * (uses_script.any(axis=1) & (words.n_letters > 0))
    n_words = np.diff(np.searchsorted(words.starts, words.text_offsets))
    sum_by_text = partial(
        np.bincount, lengths_to_segment_ids(n_words), minlength=len(n_words)
    )
    return sum_by_text((min_deviations * n_scored)[words.kinds]) / (
        sum_by_text(n_scored[words.kinds]) + _MAX_EFFECTIVE_NGRAMS
    )


def _compute_word_scores(
    words: _TokenizedTexts, log_likelihoods: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Compute each distinct word's log likelihood per language, relative to its best language."""
    # Normalize to avoid overcounting, since each character appears in n-grams of every length.
    scores = log_likelihoods / _MAX_NGRAM_LENGTH
    is_candidate = (model.writes | ~model.writes.any(axis=1, keepdims=True))[
        words.scripts
    ]
    scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
    return np.where(is_candidate, np.maximum(scores, -_MAX_EVIDENCE), _EXCLUDED_SCORE)


def _label_texts(
    texts: pa.Array,
    model: LanguageModel,
    switch_penalty: float,
    max_misfit: float | None,
) -> pa.Array:
    words = _TokenizedTexts(texts)
    has_letter = words.n_letters[words.kinds] > 0
    word_ids = words.kinds[has_letter]
    starts = words.starts[has_letter]
    ends = words.ends[has_letter]
    log_likelihoods = _compute_log_likelihoods(words, model)
    scores = _compute_word_scores(words, log_likelihoods, model).take(word_ids, axis=0)
    word_offsets = np.searchsorted(starts, words.text_offsets)
    labels = viterbi_decode(scores, np.diff(word_offsets), switch_penalty)

    span_starts, span_ends = arrays.nonzero_runs(labels + 1, word_offsets)
    text_ids = np.searchsorted(word_offsets, span_starts, "right") - 1
    span_labels = labels[span_starts]
    span_scores = np.add.reduceat(scores, span_starts)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True), dtype=float)
    confidence = odds[np.arange(len(span_starts)), span_labels] / odds.sum(axis=1)
    n_supported_letters = words.n_letters * model.writes.any(axis=1)[words.scripts]

    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(
        letter_counts,
        (text_ids, span_labels),
        np.add.reduceat(words.n_letters[word_ids], span_starts),
    )
    span_weights = confidence * np.add.reduceat(
        n_supported_letters[word_ids], span_starts
    )
    np.add.at(weighted_counts, (text_ids, span_labels), span_weights)
    if max_misfit is not None:
        weighted_counts[
            _compute_deviations(words, log_likelihoods, model) > max_misfit
        ] = 0
    primary_labels = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    label_names = pa.array([*model.languages, UNDETERMINED])
    spans = arrays.struct_array(
        start=starts[span_starts] - words.text_offsets[text_ids],
        end=ends[span_ends - 1] - words.text_offsets[text_ids],
        lang=label_names.take(span_labels),
    )
    return arrays.struct_array(
        lang=label_names.take(
            np.where(total_letters > 0, primary_labels, len(model.languages))
        ),
        score=(
            weighted_counts[np.arange(len(texts)), primary_labels]
            / np.maximum(total_letters, 1)
        ).round(6),
        spans=arrays.list_array(spans, text_ids, len(texts)),
    )
