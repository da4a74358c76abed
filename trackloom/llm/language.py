"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. Each bit splits the languages into two classes and is predicted
by a binary classifier over hashed character n-grams. The predicted language is the one whose codeword
minimizes the loss, with each bit weighted by how reliably it is predicted for that language
(Dietterich and Bakiri 1995; Escalera, Pujol and Radeva 2010).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.llm.batches import map_texts
from trackloom.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 200

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 18
_UNSEEN_NGRAM_PROB = 1e-6
# A text with this many n-grams gets half the confidence weight of a long text.
_HALF_EVIDENCE = 10
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


class LanguageModel(NamedTuple):
    languages: list[str]
    code: np.ndarray  # languages x bits, each -1 or 1
    weights: np.ndarray  # n-gram buckets x bits
    calibration: np.ndarray  # bits x (slope, intercept)
    reliability: np.ndarray  # languages x bits, each row sums to 1
    usual_lead: float  # median loss margin between the top two codewords


@scratch_scope()
def fit_language_model(
    labelled: DataFrame, texts_per_language: int = 2_000
) -> LanguageModel | None:
    """Fit a model on the `text` and `lang` columns, or return None if there are no valid rows.

    Rows with a null language or no letters are ignored, and duplicate rows count once.

    Args:
        texts_per_language: Target training sample size per language. Distinct texts are sampled
            by hash, at the rate expected to yield this many.
    """
    valid_df = labelled.select("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    text_counts = dict(
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart.")
    if not text_counts:
        return None
    languages = sorted(text_counts)
    sample_rates = F.lit(
        [texts_per_language / max(text_counts[lang], 1) for lang in languages]
    )
    indexed = valid_df.select(
        (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("label"), "text"
    )
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    sample = materialize(
        indexed.filter(hash_fraction < sample_rates[F.col("label")]).distinct()
    )

    codewords = build_codewords(len(languages))
    weights = _train_bit_classifiers(sample, codewords)
    labels, evidence, confidence = _compute_sample_evidence(sample, weights)
    targets = codewords[labels]
    calibration = np.array(
        [_fit_logistic(x, y > 0) for x, y in zip(evidence.T, targets.T)]
    )
    logits = _compute_logits(evidence, confidence, calibration)
    n_correct = np.array(
        [1 + (logits * targets > 0)[labels == i].sum(0) for i in range(len(languages))]
    )
    reliability = n_correct / n_correct.sum(1, keepdims=True)
    margin = decode(logits, codewords, reliability)[2]
    return LanguageModel(
        languages,
        codewords,
        weights,
        calibration,
        reliability,
        float(np.median(margin)),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, min_margin: float = 0.05
) -> DataFrame:
    """Add or replace `lang_pred`, `score` (0 to 1) and `ambiguous`, based on each row's full `text`.

    A text is ambiguous if the loss margin between the top two codewords is below `min_margin` times
    the median training margin, e.g. for evenly mixed languages or an unknown script. Ties go to the
    language that sorts first. If the text is null or has no letters, or `model` is None, the result
    is `und`, with score 0 and not ambiguous. Rows are scored independently, with no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model and tuple(model))

    def make_predictor():
        local_model = broadcast_model.value and LanguageModel(*broadcast_model.value)
        return lambda texts: _predict_languages(texts, local_model, min_margin)

    prediction = map_texts("text", make_predictor, _PREDICTION_SCHEMA)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages, or the best separated of 100 random balanced codes."""
    if n_languages <= 6:
        splits = np.arange(1, max(2, 2 ** (n_languages - 1)))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    balanced = np.resize([1, -1], n_languages)[:, None].repeat(
        math.ceil(10 * math.log2(n_languages)), 1
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def decode(
    logits: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the nearest codeword's index, probability and loss margin for each row of logits."""
    loss = np.column_stack(
        [
            (np.logaddexp(0, -logits * bits) * weight).sum(1)
            for bits, weight in zip(codewords, reliability)
        ]
    )
    excess_loss = np.sort(loss - loss.min(1, keepdims=True))
    return loss.argmin(1), 1 / np.exp(-excess_loss).sum(1), excess_loss[:, :2].max(1)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return n-gram counts in CSR form (offsets, buckets, counts). Non-letter runs collapse to one space."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_map = np.bincount(codepoints).astype(np.uint32)
    present = np.flatnonzero(char_map)
    char_map[present] = [
        ord(char.lower()[0] if char.isalpha() else " ") for char in map(chr, present)
    ]
    codepoints = char_map[codepoints]
    row_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << _BUCKET_BITS
    rows = np.repeat(row_prefixes[:-1], list(map(len, padded)))
    is_letter = codepoints != ord(" ")
    keep_mask = np.append(
        True, is_letter[1:] | is_letter[:-1] | (rows[1:] != rows[:-1])
    )
    codepoints = codepoints[keep_mask]
    rows = rows[keep_mask]

    keys = []
    hashes = np.zeros(len(codepoints) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ codepoints[offset:]) * np.uint32(
            0x9E3779B1
        )
        keys.append(
            (rows[offset:] | hashes >> 32 - _BUCKET_BITS)[
                rows[offset:] == rows[: len(hashes)]
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        np.searchsorted(keys, row_prefixes),
        (keys & (1 << _BUCKET_BITS) - 1).astype(np.int32),
        counts,
    )


def _train_bit_classifiers(sample: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Train one naive Bayes classifier per bit and return each n-gram's log-likelihood ratios."""

    def count_batch(texts):
        return pa.MapArray.from_arrays(*_count_ngrams(texts))

    ngrams = sample.select(
        "label", F.explode(map_texts("text", lambda: count_batch, "map<int, bigint>"))
    )
    totals = ngrams.groupBy("label", "key").sum("value").toArrow()
    labels, buckets, counts = (column.to_numpy() for column in totals.columns)
    ngram_probs = np.zeros((1 << _BUCKET_BITS, len(codewords)), np.float32)
    ngram_probs[buckets, labels] = counts / np.bincount(labels, counts)[labels]

    def log_likelihood(mask: np.ndarray) -> np.ndarray:
        return np.log(
            ngram_probs @ (mask / mask.sum(0).clip(1)).astype(np.float32)
            + _UNSEEN_NGRAM_PROB
        )

    return log_likelihood(codewords > 0) - log_likelihood(codewords < 0)


def _compute_evidence(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each text's mean n-gram weight per classifier, its confidence, and whether it has a letter."""
    offsets, buckets, counts = _count_ngrams(texts)
    ngram_weights = weights[buckets]
    n_total = np.add.reduceat(counts, offsets[:-1])
    n_known = np.add.reduceat(counts * ngram_weights.any(1), offsets[:-1])
    weighted_sums = np.add.reduceat(ngram_weights * counts[:, None], offsets[:-1])
    return (
        weighted_sums / n_total[:, None],
        n_known / (n_total + _HALF_EVIDENCE),
        n_total > 1,
    )


def _compute_sample_evidence(
    sample: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)

    def score_batch(texts):
        return pa.array(
            list(np.column_stack(_compute_evidence(texts, broadcast_weights.value)[:2]))
        )

    scored_rows = sample.select(
        "label", map_texts("text", lambda: score_batch, "array<double>")
    ).collect()
    table = np.array(sorted([label, *values] for label, values in scored_rows))
    return table[:, 0].astype(int), table[:, 1:-1], table[:, -1]


def _fit_logistic(x: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit slope and intercept with Newton's method. Label smoothing keeps them finite on separable data."""
    design = np.column_stack([x, np.ones_like(x)])
    targets = np.where(is_positive, 0.999, 0.001)
    coefficients = np.zeros(2)
    for _ in range(25):
        p = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = design.T * (p * (1 - p)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - p))
    return coefficients


def _compute_logits(
    evidence: np.ndarray, confidence: np.ndarray, calibration: np.ndarray
) -> np.ndarray:
    return (evidence * calibration[:, 0] + calibration[:, 1]) * confidence[:, None]


def _predict_languages(
    texts: pa.Array, model: LanguageModel | None, min_margin: float
) -> pa.Array:
    if model is None:
        return pa.array(
            [{"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": False}] * len(texts)
        )
    evidence, confidence, has_letter = _compute_evidence(texts, model.weights)
    labels, score, margin = decode(
        _compute_logits(evidence, confidence, model.calibration),
        model.code,
        model.reliability,
    )
    columns = {
        "lang_pred": np.where(
            has_letter, np.array(model.languages, object)[labels], UNDETERMINED
        ),
        "score": score * has_letter,
        "ambiguous": has_letter & (margin < min_margin * model.usual_lead),
    }
    return pa.record_batch(columns).to_struct_array()
