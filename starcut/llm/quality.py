"""Quality rules for documents: fixed base rules and a trained text classifier.

The classifier is a logistic regression on hashed word and character n-grams.
It is trained on labelled rows, its scores are turned into probabilities on
rows held out from training, and documents below a fixed probability are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcut.llm.arrow_text import (byte_trigrams, find_words, hash_ranges, hash_windows, map_texts, sums_by_text,
                                    text_blocks, text_bytes)
from starcut.llm.sampling import bounded_sample

#: Labelled rows that the classifier is fitted on, at most (about).
SAMPLE_ROWS = 2000
#: Buckets of hashed n-grams (a power of two).
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
#: Documents with a lower probability of good quality are rejected.
LEAST_PROBABILITY = 0.5

#: Base rules: fewest words, and the highest percentage of words in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (scores + self.bias) + self.offset, -30, 30)))


class TextBlock:
    """Words and n-grams of a block of texts, found in its bytes."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        self.first, self.end = find_words(self.data)
        self.words = hash_ranges(self.data, self.first, self.end)
        self.bounds = np.searchsorted(self.first, self.offsets)

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets of all n-grams: of words and word pairs, of three characters;
        and the number of n-grams before each text for each of these."""
        words = np.repeat(self.words, 2)
        words[1:-1:2] = hash_windows(self.words, 2)
        last = self.bounds[1:][np.diff(self.bounds) > 0] - 1
        words[2 * last + 1] = self.words[last]
        grams = byte_trigrams(self.data, self.offsets, BUCKET_BITS)
        return (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), grams, 2 * self.bounds

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The mean weight of each text's word n-grams plus that of its character n-grams."""
        words, grams, bounds = self.features()
        return _means(weights[:BUCKETS][words], bounds) + _means(weights[BUCKETS:][grams], self.offsets)

    def measures(self) -> dict[str, np.ndarray]:
        """The counts that the base rules use, by text."""
        n_words = np.diff(self.bounds)
        letters = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=letters[1:])
        symbols = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(SYMBOLS[self.data], out=symbols[1:])
        chars = np.zeros(len(self.words) + 1, np.int64)
        np.cumsum(letters[self.end] - letters[self.first], out=chars[1:])
        return {"n_words": n_words, "word_chars": np.diff(chars[self.bounds]), "n_symbols": np.diff(symbols[self.offsets]),
                "n_dup_lines": self._repeated_lines(), "n_repeat_words": self._repeated_words()}

    def _repeated_lines(self) -> np.ndarray:
        ends = np.flatnonzero(self.data == 10)
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        filled = np.searchsorted(self.first, starts) < np.searchsorted(self.first, ends)
        starts, ends = starts[filled], ends[filled]
        text = np.searchsorted(self.offsets, starts, "right") - 1
        lines = hash_ranges(self.data, starts, ends)
        order = np.lexsort((lines, text))
        again = (np.diff(lines[order]) == 0) & (np.diff(text[order]) == 0)
        return np.bincount(text[order][1:][again], minlength=len(self.offsets) - 1)

    def _repeated_words(self) -> np.ndarray:
        windows, counts = hash_windows(self.words, 3), np.zeros(len(self.bounds) - 1, np.int64)
        for k, (a, b) in enumerate(zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True)):
            if b - a > 3:
                own = windows[a:b - 2]
                order = np.argsort(own)
                same = own[order][1:] == own[order][:-1]
                if same.any():
                    covered = np.zeros(b - a + 1, np.int64)
                    hit = np.zeros(len(own), bool)
                    hit[order[1:][same]] = hit[order[:-1][same]] = True
                    covered[:len(own)] += hit
                    covered[3:] -= hit
                    counts[k] = np.count_nonzero(np.cumsum(covered)[:-1])
        return counts


def _means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return sums_by_text(values, bounds) / np.maximum(1, np.diff(bounds))


def fit_quality_model(texts: list[str], good: list[bool], seed: int = 7) -> QualityModel:
    """Train the classifier: every fifth row is held out to calibrate it.

    With labels of one kind only, every document gets that kind's probability.
    """
    label = np.asarray(good, float)
    prior = (label.sum() + 1) / (len(label) + 2)
    model = QualityModel(np.zeros(2 * BUCKETS, np.float32), 0.0, 0.0, float(np.log(prior / (1 - prior))))
    held = np.arange(len(label)) % 5 == 4
    if any(len(set(label[part])) < 2 for part in (held, ~held)):
        return model
    rows = [_frequencies(text) for text in texts]
    weights, bias, rng = np.zeros(2 * BUCKETS), 0.0, np.random.default_rng(seed)
    squares, train = np.full(2 * BUCKETS, 1e-8), np.flatnonzero(~held)
    balance = {k: len(train) / (2 * np.count_nonzero(label[train] == k)) for k in (0, 1)}
    for _ in range(6):
        for i in rng.permutation(train):
            at, value = rows[i]
            error = (1 / (1 + np.exp(-np.clip(weights[at] @ value + bias, -30, 30))) - label[i]) * balance[int(label[i])]
            slope = error * value
            squares[at] += slope * slope
            weights[at] -= 0.5 * slope / np.sqrt(squares[at])
            bias -= 0.05 * error
    scores = np.array([weights[at] @ value + bias for at, value in (rows[i] for i in np.flatnonzero(held))])
    model.weights, model.bias = weights.astype(np.float32), bias
    model.slope, model.offset = _calibrate(scores, label[held])
    return model


def _frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams and the part of all n-grams that each makes up."""
    words, grams, _ = TextBlock(pa.array([text], pa.large_string())).features()
    counts = np.concatenate([np.bincount(words, minlength=BUCKETS) / max(1, len(words)),
                             np.bincount(grams, minlength=BUCKETS) / max(1, len(grams))])
    at = np.flatnonzero(counts).astype(np.int32)
    return at, counts[at].astype(np.float32)


def _calibrate(scores: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make held-out scores probabilities (Newton steps on
    smoothed labels)."""
    ones = label.sum()
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (len(label) - ones + 2))
    x, beta = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * beta)
        beta += np.clip(step, -5, 5)
    return float(max(beta[0], 0.0)), float(beta[1])


def train_quality_model(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the classifier on a sample of about ``rows`` labelled documents; rows
    without a label or a text are left out."""
    sample = bounded_sample(labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality"), "doc_id", rows)
    rated = (documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
             .select("doc_id", "text", "quality").collect())
    rated.sort(key=lambda r: (r.doc_id, r.quality, r.text))
    return fit_quality_model([r.text for r in rated], [r.quality > 0 for r in rated])


def rate_documents(documents: DataFrame, model: QualityModel, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    Returns one row per row of ``documents``: ``doc_id``, the measures, whether a base
    rule failed, the probability of good quality and ``kept``.  Null texts count
    as empty; these and all other texts under 50 words fail the base rules.  Repeated
    rows are rated alike, further columns are ignored.
    """
    def run(batches):
        for rows, texts in text_blocks(batches):
            found, failed, chance = _rated(texts, model)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(found[m].astype(np.int64)) for m in MEASURES), pa.array(failed),
                 pa.array(chance.astype(np.float64)), pa.array(~failed & (chance >= least_probability))],
                names=["doc_id", *MEASURES, "base_failed", "probability", "kept"])

    schema = "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES) + ", base_failed boolean, probability double, kept boolean"
    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), run, schema)


def _rated(texts: pa.Array, model: QualityModel) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Measures, whether a base rule failed, and the probability of good quality."""
    block = TextBlock(texts)
    found = block.measures()
    failed = (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED * found["n_words"])
    return found, failed, model.probability(block.scores(model.weights))


def keep_good_documents(documents: DataFrame, model: QualityModel, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """The rows that :func:`rate_documents` would keep, with all their columns."""
    def run(batches):
        for rows, texts in text_blocks(batches):
            _, failed, chance = _rated(texts, model)
            yield rows.filter(pa.array(~failed & (chance >= least_probability)))

    return map_texts(documents, run, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document, by a classifier trained on the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return rate_documents(documents, train_quality_model(documents, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the base rules and the classifier."""
    return keep_good_documents(docs, train_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))
