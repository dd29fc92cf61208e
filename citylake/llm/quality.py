"""Quality rules: plain text statistics and a learned verdict.

The verdict is a logistic regression over hashed character 3- and 5-grams,
words and word pairs. It is trained in numpy on a bounded sample of labelled
documents, calibrated on rows it has not seen, and scored in Arrow batches
against a fixed probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.tables import sampled_per_class
from citylake.llm.text_arrays import SPACE, TextBlock, blocks, group_sums, mix, utf8

BITS = 16
FAMILIES = 4
SCALE = 1 << 24
WINDOW = 5
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityModel:
    """Fixed-point feature weights, so that a score never depends on the order
    of additions; ``slope`` and ``shift`` calibrate it to a probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, block: TextBlock) -> np.ndarray:
        score = np.zeros(len(block))
        for family, (index, bounds) in enumerate(_features(block)):
            total = group_sums(self.weights[family][index], bounds)
            score += total / np.maximum(np.diff(bounds), 1) / SCALE
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -30, 30)))


def _features(block: TextBlock) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each family: feature of every gram, and the documents' bounds."""
    shift = np.uint64(64 - BITS)
    inside = np.zeros(len(block.bytes), bool)
    for s, e in zip(block.starts, block.ends):
        inside[s:e] = True
    at = np.flatnonzero(inside)
    bounds = np.concatenate(([0], np.cumsum(block.ends - block.starts)))
    start, end, first = block.words()
    word = block.text_hash(start, end)
    following = np.append(word[1:], np.zeros(min(len(word), 1), np.uint64))
    following[first[1:][np.diff(first) > 0] - 1] = 0  # a document's last word is followed by none
    pair = mix(word * np.uint64(3) + following)
    families = [(block.span_hash(at, at + n), bounds) for n in (3, 5)] + [(word, first), (pair, first)]
    return [((h >> shift).astype(np.int64), b) for h, b in families]


def statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """The plain statistics of each text, exact up to 64-bit hash equality."""
    data = block.bytes
    start, end, first = block.words()
    n_words = np.diff(first)
    doc = np.repeat(np.arange(len(block)), n_words)
    return {
        "n_words": n_words,
        "word_chars": block.totals(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": block.totals(SYMBOLS[data]),
        "n_dup_lines": _repeated_lines(block, start),
        "n_repeat_words": _repeated_words(block.text_hash(start, end), doc, first),
    }


def _repeated_lines(block: TextBlock, word_start: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    feeds = np.flatnonzero(block.bytes == 10)
    start, end = feeds[:-1] + 1, feeds[1:]
    full = np.searchsorted(word_start, end) > np.searchsorted(word_start, start)
    start, end = start[full], end[full]
    doc = np.searchsorted(block.starts, start, side="right") - 1
    keys = np.stack((doc.astype(np.uint64), block.text_hash(start, end)))
    distinct = np.unique(keys, axis=1)[0].astype(np.int64)
    return np.bincount(doc, minlength=len(block)) - np.bincount(distinct, minlength=len(block))


def _repeated_words(word: np.ndarray, doc: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words covered by a window of five words that the text holds twice."""
    n = len(word) - WINDOW + 1
    if n <= 0:
        return np.zeros(len(first) - 1, np.int64)
    window = doc[:n].astype(np.uint64) + np.uint64(1)
    for k in range(WINDOW):
        window = mix(window * np.uint64(0x2545F4914F6CDD1D) + word[k : k + n])
    whole = np.flatnonzero(doc[:n] == doc[WINDOW - 1 :])
    window = window[whole]
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    twice = np.zeros(len(window), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(word) + 1, np.int64)
    np.add.at(change, whole[twice], 1)
    np.add.at(change, whole[twice] + WINDOW, -1)
    return group_sums(np.cumsum(change[:-1]) > 0, first)


def fit_quality_model(texts: list[bytes | None], labels: np.ndarray, epochs: int = 60) -> QualityModel:
    """Logistic regression by gradient steps scaled per weight; three documents
    in four fit the weights, the fourth fits the calibration. With fewer than
    two classes the model keeps everything."""
    labels = np.asarray(labels, float)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros((FAMILIES, 1 << BITS), np.int64), 1.0, 30.0)
    rows, columns, values = [], [], []
    for lo, _, block in blocks(texts):
        for family, (index, bounds) in enumerate(_features(block)):
            n = np.diff(bounds)
            doc = np.repeat(np.arange(len(block)), n)
            key, count = np.unique((doc << BITS) | index, return_counts=True)
            rows.append((key >> BITS) + lo)
            columns.append((key & ((1 << BITS) - 1)) + (family << BITS))
            values.append(count / n[key >> BITS])
    row, column, value = np.concatenate(rows), np.concatenate(columns), np.concatenate(values)
    held = np.arange(len(labels)) % 4 == 3
    share = labels[~held].mean()
    importance = np.where(labels > 0, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) * ~held
    weights, squares = np.zeros(FAMILIES << BITS), np.full(FAMILIES << BITS, 1e-12)
    for _ in range(epochs):
        score = np.bincount(row, value * weights[column], len(labels))
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) * importance / len(labels)
        gradient = np.bincount(column, value * error[row], FAMILIES << BITS)
        squares += gradient**2
        weights -= 1.0 * gradient / np.sqrt(squares)
    score = np.bincount(row, value * weights[column], len(labels))
    slope, shift = _calibrate(score[held], labels[held])
    fixed = np.rint(weights * SCALE).astype(np.int64).reshape(FAMILIES, -1)
    return QualityModel(fixed, slope, shift)


def _calibrate(score: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities (Platt scaling with
    smoothed targets), by Newton steps."""
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    spread = score.std() or 1.0
    x = np.stack((score / spread, np.ones_like(score)))
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -30, 30)))
        hessian = (x * (p * (1 - p))) @ x.T + np.eye(2) * 1e-3
        theta = theta - np.linalg.solve(hessian, x @ (p - target) + 1e-3 * theta)
    return float(theta[0] / spread), float(theta[1])


def train_quality_model(documents: DataFrame, labels: DataFrame, per_class: int = 800, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on about ``per_class`` labelled documents of each class (the bound of
    the sample); their whole texts are read."""
    chosen = sampled_per_class(labels, key, label, per_class)
    texts = documents.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(chosen), "key").collect()
    rows.sort(key=lambda r: (r["key"], bytes(r["text"] or b"")))
    return fit_quality_model([bytes(r["text"] or b"") for r in rows], np.array([int(r["label"]) for r in rows]))


def keep_good(documents: DataFrame, model: QualityModel, min_quality: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``documents`` that ``score_quality`` keeps, with all their
    columns, in one pass without a join."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, block in blocks(utf8(batch.column(text))):
                _, _, _, kept = _judge(block, shared.value, min_quality)
                yield batch.slice(lo, hi - lo).filter(pa.array(kept))

    return documents.mapInArrow(run, documents.schema)


def _judge(block: TextBlock, model: QualityModel, min_quality: float) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """Statistics, base failures, probabilities and verdicts."""
    found = statistics(block)
    failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
    good = model.probability(block)
    return found, failed, good, ~failed & (good >= min_quality)


def score_quality(documents: DataFrame, model: QualityModel, min_quality: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the statistics, ``base_failed`` (under 10 words, or
    over a fifth of the words in repeated windows), the probability of good
    quality, and ``kept``.

    A null text counts as empty; empty and very short texts fail the base rule.
    Copies get equal verdicts. Other columns are neither read nor returned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(1))
            for lo, hi, block in blocks(texts):
                found, failed, good, kept = _judge(block, shared.value, min_quality)
                yield pa.record_batch(
                    [batch.column(0).slice(lo, hi - lo), *(pa.array(found[k], pa.int64()) for k in STATISTICS), pa.array(failed), pa.array(good), pa.array(kept)],
                    names=[key, *STATISTICS, "base_failed", "quality", "kept"],
                )

    rows = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    columns = ", ".join(f"{k} bigint" for k in STATISTICS)
    return rows.mapInArrow(run, f"`{key}` {kind}, {columns}, base_failed boolean, quality double, kept boolean")
