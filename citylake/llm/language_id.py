"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed character n-grams; a linear
softmax over that mean gives the language. Both are trained by stochastic
gradient descent in numpy on a bounded sample. For scoring, embedding and
output layer are multiplied once into a table of one row per n-gram bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.llm.tables import sampled_per_class
from citylake.llm.text_arrays import TextBlock, blocks, utf8

BITS = 15
WIDTH = 16
GRAMS = (2, 3, 4)
SCALE = 1 << 24
UNKNOWN = "und"
#: ASCII letters in lower case, every other byte as it is.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # fixed-point logits of each bucket
    bias: np.ndarray
    sharpness: float
    min_score: float

    def probabilities(self, block: TextBlock) -> np.ndarray:
        index, bounds = _features(block)
        logits = np.zeros((len(block), len(self.languages)))
        for k in range(len(self.languages)):
            sums = np.concatenate(([0], np.cumsum(self.table[k][index])))
            logits[:, k] = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1) / SCALE
        logits = (logits + self.bias) * self.sharpness
        scaled = np.exp(logits - logits.max(axis=1, keepdims=True))
        return scaled / scaled.sum(axis=1, keepdims=True)


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 2-, 3- and 4-grams from every byte, document by document."""
    data = LOWER[block.bytes].astype(np.uint32)
    inside = np.zeros(len(data), bool)
    for s, e in zip(block.starts, block.ends):
        inside[s:e] = True
    at = np.flatnonzero(inside)
    gram = data[at]
    out = np.empty((len(at), len(GRAMS)), np.int64)
    for n in range(1, max(GRAMS)):
        gram = (gram << np.uint32(8)) | data[at + n]
        if n + 1 in GRAMS:
            out[:, GRAMS.index(n + 1)] = ((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    bounds = np.concatenate(([0], np.cumsum(block.ends - block.starts))) * len(GRAMS)
    return out.ravel(), bounds


def fit_language_model(texts: list[bytes | None], languages: list[str], epochs: int = 4, rate: float = 2.0, precision: float = 0.99) -> LanguageModel:
    """Train on four documents in five; the fifth sets the sharpness of the
    probabilities and the lowest score at which a prediction is accepted: the
    least that keeps ``precision`` among the accepted."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((1, 1 << BITS), np.int64), np.zeros(1), 1.0, 1.1)
    target = np.array([names.index(x) for x in languages])
    documents = []
    for _, _, block in blocks(texts):
        index, bounds = _features(block)
        for a, b in zip(bounds[:-1], bounds[1:]):
            bucket, count = np.unique(index[a:b], return_counts=True)
            documents.append((bucket, count / max(b - a, 1)))
    random = np.random.default_rng(5)
    embedding = random.normal(0, 0.1, (1 << BITS, WIDTH))
    output, bias = random.normal(0, 0.1, (WIDTH, len(names))), np.zeros(len(names))
    held = np.arange(len(documents)) % 5 == 4
    for epoch in range(epochs):
        for i in random.permutation(np.flatnonzero(~held)):
            bucket, share = documents[i]
            mean = share @ embedding[bucket]
            p = _softmax(mean @ output + bias)
            p[target[i]] -= 1
            step = rate / (1 + epoch)
            to_mean = output @ p
            output -= step * 0.1 * np.outer(mean, p)
            bias -= step * 0.01 * p
            embedding[bucket] -= step * share[:, None] * to_mean * 20
    table = embedding @ output
    checked = np.flatnonzero(held) if held.any() else np.arange(len(documents))
    logits = np.array([documents[i][1] @ table[documents[i][0]] + bias for i in checked])
    sharpness = min((2.0**k for k in range(-4, 7)), key=lambda s: _loss(logits * s, target[checked]))
    best = np.array([_softmax(x * sharpness).max() for x in logits])
    right = logits.argmax(axis=1) == target[checked]
    order = np.argsort(-best, kind="stable")
    good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.arange(1, len(order) + 1))
    min_score = float(best[order[good[-1]]]) if len(good) else 1.1
    return LanguageModel(names, np.rint(table.T * SCALE).astype(np.int64), bias, float(sharpness), min_score)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def _loss(logits: np.ndarray, target: np.ndarray) -> float:
    top = logits.max(axis=1, keepdims=True)
    norm = np.log(np.exp(logits - top).sum(axis=1)) + top[:, 0]
    return float((norm - logits[np.arange(len(target)), target]).mean())


def train_language_model(documents: DataFrame, may_learn: Column, per_language: int = 400, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on about ``per_language`` documents of each language (the bound of
    the sample) among those where ``may_learn`` holds and the language is known."""
    rows = documents.where(may_learn)
    chosen = sampled_per_class(rows, key, lang, per_language)
    texts = rows.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    found = texts.join(F.broadcast(chosen), "key").collect()
    found.sort(key=lambda r: (r["key"], bytes(r["text"] or b"")))
    return fit_language_model([bytes(r["text"] or b"") for r in found], [r["label"] for r in found])


def _has_letter(text: bytes | None) -> bool:
    return bool(text) and any(map(str.isalpha, text.decode("utf-8", "replace")))


def identify_language(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``lang_pred`` (the likeliest learned language),
    ``score`` (its probability) and ``accepted`` (whether the score reaches the
    calibrated minimum).

    A null text, or one without any letter, is ``und`` with score 0 and not
    accepted. Copies get equal results. Other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            texts = utf8(batch.column(1))
            for lo, hi, block in blocks(texts):
                p = model.probabilities(block)
                best = p.argmax(axis=1)
                score = p.max(axis=1)
                lettered = np.fromiter(map(_has_letter, texts[lo:hi]), bool, hi - lo)
                best[~lettered], score[~lettered] = len(model.languages), 0.0
                yield pa.record_batch(
                    [batch.column(0).slice(lo, hi - lo), pa.array(names[best], pa.string()), pa.array(score), pa.array(lettered & (score >= model.min_score))],
                    names=[key, "lang_pred", "score", "accepted"],
                )

    rows = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double, accepted boolean")
