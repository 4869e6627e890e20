"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords, classified by a linear
softmax layer. Embeddings and weights are trained with stochastic gradient descent in numpy
on a bounded sample. Since subwords never seen in training have zero embeddings, a text in
an unknown language stays near the centre and gets a low probability; a threshold set on
held-back rows decides which predictions to reject.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.sources.tables import read_table

UNDETERMINED = "und"
# Characters that may be letters; digits such as ½ are told apart by ``str.isalpha``.
LETTER = re.compile(r"[^\W\d_]")
SPACE = 32
# Bytes of lower-case letters and of characters outside ASCII stay, all others part words.
KEPT_BYTES = np.array([b if b >= 128 or chr(b).islower() else SPACE for b in range(256)], np.uint8)
BUCKET_BITS = 17
SUBWORD_BYTES = (3, 4)
# Characters hashed at once, which bounds the memory a very long text takes.
BLOCK = 1 << 20


@dataclass
class LanguageModel:
    """``scores`` holds each bucket's embedding times the layer's weights, one column a language."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_probability: float = 0.0

    def probabilities(self, buckets: Iterator[np.ndarray]) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for block in buckets:
            total += np.ones(len(block), np.float32) @ self.scores.take(block, axis=0)
            n += len(block)
        return softmax(self.sharpness * (total / max(n, 1) + self.bias))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all runs of 3 and 4 bytes of the lower-cased words, in blocks.

    Digits and punctuation are left out; a space stands at both ends of each word.
    """
    data = KEPT_BYTES[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    space = data == SPACE
    data = data[np.append(True, ~(space[1:] & space[:-1]))]
    longest = max(SUBWORD_BYTES)
    for at in range(0, len(data), BLOCK):
        part = data[at:at + BLOCK + longest - 1].astype(np.uint32)
        for n in SUBWORD_BYTES:
            size = min(BLOCK, len(part) - n + 1)
            if size > 0:
                h = np.full(size, n, np.uint32)
                for k in range(n):
                    h = (h ^ part[k:k + size]) * np.uint32(16777619)
                yield (h ^ (h >> np.uint32(15))) & np.uint32((1 << BUCKET_BITS) - 1)


def has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in LETTER.finditer(text or ""))


def _train(rows: list[tuple[int, np.ndarray, np.ndarray]], n_languages: int, dim: int, epochs: int,
           rate: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """SGD over ``(language, buckets, share of each)`` rows; embeddings, weights and biases."""
    rng = np.random.default_rng(0)
    emb = np.zeros((1 << BUCKET_BITS, dim), np.float32)
    weights, bias = rng.normal(0, 1, (dim, n_languages)), np.zeros(n_languages)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(rows)):
            language, buckets, share = rows[i]
            mean = share @ emb[buckets]
            error = softmax(mean @ weights + bias)
            error[language] -= 1
            # Divided by the squared shares, a step moves the average itself by its gradient.
            emb[buckets] -= np.outer(share / (share @ share), step * (weights @ error)).astype(np.float32)
            weights -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
    return emb, weights, bias


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                         rows_per_language: int = 500, max_languages: int = 200, dim: int = 16, epochs: int = 5,
                         rate: float = 0.3, rejected_share: float = 0.001) -> LanguageModel:
    """Train on about ``rows_per_language`` rows of each of the most frequent languages.

    The rows are those with the smallest hashes of ``key``. Rows without language or
    letters are left out; with no rows left every text is undetermined. A fifth of the
    sample sets the sharpness of the probabilities and the threshold, under which far less
    than ``rejected_share`` of the rightly classified rows fall.
    """
    labelled = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                                                          F.xxhash64(F.col(key).cast("string"), F.lit("sample")).alias("h"))
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    languages = sorted(r["lang"] for r in counts)
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros(1))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, rows_per_language / r["count"]))])
    chosen = labelled.where((F.col("h") / F.lit(2.0**64) + 0.5) < share[F.col("lang")])

    def featurize(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for language, content, h in zip(frame["lang"], frame["text"], frame["h"]):
                if has_letter(content):
                    counted = np.zeros(1 << BUCKET_BITS, np.int64)
                    for block in subword_buckets(content):
                        counted += np.bincount(block, minlength=len(counted))
                    found = np.flatnonzero(counted)
                    out.append((language, h, found.astype("<i4").tobytes(), counted[found].astype("<i4").tobytes()))
            yield pd.DataFrame(out, columns=["lang", "h", "buckets", "counts"])

    sample = chosen.mapInPandas(featurize, "lang string, h long, buckets binary, counts binary").collect()
    rows = []
    for r in sorted(sample, key=lambda r: (r["h"], r["lang"])):
        n = np.frombuffer(r["counts"], "<i4")
        rows.append((languages.index(r["lang"]), np.frombuffer(r["buckets"], "<i4"), (n / n.sum()).astype(np.float32)))
    held, fitted = rows[::5], [r for i, r in enumerate(rows) if i % 5]
    emb, weights, bias = _train(fitted or held, len(languages), dim, epochs, rate)
    model = LanguageModel(languages, (emb @ weights).astype(np.float32), bias)
    if held:
        logits = np.array([share @ model.scores[buckets] for _, buckets, share in held]) + bias
        truth = np.array([language for language, _, _ in held])

        def loss(sharpness: float) -> float:
            return -np.mean([np.log(softmax(sharpness * x)[y] + 1e-9) for x, y in zip(logits, truth)])

        model.sharpness = float(min((0.25, 0.5, 0.75, 1, 1.5, 2, 3, 4, 6, 8), key=loss))
        best = np.array([softmax(model.sharpness * x).max() for x in logits])[logits.argmax(axis=1) == truth]
        if len(best):
            # No less than what a text of unseen subwords gets, and a quarter of the way from there.
            unseen = softmax(model.sharpness * bias).max()
            model.least_probability = float(unseen + 0.25 * max(0.0, np.quantile(best, rejected_share) - unseen))
    return model


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred``, ``score`` (its probability) and ``accepted`` for a text column.

    A null text or one without letters is ``und`` with score 0 and never accepted.
    """
    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for content in texts:
            if has_letter(content):
                p = model.probabilities(subword_buckets(content))
                best = int(p.argmax())
                out.append((model.languages[best], float(p[best]), bool(p[best] >= model.least_probability)))
            else:
                out.append((UNDETERMINED, 0.0, False))
        return pd.DataFrame(out, columns=["lang_pred", "score", "accepted"])

    return predict(text)


def learning_rows(docs: DataFrame) -> DataFrame:
    """The documents that may be learned from: three of four by a checksum of the id."""
    return docs.where(~_held_out())


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with a quarter held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(learning_rows(docs))
    return docs.select("doc_id", _held_out().alias("held_out"), predicted_language(model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score", "p.accepted")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (all columns) whose language is predicted with enough confidence."""
    model = train_language_model(learning_rows(docs))
    return docs.where(predicted_language(model, F.col("text"))["accepted"])
