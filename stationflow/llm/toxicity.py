"""Toxic spans and scores of whole texts, with a linear-chain conditional random field.

Only documents are labelled, so labels for words are derived first: a word of a toxic
document counts as toxic if it, or one of its beginnings, is many times more frequent in
toxic documents than in others. The field learns from these to tag words in context. The
marginals of the forward-backward algorithm give the toxic spans, and their sum and share in
a text, through a logistic function fitted on held-back documents, its score.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.sources.tables import read_table

PREFIXES = (4, 5, 6, 7)
FEATURE_BITS = 18
CHAIN = 64  # words of a row; texts of a batch are cut into rows to be tagged side by side
BLOCK_WORDS = 1 << 19  # words tagged at once, which bounds memory
MAX_WORDS = 1_000_000  # words remembered at once
TOXIC_FROM = 0.7


@dataclass
class ToxicityModel:
    """Feature weights, bias, the 2x2 scores of following tags, and the weights of the document score."""

    weights: np.ndarray
    bias: float
    follows: np.ndarray
    document: np.ndarray


def words_of(text: str | None) -> list[str]:
    return (text or "").replace("\n", " ").split(" ")


def features_of(word: str) -> list[int]:
    """Buckets of the lower-cased word without marks at its ends and of its beginnings.

    The last bucket stands for features that a short word lacks and has no weight.
    """
    word = word.lower()
    while word and not word[0].isalnum():
        word = word[1:]
    while word and not word[-1].isalnum():
        word = word[:-1]
    names = [f"={word}" if word else "", *(word[:n] if len(word) >= n else "" for n in PREFIXES)]
    return [zlib.crc32(n.encode()) % ((1 << FEATURE_BITS) - 1) if n else (1 << FEATURE_BITS) - 1 for n in names]


class WordNumbers(dict):
    """Numbers words as they come; ``new`` holds the features of those not yet seen to."""

    def __init__(self):
        super().__init__()
        self.new: list[list[int]] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(features_of(word))
        return number


def marginals(emission: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag for each word of each chain, and the expected tag pairs.

    ``emission`` (chains x words) is the score of the toxic tag against the other. The
    forward and backward messages are kept as the ratio of the two tags, in logarithms.
    """
    (a, b), (c, d) = follows  # from plain or toxic, to plain or toxic
    n = emission.shape[1]
    forward, backward = np.empty_like(emission), np.zeros_like(emission)
    forward[:, 0] = emission[:, 0]
    for t in range(1, n):
        x = forward[:, t - 1]
        forward[:, t] = emission[:, t] + np.logaddexp(b, d + x) - np.logaddexp(a, c + x)
    for t in range(n - 2, -1, -1):
        y = emission[:, t + 1] + backward[:, t + 1]
        backward[:, t] = np.logaddexp(c, d + y) - np.logaddexp(a, b + y)
    p = 1 / (1 + np.exp(-(forward + backward)))
    x, y = forward[:, :-1], (emission + backward)[:, 1:]
    pairs = np.stack([np.full_like(x, a), b + y, c + x, d + x + y])
    pairs = np.exp(pairs - pairs.max(axis=0))
    return p, (pairs / pairs.sum(axis=0)).sum(axis=(1, 2)).reshape(2, 2)


def in_chains(values: np.ndarray, fill: float) -> np.ndarray:
    """One row of ``CHAIN`` values after another, the last filled up."""
    return np.append(values, np.full(-len(values) % CHAIN, fill, values.dtype)).reshape(-1, CHAIN)


def text_marginals(emission: np.ndarray, lengths: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Probability of the toxic tag for each word of texts of these ``lengths`` that stand one after another.

    Every text is one chain, however long, so no text has a say in another's tags. Messages are
    kept as the odds of the two tags. A word turns the odds ``x`` into ``(p x + q) / (u x + v)``,
    and so does a run of words: texts are cut into rows, all rows are summed up side by side,
    the odds at their ends follow row by row, and those within are then found side by side again.
    """
    (a, b), (c, d) = np.exp(follows)
    lengths = np.asarray(lengths, np.int64)
    n_rows = -(-lengths // CHAIN)
    first = np.cumsum(n_rows) - n_rows
    places = np.arange(len(emission)) + np.repeat(first * CHAIN - (np.cumsum(lengths) - lengths), lengths)
    odds, there = np.ones(n_rows.sum() * CHAIN), np.zeros(n_rows.sum() * CHAIN, bool)
    odds[places], there[places] = np.exp(emission), True
    odds, there = odds.reshape(-1, CHAIN), there.reshape(-1, CHAIN)
    opening = np.zeros(len(odds), bool)
    opening[first[n_rows > 0]] = True

    def ahead(t: int) -> tuple:
        """What word ``t`` of each row makes of the odds before it; a text's first word starts anew."""
        e = odds[:, t]
        return (d * e, b * e, c, a) if t else (np.where(opening, 0, d * e), np.where(opening, e, b * e), np.where(opening, 0, c), np.where(opening, 1, a))

    def back(t: int) -> tuple:
        """What word ``t`` tells the one before it; places behind a text's end tell nothing."""
        e, real = odds[:, t], there[:, t]
        return np.where(real, d * e, 1), np.where(real, c, 0), np.where(real, b * e, 0), np.where(real, a, 1)

    def summed(step, order) -> np.ndarray:
        p, q, u, v = np.ones(len(odds)), np.zeros(len(odds)), np.zeros(len(odds)), np.ones(len(odds))
        for t in order:
            sp, sq, su, sv = step(t)
            p, q, u, v = sp * p + sq * u, sp * q + sq * v, su * p + sv * u, su * q + sv * v
            most = np.maximum(np.maximum(p, q), np.maximum(u, v))
            p, q, u, v = p / most, q / most, u / most, v / most
        return np.stack([p, q, u, v])

    def passed(step: tuple | np.ndarray, x: np.ndarray) -> np.ndarray:
        p, q, u, v = step
        return (p * x + q) / (u * x + v)

    entering, leaving = np.ones(len(odds)), np.ones(len(odds))
    if len(odds) > len(lengths):  # some text has several rows
        forwards, backwards = summed(ahead, range(CHAIN)), summed(back, range(CHAIN - 1, -1, -1))
        longest = np.argsort(-n_rows, kind="stable")
        having = np.searchsorted(-n_rows[longest], -np.arange(n_rows.max()), "left")  # texts with more than k rows
        for k in range(1, n_rows.max()):
            at = first[longest[:having[k]]] + k
            entering[at] = passed(forwards[:, at - 1], entering[at - 1])
        for k in range(n_rows.max() - 1, 0, -1):
            at = first[longest[:having[k]]] + k
            leaving[at - 1] = passed(backwards[:, at], leaving[at])
    forward, x = np.empty_like(odds), entering
    for t in range(CHAIN):
        forward[:, t] = x = passed(ahead(t), x)
    x = leaving
    for t in range(CHAIN - 1, -1, -1):
        forward[:, t] *= x
        x = passed(back(t), x)
    both = forward.ravel()[places]
    return both / (1 + both)


def summary(p: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What the document score rests on: expected toxic words, their share, and a constant."""
    n = np.diff(np.append(0, ends))
    total = np.bincount(np.repeat(np.arange(len(n)), n), p, len(n))
    return np.stack([np.log1p(total), np.log1p(100 * total / np.maximum(n, 1)), np.ones(len(n))], axis=1)


def _word_labels(numbers: np.ndarray, features: np.ndarray, toxic: np.ndarray, least_ratio: float) -> np.ndarray:
    """Whether each word of the run is taken as toxic. ``toxic``: whether its document is."""
    def rates(of: np.ndarray) -> np.ndarray:
        counts = np.bincount(features[numbers[of]].ravel(), minlength=1 << FEATURE_BITS)
        return counts, (counts + 0.5) / (of.sum() + 1)

    (n_toxic, often), (_, seldom) = rates(toxic), rates(~toxic)
    telling = (n_toxic >= 5) & (often / seldom >= least_ratio)
    telling[-1] = False
    # A feature has to explain a fair part of the toxic documents' words, or chance repeats count.
    telling &= n_toxic >= 0.02 * np.sort(n_toxic * telling)[-10:].mean()
    return toxic & telling[features].any(axis=1)[numbers]


def train_toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                         rows_per_class: int = 1500, max_chars: int = 50_000, least_ratio: float = 12.0, rounds: int = 40) -> ToxicityModel:
    """Train on about ``rows_per_class`` documents with label 0 and as many with 1.

    They are those with the smallest hashes of ``key`` among ``labels`` whose texts have at
    most ``max_chars``. Without rows of both labels every text gets the same low score.
    """
    rated = labels.where(F.col(label).isin(0, 1)).select(
        F.col(key).alias("rated_key"), F.col(label).cast("int").alias("y"), F.xxhash64(F.col(key).cast("string"), F.lit("toxic")).alias("h"))
    counts = {r["y"]: r["count"] for r in rated.groupBy("y").count().collect()}
    nothing = ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), -8.0, np.zeros((2, 2)), np.array([0.0, 0.0, -3.0]))
    if len(counts) < 2:
        return nothing
    share = F.when(F.col("y") == 1, min(1.0, rows_per_class / counts[1])).otherwise(min(1.0, rows_per_class / counts[0]))
    # About two times ``rows_per_class`` labels, so the texts need no shuffle.
    chosen = F.broadcast(rated.where(F.col("h") / F.lit(2.0**64) + 0.5 < share))
    texts = docs.select(F.col(key).alias("rated_key"), F.col(text).alias("text")).where(F.length("text") <= max_chars)
    sample = sorted(texts.join(chosen, "rated_key").select("y", "text", "h").collect(), key=lambda r: (r["h"], r["y"], r["text"]))
    if len({r["y"] for r in sample}) < 2:
        return nothing

    index, runs = WordNumbers(), []
    for r in sample:
        runs.append(np.array([index[w] for w in words_of(r["text"])], np.int64))
    features, y = np.array(index.new), np.array([r["y"] for r in sample]) == 1
    fitted = np.arange(len(sample)) % 3 > 0
    numbers = np.concatenate([r for r, f in zip(runs, fitted) if f])
    tags = _word_labels(numbers, features, np.repeat(y[fitted], [len(r) for r, f in zip(runs, fitted) if f]), least_ratio)

    # Gradient ascent on the likelihood of the tags, with steps that adapt to each weight.
    model, chains, truth = nothing, in_chains(numbers, 0), in_chains(tags, False)
    weights, bias, follows = np.zeros(1 << FEATURE_BITS), -4.0, np.zeros((2, 2))
    seen = np.array([np.sum(f(truth[:, :-1]) & g(truth[:, 1:])) for f in (np.logical_not, np.asarray) for g in (np.logical_not, np.asarray)]).reshape(2, 2)
    squares, follow_squares = np.full(len(weights), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        p, pairs = marginals((weights[features].sum(axis=1) + bias)[chains], follows)
        errors = np.bincount(chains.ravel(), (truth - p).ravel(), len(features))
        gradient = np.bincount(features.ravel(), np.repeat(errors, features.shape[1]), len(weights)) - 0.05 * weights
        gradient[-1] = 0
        squares += gradient**2
        weights += 0.7 * gradient / np.sqrt(squares)
        follow_squares += (seen - pairs) ** 2
        follows = follows + 0.2 * (seen - pairs) / np.sqrt(follow_squares)
    model = ToxicityModel(weights.astype(np.float32), bias, follows, nothing.document)

    held = [r for r, f in zip(runs, fitted) if not f]
    scores = (weights[features].sum(axis=1) + bias)[np.concatenate(held)] if held else np.zeros(0)
    x, target = summary(text_marginals(scores, [len(r) for r in held], follows), np.cumsum([len(r) for r in held])), y[~fitted]
    # The sample holds both classes in other shares than the corpus.
    importance = np.where(target, counts[1] / max(1, y.sum()), counts[0] / max(1, (~y).sum()))
    document = np.zeros(3)
    for _ in range(30):  # Newton's method, slightly regularized
        q = 1 / (1 + np.exp(-x @ document))
        curve = (x * (importance * q * (1 - q))[:, None]).T @ x + 0.1 * np.eye(3)
        document = document + np.linalg.solve(curve, x.T @ (importance * (target - q)) - 0.1 * document)
    model.document = document
    return model


def toxicity(model: ToxicityModel, text: Column, span_from: float = 0.5) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans`` for a text column.

    ``spans`` lists start and exclusive end (code points) of each word whose probability of
    being toxic is at least ``span_from``. A text's result does not depend on other rows. Null and empty texts have no spans and the
    score of a text without toxic words.
    """
    @F.pandas_udf("score double, spans array<array<int>>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        index, emission = WordNumbers(), np.zeros(0)
        scores, spans, runs, n = [np.zeros(0)], [], [], 0
        for at, content in enumerate(texts, start=1):
            runs.append(np.array([index[w] for w in words_of(content)], np.int64))
            n += len(runs[-1])
            if at < len(texts) and n < BLOCK_WORDS:
                continue
            if index.new:
                emission = np.append(emission, model.weights[np.array(index.new)].sum(axis=1) + model.bias)
                index.new = []
            ends = np.cumsum([len(r) for r in runs])
            p = text_marginals(emission[np.concatenate(runs)], [len(r) for r in runs], model.follows)
            scores.append(1 / (1 + np.exp(-(summary(p, ends) * model.document).sum(axis=1))))
            for k, (run, end) in enumerate(zip(runs, ends)):
                found = np.flatnonzero(p[end - len(run):end] >= span_from)
                lengths = np.array([len(w) + 1 for w in words_of(texts.iloc[at - len(runs) + k])]) if len(found) else []
                stops = np.cumsum(lengths) - 1
                spans.append([[int(stops[f] - lengths[f] + 1), int(stops[f])] for f in found])
            runs, n = [], 0
            if len(index) > MAX_WORDS:
                index, emission = WordNumbers(), np.zeros(0)
        return pd.DataFrame({"score": np.concatenate(scores), "spans": spans})

    return tag(text)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train_toxicity_model(docs, labels.where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity(model, F.col("text")).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"), "t.spans")
