"""Toxicity scores from a small convolutional network over hashed words.

Words and their beginnings are hashed to embeddings, so that inflected forms
of a slur are known by its stem. Filters of one, two and three words slide over
them, each filter keeps its highest value in the text, and a logistic layer
turns these into a score. The network is trained with numpy on a bounded
sample; scoring runs in Spark tasks over whole texts. Decision thresholds are
calibrated for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.blocks import NOT_ALNUM, prefix_hash, range_hash, text_blocks, word_spans

HASH_BITS = 20
WIDTHS = (1, 2, 3)
#: Bytes of a word's beginnings that are hashed beside the whole word.
STEMS = (5, 7)
PARTS = 1 + len(STEMS)
#: Words in fewer training documents share one neutral embedding.
LEAST_DOCUMENTS = 4
#: Longer texts are left out of training, which bounds the driver's memory.
LONGEST_TRAINING_TEXT = 4000


@dataclass
class Network:
    """``rows`` maps a hashed word to its embedding, 0 for a word not learned."""

    rows: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_bias: list[np.ndarray]
    weights: np.ndarray
    bias: float

    def score(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Scores of rows whose hashed words begin at ``first``."""
        count = np.diff(first)
        pad = max(WIDTHS)
        # Neutral words follow each text. Filters that begin after the first of them would reach the next text.
        at = np.arange(len(words)) + np.repeat(np.arange(len(count)) * pad, count)
        padded = np.zeros((len(words) + pad * len(count), PARTS), np.int64)
        padded[at] = self.rows[words]
        begin = first[:-1] + np.arange(len(count)) * pad
        beyond = ((begin + count)[:, None] + np.arange(1, pad)).ravel()
        x = sum(self.embeddings[padded[:, k]] for k in range(PARTS))
        pooled = []
        for width, kernel, bias in zip(WIDTHS, self.filters, self.filter_bias):
            y = np.zeros((len(padded), kernel.shape[2]), np.float32)
            for k in range(width):
                y[:len(padded) - k] += x[k:] @ kernel[k]
            y[beyond] = -np.inf
            pooled.append(np.maximum(np.maximum.reduceat(y, begin) + bias, 0))
        return sigmoid(np.concatenate(pooled, 1) @ self.weights + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and its beginnings, 0 where it is no longer than those, and each row's first word."""
    starts, ends, first = word_spans(data, offsets, NOT_ALNUM)
    sums = prefix_hash(data)
    found = np.zeros((len(starts), PARTS), np.int32)
    for k, size in enumerate((1 << 40, *STEMS)):
        hashed = range_hash(sums, starts, np.minimum(ends, starts + size)) >> np.uint64(64 - HASH_BITS)
        found[:, k] = np.where((ends - starts > size) | (k == 0), hashed, 0)
    return found, first


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float) -> np.ndarray:
    """How far each word's share of toxic documents passes chance, as a start for its embedding.

    The root of the likelihood ratio is a deviation in standard units. Among
    many thousand words, chance alone reaches about 4, which counts as none.
    """
    both, share = toxic + clean, n_toxic / max(n_toxic + n_clean, 1)
    ratio = sum(np.where(n > 0, n * np.log(np.maximum(n, 1) / np.maximum(both * p, 1e-9)), 0)
                for n, p in ((toxic, share), (clean, 1 - share)))
    root = np.sqrt(np.maximum(2 * ratio, 0)) * (toxic > both * share)
    return np.clip((root - 4) / 4, 0, 1.5)


def train(texts: list[np.ndarray], labels: np.ndarray, size: int = 12, filters: int = 6, epochs: int = 10,
          seed: int = 7) -> Network:
    """Fit the network to hashed word sequences by Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    seen = [np.bincount(np.concatenate([np.unique(t) for t, y in zip(texts, labels) if y == label] or [np.zeros(0, np.int32)]),
                        minlength=1 << HASH_BITS) for label in (0, 1)]
    rows = np.zeros(1 << HASH_BITS, np.int32)
    known = np.flatnonzero(seen[0] + seen[1] >= LEAST_DOCUMENTS)
    known = known[known > 0]
    rows[known] = np.arange(1, len(known) + 1)
    embeddings = rng.normal(0, 0.02, (len(known) + 1, size)).astype(np.float32)
    embeddings[0] = 0
    embeddings[1:, 0] += evidence(seen[1][known], seen[0][known], labels.sum(), len(labels) - labels.sum())
    kernels = [rng.normal(0, 0.3, (w, size, filters)).astype(np.float32) for w in WIDTHS]
    params = [embeddings, *kernels, *(np.zeros(filters, np.float32) for _ in WIDTHS),
              rng.normal(0, 0.3, filters * len(WIDTHS)).astype(np.float32),
              np.full(1, np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)), np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    rates = [0.0002] + [0.01] * (len(params) - 1)  # words move little, or the network would learn texts by heart
    order, step, n = np.argsort([len(t) for t in texts], kind="stable"), 0, len(WIDTHS)
    batches = [order[i:i + 32] for i in range(0, len(order), 32)]
    for _ in range(epochs):
        for b in rng.permutation(len(batches)):
            batch, step = batches[b], step + 1
            length = max(len(texts[i]) for i in batch) + max(WIDTHS)
            ids = np.zeros((len(batch), length, PARTS), np.int64)
            for r, i in enumerate(batch):
                ids[r, :len(texts[i])] = rows[texts[i]]
            x, grads = params[0][ids].sum(2), [np.zeros_like(p) for p in params]
            pooled, best = [], []
            for k, width in enumerate(WIDTHS):
                y = sum(x[:, j:length - width + 1 + j] @ params[1 + k][j] for j in range(width))
                best.append(y.argmax(1))
                pooled.append(np.take_along_axis(y, best[-1][:, None], 1)[:, 0] + params[1 + n + k])
            hidden = np.concatenate(pooled, 1)
            active = np.maximum(hidden, 0)
            error = (sigmoid(active @ params[-2] + params[-1]) - labels[batch]).astype(np.float32) / len(batch)
            grads[-2], grads[-1][0] = active.T @ error, error.sum()
            back = error[:, None] * params[-2] * np.where(hidden > 0, 1, 0.1)
            for k, width in enumerate(WIDTHS):
                g = back[:, k * filters:(k + 1) * filters]
                grads[1 + n + k] = g.sum(0)
                for j in range(width):
                    word = np.take_along_axis(ids, best[k][:, :, None] + j, 1)
                    grads[1 + k][j] = np.einsum("bfd,bf->df", params[0][word].sum(2), g)
                    np.add.at(grads[0], word, (g[:, :, None] * params[1 + k][j].T)[:, :, None])
            grads[0][0] = 0
            for p, g, m, v, rate in zip(params, grads, first, second, rates):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return Network(rows, params[0], params[1:1 + n], params[1 + n:1 + 2 * n], params[-2], float(params[-1][0]))


def train_on(sample: DataFrame) -> Network:
    """Train on (doc_id, text, label) rows, whose number the caller bounds."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                words, first = hashed_words(data, offsets)
                part = batch.slice(row, len(offsets) - 1)
                yield pa.record_batch([part.column(0), part.column(2),
                                       pa.array([words[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                                      names=["doc_id", "label", "words"])

    found = (sample.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"), "label")
             .mapInArrow(hashed, "doc_id long, label int, words binary")
             .where(F.length("words") <= 4 * PARTS * LONGEST_TRAINING_TEXT).toArrow().sort_by("doc_id"))
    texts = [np.frombuffer(w, np.int32).reshape(-1, PARTS) for w in found["words"].to_pylist()]
    return train(texts, found["label"].to_numpy().astype(np.float32))


def score_texts(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, lang, score) of every row's whole text; a null text scores as an empty one.

    ``lang`` is passed on for the thresholds and does not enter the score.
    Repeated rows score alike, an empty table gives none.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, offsets, data in text_blocks(batch.column(2), 1 << 19):
                scores.append(model.value.score(*hashed_words(data, offsets)))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.concatenate(scores), pa.float64())],
                                  names=["doc_id", "lang", "score"])

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return (docs.select(F.col("doc_id").cast("long"), lang.cast("string").alias("lang"), F.lower("text").alias("text"))
            .mapInArrow(score, "doc_id long, lang string, score double"))


def calibrate(scored: DataFrame, default: float = 0.3) -> dict[str | None, float]:
    """For each language, the threshold with the best F1 on (lang, score, label) rows.

    Scores are counted in a hundred steps, so the driver reads a bounded table
    per language. Languages with no toxic row keep ``default``.
    """
    counts: dict[str | None, np.ndarray] = {}
    steps = scored.groupBy("lang", F.floor(F.col("score") * 99.999).cast("int").alias("step"), "label").count()
    for lang, step, label, n in steps.collect():
        counts.setdefault(lang, np.zeros((2, 100)))[label, step] += n
    found = {}
    for lang, (clean, toxic) in counts.items():
        caught, wrong = toxic[::-1].cumsum()[::-1], clean[::-1].cumsum()[::-1]
        f1 = 2 * caught / np.maximum(caught + wrong + toxic.sum(), 1)
        best = np.flatnonzero(f1 == f1.max())
        found[lang] = float(best[len(best) // 2]) / 100 if toxic.sum() else default
    return found


def flag(scored: DataFrame, thresholds: dict[str | None, float], default: float = 0.3) -> DataFrame:
    """Add ``toxic``: whether the score reaches its language's threshold."""
    limit = F.lit(default)
    for lang, value in sorted(thresholds.items(), key=str):
        limit = F.when(F.col("lang").eqNullSafe(F.lit(lang)), F.lit(value)).otherwise(limit)
    return scored.withColumn("toxic", F.col("score") >= limit)
