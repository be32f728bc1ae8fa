"""Toxicity scores from a small convolutional text classifier.

Each word is the sum of three embeddings: of its hash and of the hashes of its
first bytes, so that unseen endings of a known stem still count. Filters over one,
two and three neighbouring words are max-pooled over the whole text and weighed
into one score. The model is trained with numpy on a bounded sample of labelled
texts. Scores are then shifted for each language, as predicted from the text, so
that the best threshold for that language becomes `THRESHOLD`. These thresholds come
from all labelled texts that the model was not trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillpoint.llm.hashing import hashed_words
from tillpoint.llm.labelled import Labels
from tillpoint.llm.language import LanguageProfiles
from tillpoint.session import new_run_dir

THRESHOLD = 0.3
TEXTS_PER_LABEL = 2000
CHARACTERS = 32_000
STEM_BYTES = (4, 6)
WIDTHS = (1, 2, 3)
DIMENSIONS, FILTERS = 8, 8
_SLOTS = 1 << 20
_STEP = 0.05
_LIMIT = 40.0


def _logit(p):
    return np.log(p) - np.log1p(-p)


@dataclass
class ToxicityModel:
    """``keys`` are the known hashes, ``slots`` finds a hash's row in ``embedding``
    (row 0, all zeros, is any unknown hash)."""

    keys: np.ndarray
    slots: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        found = self.slots[hashes & np.uint64(_SLOTS - 1)]
        return np.where(self.keys[found] == hashes, found, 0)

    def pool(self, rows: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Per text and filter the largest response, at least 0, and, for training,
        the responses of every position."""
        words = self.embedding[rows].sum(axis=1)
        responses = []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            response = words @ weights[0]
            for k in range(1, width):
                same = text[k:] == text[:-k]
                response[:-k] += (words[k:] @ weights[k]) * same[:, None]
            responses.append(response)
        response = np.concatenate(responses, axis=1)
        pooled = np.zeros((texts, response.shape[1]), np.float32)
        if len(text):
            first = np.flatnonzero(np.diff(text, prepend=-1))
            pooled[text[first]] = np.maximum(np.maximum.reduceat(response, first, axis=0), 0)
        return pooled, response

    def raw_scores(self, texts: pa.Array) -> np.ndarray:
        found = []
        for words in hashed_words(texts, STEM_BYTES):
            rows = np.stack([self.rows(h) for h in (words.word, *words.stems)], axis=1)
            found.append(self.pool(rows, words.text, words.texts)[0] @ self.weights + self.bias)
        return np.concatenate(found) if found else np.empty(0)


def _known_hashes(hashes: np.ndarray, text: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes found in two or more training texts, and how much likelier each
    is in a toxic text than in another, as a smoothed logarithm."""
    pairs = np.unique(np.stack([hashes.ravel(), np.repeat(text, hashes.shape[1]).astype(np.uint64)], axis=1), axis=0)
    keys, at = np.unique(pairs[:, 0], return_inverse=True)
    toxic = np.bincount(at, labels[pairs[:, 1].astype(np.int64)], len(keys))
    total = np.bincount(at, minlength=len(keys))
    share = max(labels.mean(), 1e-3)
    lift = np.log((toxic + share) / (share * (total + 1)))
    often = total >= 2
    return keys[often], lift[often]


def train(texts: list[str], labels: np.ndarray, epochs: int = 6) -> ToxicityModel:
    """Train on texts with labels 0 or 1."""
    rng = np.random.default_rng(1)
    chunks = list(hashed_words(pa.array(texts, pa.string()), STEM_BYTES))
    hashes = np.concatenate([np.stack([c.word, *c.stems], axis=1) for c in chunks] or [np.empty((0, 3), np.uint64)])
    text = np.concatenate([c.text + c.first for c in chunks] or [np.empty(0, np.int64)])
    target = labels.astype(np.float32)

    keys, lift = _known_hashes(hashes, text, target) if len(target) else (np.empty(0, np.uint64), np.empty(0))
    keys, lift = np.append(np.uint64(0), keys), np.append(0, lift)
    slots = np.zeros(_SLOTS, np.int32)
    by_weight = np.argsort(np.abs(lift), kind="stable")  # the most telling hash keeps a shared slot
    slots[keys[by_weight] & np.uint64(_SLOTS - 1)] = by_weight
    embedding = rng.normal(0, 0.01, (len(keys), DIMENSIONS)).astype(np.float32)
    embedding[:, 0] = np.clip(lift, 0, None) / 3
    embedding[0] = 0
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0]) + 0.3
    weights = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
    model = ToxicityModel(keys, slots, embedding, filters, weights, -2.0)

    rows = model.rows(hashes) if len(hashes) else np.empty((0, 3), np.int64)
    edges = np.searchsorted(text, np.arange(len(target) + 1))
    memory = [np.full_like(p, 1e-3) for p in (embedding, weights, *filters)]

    def step(k: int, parameter: np.ndarray, gradient: np.ndarray, at=slice(None), rate: float = 0.05) -> None:
        memory[k][at] += gradient**2
        parameter[at] -= rate * gradient / np.sqrt(memory[k][at])

    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(target)), max(1, len(target) // 32)):
            own = np.concatenate([np.arange(edges[i], edges[i + 1]) for i in batch]) if len(batch) else np.empty(0, int)
            if not len(own):
                continue
            place = np.repeat(np.arange(len(batch)), edges[batch + 1] - edges[batch])
            pooled, response = model.pool(rows[own], place, len(batch))
            error = 1 / (1 + np.exp(-(pooled @ model.weights + model.bias))) - target[batch]
            first = np.flatnonzero(np.diff(place, prepend=-1))
            positions = np.where(response == pooled[place], np.arange(len(own))[:, None], len(own))
            peak = np.full(pooled.shape, len(own))
            peak[place[first]] = np.minimum.reduceat(positions, first, axis=0)
            back = error[:, None] * model.weights * (pooled > 0) / len(batch)
            touched, gradients = [], []
            words = model.embedding[rows[own]].sum(axis=1)
            for f, (width, kernel) in enumerate(zip(WIDTHS, model.filters, strict=True)):
                slope = np.zeros_like(kernel)
                for k in range(width):
                    for j in range(FILTERS):
                        column = f * FILTERS + j
                        at = peak[:, column] + k
                        valid = at < len(own)
                        valid[valid] &= place[at[valid]] == np.flatnonzero(valid)
                        slope[k, :, j] = back[valid, column] @ words[at[valid]]
                        touched.append(rows[own][at[valid]])
                        gradients.append(back[valid, column][:, None] * kernel[k, :, j])
                step(2 + f, kernel, slope)
            step(1, model.weights, pooled.T @ error / len(batch))
            model.bias -= 0.5 * float(error.mean())
            at, index = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(at), DIMENSIONS), np.float32)
            np.add.at(total, index.reshape(-1, 3), np.concatenate(gradients)[:, None, :])
            step(0, model.embedding, total[at > 0], at[at > 0])
    return model


def best_threshold(steps: np.ndarray, positives: np.ndarray, rows: np.ndarray) -> float:
    """The raw score with the best F1, from counts by steps of it; halfway to the next
    step below that has any rows."""
    order = np.argsort(-steps)
    steps, hits, found = steps[order], np.cumsum(positives[order]), np.cumsum(rows[order])
    cut = int(np.argmax(2 * hits / (found + hits[-1])))
    below = steps[cut + 1] + 1 if cut + 1 < len(steps) else steps[cut]
    return float(steps[cut] + below) / 2 * _STEP


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, profiles: LanguageProfiles, id_column: str = "doc_id", text: str = "text", label: str = "toxic"
) -> DataFrame:
    """``id_column`` and score, from 0 to 1, of every row of ``docs``; `THRESHOLD` or more
    means toxic.

    The model is trained on up to 2,000 texts of each label, of very long ones on 32,000
    characters. All other labelled texts decide the threshold of each language with five or
    more toxic ones, and a common one for the rest. ``labels`` (id and label) should name
    only what may be learned from. A null text counts as empty. Without toxic examples no
    text is toxic."""
    known = Labels(labels, id_column, label)
    model = train(*known.sample(docs, text, TEXTS_PER_LABEL, CHARACTERS))

    def judge(texts: pa.Array) -> pa.Array:
        raw = np.clip(model.raw_scores(texts), -_LIMIT, _LIMIT).astype(np.float64)
        return pa.StructArray.from_arrays([pa.array(raw), pa.array(profiles.predict(texts.to_pylist())[0], pa.string())], ["raw", "language"])

    path = f"{new_run_dir(docs.sparkSession, 'toxicity')}/raw"
    judged = docs.select(id_column, arrow_udf(judge, "raw double, language string")(text).alias("j")).select(id_column, "j.*")
    judged.write.parquet(path)
    judged = docs.sparkSession.read.schema(judged.schema).parquet(path)

    counts = known.count_scores(judged, "raw", _STEP, "language")
    thresholds = {}
    for language in [None, *sorted({r["language"] for r in counts})]:
        own = np.array([r[1:] for r in counts if language in (None, r["language"])], np.float64).reshape(-1, 3)
        if own[:, 1].sum() >= (5 if language else 1):
            thresholds[language] = best_threshold(*own.T)
    shared = F.lit(thresholds.pop(None, 0.0))
    threshold = shared
    for language, own_threshold in thresholds.items():
        threshold = F.when(F.col("language") == language, own_threshold).otherwise(threshold)
    return judged.select(id_column, (1 / (1 + F.exp(threshold - float(_logit(THRESHOLD)) - F.col("raw")))).alias("score"))
