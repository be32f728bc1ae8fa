"""Text quality by compression.

One zstandard dictionary is built from texts labelled good, one from texts labelled bad.
A text like the good ones compresses better with the first. The difference between the
two sizes, as a share of the text's own size, is turned into a probability by a logistic
curve fitted to all labelled texts that the dictionaries were not built from.

Texts are compressed in pieces, so that a long text cannot become its own dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillpoint.llm.labelled import Labels
from tillpoint.session import new_run_dir

THRESHOLD = 0.5
TEXTS_PER_LABEL = 2500
CHARACTERS = 8000
DICTIONARY_BYTES = 112 << 10
PIECE_BYTES = 1000
LEVEL = 3
_STEP = 0.001


def build_dictionary(texts: list[str]) -> bytes:
    """A dictionary of what ``texts`` have in common; of few texts, their own end."""
    pieces = [piece for text in texts for piece in _pieces(text.encode(), 2 * PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little to train on
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _pieces(data: bytes, size: int) -> list[bytes]:
    return [data[k : k + size] for k in range(0, len(data), size)]


@dataclass
class QualityDictionaries:
    good: bytes
    bad: bytes

    def differences(self, texts: pa.Array) -> np.ndarray:
        """Per text, how much smaller the bad dictionary makes it than the good one, from
        about -1 to 1, as a share of its size. 0 for an empty or null text."""
        compressors = []
        for content in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))
        found = np.zeros(len(texts))
        for k, text in enumerate(texts):
            data = (text.as_py() or "").encode()
            pieces = _pieces(data, PIECE_BYTES)
            good, bad = (sum(len(x.compress(piece)) for piece in pieces) for x in compressors)
            found[k] = (good - bad) / max(len(data), 1)
        return np.clip(found, -1, 1)


def size_difference(text: Column | str, dictionaries: QualityDictionaries) -> Column:
    """`QualityDictionaries.differences` of each whole text."""
    return arrow_udf(lambda texts: pa.array(dictionaries.differences(texts), pa.float64()), "double")(text)


def fit_curve(value: np.ndarray, positives: np.ndarray, rows: np.ndarray) -> tuple[float, float]:
    """Slope and start of the logistic curve that best tells the share of positives from
    the value, by Newton's method. With a slight pull to 0, so that perfectly separated
    values do not give an endless slope."""
    x = np.stack([value * 100, np.ones(len(value))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (positives - rows * share) - 0.01 * weights
        weights += np.linalg.solve((x * (rows * share * (1 - share))[:, None]).T @ x + 0.01 * np.eye(2), slope).clip(-5, 5)
    return float(weights[0]) * 100, float(weights[1])


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``id_column`` and score, from 0 to 1, of every row of ``docs``: how likely its text
    is to have label 1.

    The dictionaries are built from up to 2,500 texts of each label, the curve is fitted to
    all other labelled ones. ``labels`` (id and label) should name only what may be learned
    from. A null text counts as empty; an empty text has a size difference of 0. Without
    labels, every score is 0.5."""
    known = Labels(labels, id_column, label)
    texts, targets = known.sample(docs, text, TEXTS_PER_LABEL, CHARACTERS)
    sides = [build_dictionary([t for t, x in zip(texts, targets) if x == side]) for side in (1, 0)]
    path = f"{new_run_dir(docs.sparkSession, 'quality')}/differences"
    docs.select(id_column, size_difference(text, QualityDictionaries(*sides)).alias("difference")).write.parquet(path)
    compared = docs.sparkSession.read.parquet(path)
    counts = np.array([tuple(r) for r in known.count_scores(compared, "difference", _STEP)], np.float64).reshape(-1, 3)
    slope, start = fit_curve((counts[:, 0] + 0.5) * _STEP, counts[:, 1], counts[:, 2])
    return compared.select(id_column, (1 / (1 + F.exp(-(F.col("difference") * slope + start)))).alias("score"))
