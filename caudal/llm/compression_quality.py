"""Text quality by compression: which of two dictionaries makes a text smaller.

Zstandard dictionaries are trained on good and on bad labelled texts. A text
is compressed with each; the size difference, normalised by the text's length,
tells which sample it resembles, and a logistic regression turns it into a
probability. The compressed share of the text goes into the regression too:
endless repetition shrinks to almost nothing under either dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caudal.llm.common import documents, id_and_text, map_texts
from caudal.llm.learning import fit_logistic, held_out, labelled_sample, positive_share, sigmoid
from caudal.workers import ship_package

#: Documents whose crc32 of the id leaves this remainder are never learned from.
HOLD = (3, 1)
PIECE = 1024
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Two trained dictionaries and the calibration; small enough to travel with each task."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is good, between 0 and 1."""
        if not self.weights:
            return np.full(len(texts), 0.5)
        x = size_features(texts, self.bad, self.good)
        return sigmoid(x @ np.array(self.weights[:-1]) + self.weights[-1])


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _compressed_size(data: bytes, dictionary: bytes) -> int:
    """Compressed bytes of the whole text, in pieces that each start from the dictionary afresh."""
    compress = _compressor(dictionary).compress
    return sum(len(compress(data[i:i + PIECE])) - 6 for i in range(0, len(data), PIECE))


def size_features(texts: list[str], bad: bytes, good: bytes) -> np.ndarray:
    """Per text: normalised size difference, compressed share (as a logarithm) and its square."""
    out = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        b, g = _compressed_size(data, bad), _compressed_size(data, good)
        share = np.log((min(b, g) + 16.0) / (len(data) + 32.0))
        out[i] = 10.0 * (b - g) / (b + g + 32.0), share, share * share
    return out


def _dictionary(texts: list[str], size: int) -> bytes:
    pieces = [data[i:i + 2 * PIECE] for data in (t.encode("utf-8", "replace") for t in texts)
              for i in range(0, len(data), 2 * PIECE)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on: the texts themselves serve as the dictionary.
        return b"".join(pieces)[-size:]


def fit(docs: DataFrame, labels: DataFrame, hold: tuple[int, int] = HOLD, per_class: int = 3000,
        dictionary_bytes: int = 65536) -> CompressionModel:
    """Train on at most ``per_class`` labelled documents of each class.

    Half of them build the dictionaries, the others calibrate. Without labels of
    both classes the model scores every text 0.5.
    """
    texts, y = labelled_sample(docs, labels, "quality", hold, per_class)
    part = np.arange(len(texts)) % 2 == 0
    if min(((y == k) & s).sum() for k in (0, 1) for s in (part, ~part)) == 0:
        return CompressionModel(b"", b"", ())
    bad, good = (_dictionary([t for t, ok in zip(texts, part & (y == k)) if ok], dictionary_bytes) for k in (0, 1))
    x = size_features([t for t, ok in zip(texts, part) if not ok], bad, good)
    weights = fit_logistic(x, y[~part], penalty=0.01, balanced=False)
    # The sample may hold the classes in other shares than the corpus does.
    share, sampled = positive_share(labels, "quality", hold), y[~part].mean()
    weights[-1] += np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return CompressionModel(bad, good, tuple(weights))


def score(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """doc_id, score and predicted for every document.

    A null or empty text gets the calibrated score of a text without evidence.
    Repeated rows are scored alike, each on its own row.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.scores(batch.column("text").to_pylist())
        return pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64()),
                                "predicted": pa.array((scores >= 0.5).astype(np.int32))})

    return map_texts(id_and_text(docs), run, "doc_id long, score double, predicted int")


def is_good(spark: SparkSession, model: CompressionModel, text: str = "text") -> Column:
    """A condition on column ``text``: the model finds it good. Null texts are judged like empty ones."""
    ship_package(spark)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.fillna("").tolist()) >= 0.5)

    return good(F.col(f"`{text}`"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones outside the held-out share."""
    docs = documents(spark, source_dir)
    model = fit(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out("doc_id", *HOLD).alias("held_out"), "score", "predicted")
