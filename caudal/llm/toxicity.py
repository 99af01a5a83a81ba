"""Toxic texts by a small convolutional network over hashed words.

A word is the sum of trained vectors: one for its own hash and one for the hash
of each of its beginnings, so that inflected forms of an insult are known by
their stem. Filters of several widths slide over the text, the strongest answer
of each filter counts, and a logistic layer weighs them.

The network learns from every labelled text. These are dealt into parts of bounded
size; each part improves the network on its own, and the changes are averaged before
the next round. Three quarters of the texts are used for that. The others set the
threshold of each language, where the language is told from the text's own function
words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.llm.common import documents, free_shuffles, id_and_text, map_texts, words, written
from caudal.llm.learning import held_out, known_labels, labelled_texts, sigmoid
from caudal.workers import ship_package

#: Documents whose crc32 of the id leaves this remainder are never learned from.
HOLD = (5, 0)
BUCKETS = 1 << 22
BEGINNINGS = (5, 7)
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 16
TEXTS_AT_ONCE = 64
#: Characters of the texts that one task learns from at once.
PART = 16 << 20
#: Times that every text is learned from: of a single part, and of several, with an average after each time.
EPOCHS, ROUNDS = 8, 4
#: Steps between two logits that thresholds tell apart.
STEPS = 100

#: Frequent words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was with are this from by an",
    "de": "der die das und ist nicht mit den dem ein eine von auf zu im sich",
    "fr": "le les des et est une dans que qui pour pas sur au du avec ce",
    "es": "el los las y es una en que por con para del se como su al",
}
_SPOKEN = [frozenset(w.encode() for w in text.split()) for text in FUNCTION_WORDS.values()]


def language(text_words: list[bytes]) -> int:
    """Number of the language with the most function words in a text; -1 if it has none."""
    counts = [sum(map(spoken.__contains__, text_words)) for spoken in _SPOKEN]
    return int(np.argmax(counts)) if max(counts) else -1


class Words:
    """Texts as numbers of their distinct words, laid one after another with room for the widest filter.

    Number 0 fills the room; ``buckets`` are the hashes of each distinct word and of its beginnings.
    """

    def __init__(self, texts: Iterable[list[bytes]]):
        number = defaultdict(count(1).__next__)
        self.texts = [np.fromiter(map(number.__getitem__, w), np.int32, len(w)) for w in texts]
        parts = [[crc32(w), *[crc32(w[:k], k) for k in BEGINNINGS]] for w in number]
        self.buckets = np.array([[0] * (1 + len(BEGINNINGS)), *parts], np.int64) % BUCKETS

    def laid_out(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The numbers of some texts in a row, and the start and end of the places that count in each."""
        texts = [self.texts[i] if len(self.texts[i]) else np.zeros(1, np.int32) for i in which]
        room = np.zeros(max(WIDTHS) - 1, np.int32)
        sizes = np.array([len(t) for t in texts])
        starts = np.cumsum(sizes + len(room)) - sizes - len(room)
        return np.concatenate([part for t in texts for part in (t, room)]), starts, starts + sizes


def _answers(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Every filter's answer at every place; ``table`` holds what a word adds at each offset of each filter."""
    out = np.zeros((len(numbers), FILTERS * len(WIDTHS)), np.float32)
    column = 0
    for k, width in enumerate(WIDTHS):
        for j in range(width):
            out[:len(numbers) - j, k * FILTERS:(k + 1) * FILTERS] += table[:, column:column + FILTERS][numbers[j:]]
            column += FILTERS
    return out


@dataclass(eq=False)
class ToxicityModel:
    """Buckets with a vector of their own (row 0 of ``vectors`` is for all others), and the trained layers."""

    known: np.ndarray
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def logits(self, texts: list[list[bytes]]) -> np.ndarray:
        """The network's answer for each text."""
        found = Words(texts)
        table = self.vectors[_rows(self)[found.buckets]].sum(1) @ self.filters
        numbers, starts, ends = found.laid_out(np.arange(len(texts)))
        bounds = np.stack([starts, ends], 1).ravel()
        strongest = np.maximum.reduceat(_answers(table, numbers), bounds, axis=0)[::2]
        return np.maximum(strongest + self.bias, 0) @ self.weights[:-1] + self.weights[-1]

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic, shifted so that 0.5 is its language's threshold."""
        out = np.zeros(len(texts))
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            split = [words(t) for t in texts[at:at + TEXTS_AT_ONCE]]
            out[at:at + len(split)] = sigmoid(self.logits(split) - self.thresholds[[language(w) for w in split]])
        return out


@lru_cache(maxsize=1)
def _rows(model: ToxicityModel) -> np.ndarray:
    """The vector row of each bucket."""
    rows = np.zeros(BUCKETS, np.int32)
    rows[model.known] = np.arange(1, len(model.known) + 1)
    return rows


def _bucket_uses(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that some texts use, and how many of the texts use each."""
    found = Words(map(words, texts))
    used = [np.unique(found.buckets[np.unique(t)]) for t in found.texts]
    return np.unique(np.concatenate(used), return_counts=True)


def _untrained(known: np.ndarray, seed: int = 7) -> ToxicityModel:
    random = np.random.default_rng(seed)
    n, columns = FILTERS * len(WIDTHS), FILTERS * sum(WIDTHS)
    return ToxicityModel(known, random.normal(0, 0.1, (len(known) + 1, SIZE)).astype(np.float32),
                         random.normal(0, 0.3, (SIZE, columns)).astype(np.float32), np.zeros(n, np.float32),
                         np.r_[random.normal(0, 0.3, n), 0].astype(np.float32), np.zeros(len(_SPOKEN) + 1))


def _changes(model: ToxicityModel, texts: list[str], y: np.ndarray, toxic: float, epochs: int, rate: float,
             seed: int) -> list[np.ndarray]:
    """What some texts would change in the model's vectors, filters, bias and weights, by steps on small batches.

    ``toxic`` is the share of toxic texts among all; both classes weigh the same.
    """
    random = np.random.default_rng(seed)
    found = Words(map(words, texts))
    columns = FILTERS * sum(WIDTHS)
    before = model.vectors, model.filters, model.bias, model.weights
    values = vectors, filters, bias, weights = [v.copy() for v in before]
    squares = [np.full_like(v, 1e-3) for v in values]
    rows = _rows(model)[found.buckets]
    # For each column of the table: the filter it belongs to and the offset it looks at.
    parts = [(k, j) for k, width in enumerate(WIDTHS) for j in range(width)]
    owner = np.concatenate([np.arange(k * FILTERS, (k + 1) * FILTERS) for k, _ in parts])
    offsets = np.repeat([j for _, j in parts], FILTERS)
    share = np.where(y == 1, 0.5 / toxic, 0.5 / (1 - toxic))
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(texts)), max(1, len(texts) // 32)):
            numbers, starts, ends = found.laid_out(part)
            present, local = np.unique(numbers, return_inverse=True)
            answers = _answers(vectors[rows[present]].sum(1) @ filters, local)
            best = np.stack([answers[s:e].argmax(0) + s for s, e in zip(starts, ends)])
            strongest = np.take_along_axis(answers, best, 0) + bias
            hidden = np.maximum(strongest, 0)
            error = share[part] * (sigmoid(hidden @ weights[:-1] + weights[-1]) - y[part]) / len(part)
            back = (error[:, None] * weights[:-1] * (strongest > 0)).astype(np.float32)
            # Only the places with the strongest answers pass the error back to their words.
            flow = back[:, owner].ravel()[:, None]
            column = np.tile(np.arange(columns), len(part))
            hit = rows[numbers[best[:, owner] + offsets].ravel()]
            touched, place = np.unique(hit, return_inverse=True)
            d_vectors = np.zeros((len(touched), SIZE), np.float32)
            np.add.at(d_vectors, place.reshape(hit.shape), (flow * filters.T[column])[:, None])
            d_filters = np.zeros((columns, SIZE), np.float32)
            np.add.at(d_filters, column, flow * vectors[hit].sum(1))
            gradients = ((touched, d_vectors), (slice(None), d_filters.T), (slice(None), back.sum(0)),
                         (slice(None), np.r_[hidden.T @ error, error.sum()].astype(np.float32)))
            for value, square, (where, gradient) in zip(values, squares, gradients):
                square[where] += gradient ** 2
                value[where] -= rate * gradient / np.sqrt(square[where])
    return [after - v for after, v in zip(values, before)]


def _each_part(parts: DataFrame, function: Callable[[int, list[str], np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to the number, texts and labels of each part, on the executors."""
    ship_package(parts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts, y in zip(*(batch.column(c) for c in ("part", "texts", "y"))):
                yield function(part.as_py(), texts.values.to_pylist(), y.values.to_numpy())

    return parts.mapInArrow(run, schema)


def train(texts: DataFrame, n: int, toxic: float, size: int, rate: float = 0.05) -> ToxicityModel:
    """Train the network on all ``texts`` (doc_id, text, y); thresholds stay 0.

    ``n`` is their number, ``toxic`` the share with label 1 and ``size`` their
    characters in all. A bucket gets its own vector if at least three texts use it
    (two in small tables): rarer words would only be learned by heart.
    """
    spark = texts.sparkSession
    count_of_parts = ceil((size + 1) / PART)
    rows = F.sort_array(F.collect_list(F.struct(F.xxhash64("doc_id").alias("order"), "doc_id", "text", "y"))).alias("rows")
    parts = written(texts.groupBy(F.pmod(F.hash("doc_id"), F.lit(count_of_parts)).alias("part")).agg(rows)
                    .select("part", F.col("rows.text").alias("texts"), F.col("rows.y").alias("y")), "parts")

    def uses(_: int, texts: list[str], y: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(list(map(pa.array, _bucket_uses(texts))), names=["bucket", "uses"])

    known = (_each_part(parts, uses, "bucket long, uses long").groupBy("bucket").agg(F.sum("uses").alias("uses"))
             .where(F.col("uses") >= (3 if n >= 500 else 2)).select("bucket").toArrow())
    model = _untrained(np.sort(known["bucket"].to_numpy()))
    rounds, epochs = (1, EPOCHS) if count_of_parts == 1 else (ROUNDS, 1)
    for number in range(rounds):
        _add(model, _average_changes(spark, parts, model, toxic, epochs, rate / (number + 1), number))
        free_shuffles(spark)
    return model


def _average_changes(spark: SparkSession, parts: DataFrame, model: ToxicityModel, toxic: float, epochs: int, rate: float,
                     number: int) -> pa.Table:
    """The mean change of each row of the model's layers, over the parts that change it."""
    shared = spark.sparkContext.broadcast(model)

    def run(part: int, texts: list[str], y: np.ndarray) -> pa.RecordBatch:
        changes = _in_rows(_changes(shared.value, texts, y, toxic, epochs, rate, seed=1000 * part + number))
        place = np.flatnonzero(changes.any(1))
        return pa.record_batch([pa.array(place), *map(pa.array, changes[place].T.astype(np.float64))],
                               names=["place", *(f"c{i}" for i in range(SIZE))])

    columns = [f"c{i}" for i in range(SIZE)]
    return (_each_part(parts, run, ", ".join(["place long", *(f"{c} double" for c in columns)])).groupBy("place")
            .agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow())


def _in_rows(layers: Iterable[np.ndarray]) -> np.ndarray:
    """Layers one after another in rows of SIZE numbers; the last row of each is filled up with zeros."""
    return np.concatenate([np.pad(v.ravel(), (0, -v.size % SIZE)).reshape(-1, SIZE) for v in layers])


def _add(model: ToxicityModel, changes: pa.Table) -> None:
    """Add changes, given for some rows of all layers, to the model."""
    layers = model.vectors, model.filters, model.bias, model.weights
    rows = _in_rows(layers)
    rows[changes["place"].to_numpy()] += np.stack([changes[f"c{i}"].to_numpy() for i in range(SIZE)], 1)
    start = 0
    for layer in layers:
        end = start + ceil(layer.size / SIZE)
        layer[...] = rows[start:end].ravel()[:layer.size].reshape(layer.shape)
        start = end


def _threshold(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest errors, in the middle of the best ones, given the texts of each class at each logit."""
    order = np.argsort(logits)
    logits, clean, toxic = logits[order], clean[order], toxic[order]
    errors = np.r_[0, np.cumsum(toxic)] + np.r_[np.cumsum(clean[::-1])[::-1], 0]
    best = np.flatnonzero(errors == errors.min())
    around = np.r_[logits[0] - 1, logits, logits[-1] + 1]
    return float((around[best[0]] + around[best[-1] + 1]) / 2)


def _answered(texts: DataFrame, model: ToxicityModel) -> pa.Table:
    """How many texts of each class (``clean`` and ``toxic``) have a language and, rounded, a logit."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        split = [words(t) for t in batch.column("text").to_pylist()]
        logits = [shared.value.logits(split[at:at + TEXTS_AT_ONCE]) for at in range(0, len(split), TEXTS_AT_ONCE)]
        return pa.record_batch({"spoken": pa.array(map(language, split), pa.int32()), "y": batch.column("y"),
                                "step": np.round(np.concatenate(logits) * STEPS).astype(np.int64)})

    return (map_texts(texts.select("text", "y"), run, "spoken int, y int, step long").groupBy("spoken", "step")
            .agg(F.count_if(F.col("y") == 0).alias("clean"), F.count_if(F.col("y") == 1).alias("toxic")).toArrow())


def fit(docs: DataFrame, labels: DataFrame, hold: tuple[int, int] = HOLD) -> ToxicityModel | None:
    """Train on all labelled documents outside ``hold``; a quarter of them sets the thresholds.

    A language with fewer than 20 toxic and 20 other texts there uses the
    threshold of all. Without labels of both classes there is no model.
    """
    texts = written(labelled_texts(docs, known_labels(labels, "toxic", hold))
                    .withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0), "labelled")
    sizes = {(r["held"], r["y"]): (r["n"], r["size"]) for r in texts.groupBy("held", "y").agg(
        F.count("*").alias("n"), F.sum(F.length("text")).alias("size")).collect()}
    if len(sizes) < 4:
        return None
    (clean, clean_size), (toxic, toxic_size) = sizes[False, 0], sizes[False, 1]
    model = train(texts.where("NOT held"), clean + toxic, toxic / (clean + toxic), clean_size + toxic_size)
    answers = _answered(texts.where("held"), model)
    spoken, steps, clean, toxic = (answers[c].to_numpy() for c in ("spoken", "step", "clean", "toxic"))
    model.thresholds[:] = _threshold(steps / STEPS, clean, toxic)
    for number in range(len(_SPOKEN)):
        own = spoken == number
        if min(clean[own].sum(), toxic[own].sum()) >= 20:
            model.thresholds[number] = _threshold(steps[own] / STEPS, clean[own], toxic[own])
    return model


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id, score and predicted for every document.

    Null and empty texts are scored like a text of one unknown word. Without a
    model every text scores 0. Repeated rows are scored alike, each on its own row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        scores = shared.value.scores(texts) if shared.value else np.zeros(len(texts))
        return pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64()),
                                "predicted": pa.array((scores >= 0.5).astype(np.int32))})

    return map_texts(id_and_text(docs), run, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labelled ones outside the held-out share."""
    docs = documents(spark, source_dir)
    model = fit(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out("doc_id", *HOLD).alias("held_out"), "score", "predicted")
