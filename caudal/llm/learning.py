"""Labelled samples and small models shared by the trained text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from caudal.llm.common import id_and_text


def held_out(doc_id: str, modulus: int, remainder: int) -> Column:
    """True for documents that no model may learn from: crc32 of the id's text, by remainder."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % modulus == remainder, F.lit(False))


def known_labels(labels: DataFrame, label: str, hold: tuple[int, int]) -> DataFrame:
    """doc_id and y (0 or 1) of all documents that may be learned from.

    ``hold`` is the (modulus, remainder) of the ids left out. Ids with a null or
    contradictory label are left out too.
    """
    return (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("y"))
            .where(F.col("doc_id").isNotNull() & F.col("y").isin(0, 1) & ~held_out("doc_id", *hold))
            .groupBy("doc_id").agg(F.min("y").alias("y"), F.max("y").alias("other")).where("y = other").drop("other"))


def labelled_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, text and y of the documents in ``known``, one row for each id."""
    return (id_and_text(docs).join(known, "doc_id").groupBy("doc_id").agg(F.min(F.struct("text", "y")).alias("r"))
            .select("doc_id", "r.*"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, hold: tuple[int, int],
                    per_class: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels to learn from: at most ``per_class`` documents of each class.

    The sample is picked by a hash of the id, so a rerun learns from the same
    documents; its bound makes the id table small enough to broadcast and the
    texts small enough for the Spark driver.
    """
    known = known_labels(labels, label, hold)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [known.where(F.col("y") == y).orderBy(*order).limit(per_class) for y in (0, 1)]
    rows = labelled_texts(docs, F.broadcast(picked[0].unionAll(picked[1]))).toArrow()
    rows = rows.take(np.argsort([hash_id(i) for i in rows["doc_id"].to_pylist()], kind="stable"))
    return rows["text"].to_pylist(), rows["y"].to_numpy().astype(np.int64)


def positive_share(labels: DataFrame, label: str, hold: tuple[int, int]) -> float:
    """Share of label 1 among all documents to learn from, kept off 0 and 1 by one document of each class."""
    row = (labels.where(F.col(label).isin(0, 1) & ~held_out("doc_id", *hold))
           .agg(F.count("*").alias("n"), F.coalesce(F.sum(label), F.lit(0)).alias("ones")).first())
    return (row["ones"] + 1) / (row["n"] + 2)


def hash_id(i: int) -> int:
    """A fixed scrambling of an id, to order a sample independently of its ids."""
    return (int(i) * 0x9E3779B97F4A7C15 + 0x7F4A7C15) & 0xFFFFFFFFFFFFFFFF


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30.0, 30.0)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, balanced: bool = True,
                 steps: int = 50) -> np.ndarray:
    """Weights (the last is the intercept) of a ridge logistic regression, by Newton's method.

    ``balanced`` gives both classes the same total weight.
    """
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y) if balanced else 1.0
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (share * (p - y)) + ridge * w
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        w -= np.clip(step, -5.0, 5.0)
        if np.abs(step).max() < 1e-8:
            break
    return w
