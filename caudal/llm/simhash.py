"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints at distance 2r have a point between them within r bits of
each. Every distinct fingerprint therefore stands for all its variants within
r flipped bits, and equal variants reveal all pairs. Sending thousands of
variants per fingerprint would swamp the shuffle, so a fingerprint is sent once
to each variant prefix it can reach, and the task of a prefix generates the
variants below it. Fingerprints that share a variant are all within 2r bits of
each other, so linking them to the smallest one loses no connection.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.llm.common import documents, id_and_text, map_texts, written
from caudal.llm.components import connected_components
from caudal.llm.filters import bitmap, marked
from caudal.workers import ship_package

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Variants generated in memory at once.
VARIANTS_AT_ONCE = 1 << 21


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    k = min(shingle_words, len(words))
    digest, counts, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(words) - k + 1
    starts = [0, *ends]
    for at in range(0, total, 1 << 16):
        to = min(total, at + (1 << 16))
        hashes = np.array([digest(joined[s:e - 1], SEED) for s, e in zip(starts[at:to], ends[at + k - 1:to + k - 1])],
                          dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every document."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], dtype=np.uint64)
        return pa.record_batch({"doc_id": batch.column("doc_id"), "fp": pa.array(values.view(np.int64))})

    return map_texts(id_and_text(docs), run, "doc_id long, fp long")


def _flips(bits: int, radius: int) -> np.ndarray:
    """All numbers of ``bits`` bits with at most ``radius`` of them set."""
    return np.array([sum(1 << i for i in c) for r in range(min(radius, bits) + 1) for c in combinations(range(bits), r)],
                    dtype=np.uint64)


def _collisions(fps: np.ndarray, index: np.ndarray, prefix: int, bits: int, radius: int) -> list[np.ndarray]:
    """Pairs (member, smallest member) of positions in ``fps`` that share a variant starting with ``prefix``.

    ``index`` are the positions whose own first ``bits`` bits are within
    ``radius`` of the prefix. Too many variants for memory are halved by the next bit.
    """
    low = 64 - bits
    off = np.bitwise_count((fps[index] >> np.uint64(low)) ^ np.uint64(prefix)) if bits else np.zeros(len(index), np.uint8)
    index, off = index[off <= radius], off[off <= radius]
    masks = [_flips(low, radius - d) for d in range(radius + 1)]
    if sum(int((off == d).sum()) * len(m) for d, m in enumerate(masks)) > VARIANTS_AT_ONCE and bits < 60:
        return [pair for bit in (0, 1) for pair in _collisions(fps, index, 2 * prefix + bit, bits + 1, radius)]
    tail = np.uint64((1 << low) - 1)
    parts = [(index[off == d], m) for d, m in enumerate(masks)]
    variants = np.concatenate([((fps[i] & tail)[:, None] ^ m).ravel() for i, m in parts])
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return []
    hit = shared[np.minimum(np.searchsorted(shared, variants), len(shared) - 1)] == variants
    members = np.concatenate([np.repeat(i, len(m)) for i, m in parts])[hit]
    variants = variants[hit]
    order = np.lexsort((members, variants))
    members, variants = members[order], variants[order]
    first = np.r_[True, variants[1:] != variants[:-1]]
    least = members[np.maximum.accumulate(np.where(first, np.arange(len(members)), 0))]
    return [np.unique(np.stack([members, least], 1)[members != least], axis=0)]


def _roots(n: int, pairs: np.ndarray) -> np.ndarray:
    """The smallest position connected to each of ``n`` positions."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        new = root.copy()
        np.minimum.at(new, pairs[:, 0], low)
        np.minimum.at(new, pairs[:, 1], low)
        np.minimum.at(new, root[pairs[:, 0]], low)
        np.minimum.at(new, root[pairs[:, 1]], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links(fps: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (a, b) that connect all fingerprints (distinct longs in column fp) within ``max_distance`` bits.

    Edges join a fingerprint to one it is connected with, so there are at most
    as many per prefix as fingerprints, however large a group is.
    ``max_distance`` must be even: a point halfway then exists for every pair.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even and not negative")
    spark, radius = fps.sparkSession, max_distance // 2
    ship_package(spark)
    variants = fps.count() * len(_flips(64, radius))
    bits = max(6, min(24, int(np.ceil(np.log2(max(1, variants / VARIANTS_AT_ONCE))))))
    reach = F.array(*[F.lit(int(m)) for m in _flips(bits, radius)])
    sent = fps.select("fp", F.explode(F.transform(reach, lambda m: F.shiftrightunsigned("fp", 64 - bits).bitwiseXOR(m)))
                      .alias("prefix"))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        values = np.unique(table.column("fp").to_numpy().view(np.uint64))
        found = _collisions(values, np.arange(len(values)), key[0].as_py(), bits, radius)
        pairs = np.concatenate([np.empty((0, 2), np.int64), *found])
        near = np.bitwise_count(values[pairs[:, 0]] ^ values[pairs[:, 1]]) <= max_distance
        root = _roots(len(values), pairs[near])
        moved = np.flatnonzero(root != np.arange(len(values)))
        return pa.table({"a": values[moved].view(np.int64), "b": values[root[moved]].view(np.int64)})

    return sent.groupBy("prefix").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; component_id is the smallest doc_id reachable over
    such links. Texts without words, null ones included, share fingerprint zero
    and are linked like any others. A null doc_id never names a component that
    has another. Repeated rows stay repeated.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    reached = connected_components(links(classes.select("fp"), max_distance))
    joined = classes.join(reached, classes["fp"] == reached["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    named = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = joined.join(named, "component").select(F.col("fp").alias("print"), "component_id")
    return (prints.join(of_print, prints["fp"] == of_print["print"])
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group left.

    All columns stay as they are. Of rows equal in id and fingerprint one stays, so
    different texts under one id are judged each by itself. Rows without an id cannot be told
    apart and all stay.

    Only rows whose id may have to go are shuffled. A filter of fixed size finds them;
    should a corpus outgrow it, more rows are shuffled and the result is the same.
    """
    spark = docs.sparkSession
    groups = written(near_duplicates(docs, shingle_words, max_distance), "groups").where("doc_id IS NOT NULL")
    key = [F.col("doc_id").alias("id"), F.conv("fingerprint", 16, -10).cast("long").alias("print")]
    dropped = groups.where("doc_id <> component_id").select(*key).distinct()
    repeated = groups.where("doc_id = component_id").groupBy(*key).count().where("count > 1").select("id")
    bits = spark.sparkContext.broadcast(bitmap(dropped.select("id").unionAll(repeated)))

    @F.pandas_udf("boolean")
    def may_go(hashes: pd.Series) -> pd.Series:
        return pd.Series(marked(bits.value, hashes.to_numpy()))

    @F.pandas_udf("long")
    def print_of(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts.fillna("")], np.uint64)
        return pd.Series(values.view(np.int64))

    doubtful = F.col("doc_id").isNotNull() & may_go(F.xxhash64(F.col("doc_id").cast("long")))
    told = docs.withColumn("_doubtful", doubtful)
    judged = told.where("_doubtful").withColumn("_print", print_of(F.col("text").cast("string")))
    # The merge hint keeps the dropped ids, whose number grows with the corpus, from being broadcast.
    left = judged.join(dropped.hint("merge"), (judged["doc_id"] == dropped["id"]) & (judged["_print"] == dropped["print"]),
                       "left_anti").dropDuplicates(["doc_id", "_print"])
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return told.where("NOT _doubtful").select(columns).unionAll(left.select(columns))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(documents(spark, source_dir))
