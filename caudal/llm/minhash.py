"""Near-duplicate documents by the words they share, found by one-permutation hashing.

A document is the set of its word shingles. One hash function deals the set into
bins, and the smallest hash of each bin is kept; an empty bin takes over the value
of another one, in an order of its own that is the same for all documents. Equal
bands of bins put documents into one bucket. In each bucket one document, the
centre, is compared with the others, so a bucket of n documents gives n - 1
comparisons. The centre is the document that meets most others, which in a group of
edited copies is the text they were made from. Every comparison counts the shingles
of both whole sets.

Where a bucket then still holds documents of different groups, these are told apart by
how they differ from what most documents with their centre have: what edited copies have
from their common source cancels out. Two documents are only similar if they share enough
of these differences, so those that share one of their rarest are compared too. This
loses no similar pair of a bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from caudal.llm.common import documents, id_and_text, map_texts, written
from caudal.llm.components import connected_components
from caudal.llm.filters import bitmap, likely, marked

SHINGLE_WORDS = 5
MIN_PERCENT = 85
#: At a similarity of 0.85 two documents share no bucket in one of 25,000 cases.
BANDS, ROWS = 32, 8
BINS = BANDS * ROWS
#: Comparisons with one centre that are dealt to one task at most.
STAR = 2000
_MIX = np.uint64(0x9FB21C651E98DF25)
#: The order in which each empty bin looks for a value to take over.
_DONORS = np.array([np.random.default_rng(i).permutation(BINS) for i in range(BINS)], np.uint8)


def shingle_set(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words, A-Z in lower case.

    A text with fewer words counts as one run; one without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for j in range(size):
        out = (out ^ codes[j:j + len(out)]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def bands(hashes: np.ndarray) -> np.ndarray:
    """One number for each band of a set's bins; equal numbers mean equal bands."""
    bin_of = (hashes >> np.uint64(56)).astype(np.intp)
    first = np.flatnonzero(np.r_[True, bin_of[1:] != bin_of[:-1]])
    least, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    least[bin_of[first]], filled[bin_of[first]] = hashes[first], True
    empty = np.flatnonzero(~filled)
    least[empty] = least[_DONORS[empty, filled[_DONORS[empty]].argmax(1)]]
    rows = least.reshape(BANDS, ROWS)
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        out = (out ^ rows[:, row]) * _MIX
        out ^= out >> np.uint64(32)
    return out.view(np.int64)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the set, null if it is empty) and the bands of every document."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(t, size) for t in batch.column("text").to_pylist()]
        return pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array(map(len, sets), pa.int64()),
            "node": pa.array([_node(s) for s in sets], pa.int64()),
            "bands": pa.array([bands(s) if len(s) else None for s in sets], pa.list_(pa.int64()))})

    return map_texts(docs, run, "doc_id long, n_shingles long, node long, bands array<long>")


def _node(hashes: np.ndarray) -> int | None:
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).view(np.int64)) if len(hashes) else None


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """node and hashes (the whole set, as bytes) of the documents whose id is in ``wanted``, and of a few others."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(wanted))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        picked = marked(shared.value, batch.column("place").to_numpy())
        batch = batch.filter(pa.array(picked | batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)))
        sets = [s for s in (shingle_set(t, size) for t in batch.column("text").to_pylist()) if len(s)]
        return pa.record_batch({"node": pa.array(map(_node, sets), pa.int64()),
                                "hashes": pa.array([s.tobytes() for s in sets], pa.binary())})

    return (map_texts(docs.withColumn("place", F.xxhash64("doc_id")), run, "node long, hashes binary")
            .dropDuplicates(["node"]))


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the whole sets of a and b as of_a and of_b. Much used centres a are dealt to many tasks."""
    stars = pairs.groupBy("a").agg(F.ceil(F.count("*") / STAR).cast("int").alias("parts"))
    centres = (stars.join(likely(sets, "node", pairs.select("a")).select(F.col("node").alias("a"), F.col("hashes").alias("of_a")), "a")
               .select("a", "of_a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    members = (pairs.join(stars, "a").withColumn("part", F.pmod(F.xxhash64("b"), "parts").cast("int")).drop("parts")
               .join(likely(sets, "node", pairs.select("b")).select(F.col("node").alias("b"), F.col("hashes").alias("of_b")), "b"))
    return members.join(centres, ["a", "part"]).drop("part")


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are similar enough."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = []
        for one, other in zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist()):
            both = np.sort(np.concatenate([np.frombuffer(one, "<u8"), np.frombuffer(other, "<u8")]))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= min_percent * (len(both) - common))
        return batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return map_texts(_with_sets(pairs, sets), run, "a long, b long", text="of_b")


def _buckets(signatures: DataFrame) -> DataFrame:
    """Buckets with several different sets: key, node, n, doc, and met (how many others the node meets in all)."""
    nodes = written(signatures.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")), "nodes")
    dealt = nodes.select("node", "doc", "n", F.explode("bands").alias("key"))
    sizes = written(dealt.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "sizes")
    shared = written(likely(dealt, "key", sizes.select("key")).join(sizes, "key"), "buckets")
    return shared.join(shared.groupBy("node").agg(F.sum("size").alias("met")), "node").drop("size")


def _near(n: str, other: str, min_percent: int) -> Column:
    """Whether two sets of these sizes can be similar enough."""
    return 100 * F.least(n, other) >= min_percent * F.greatest(n, other)


def _differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Each member b of a centre a with the shingles that it has and most members lack, or the other way round."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        differ = [np.setxor1d(np.frombuffer(a, "<i8"), np.frombuffer(b, "<i8"), assume_unique=True)
                  for a, b in zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist())]
        return batch.select(["a", "b", "n", "component"]).append_column("differ", pa.array(differ, pa.list_(pa.int64())))

    # The centre is only a first measure: where most members differ from it, they agree with each other.
    from_centre = written(map_texts(_with_sets(members, sets), run, "a long, b long, n long, component long, differ array<long>",
                                    text="of_b"), "differences")
    usual = (from_centre.select("a", F.explode("differ").alias("shingle")).groupBy("a", "shingle").agg(F.count("*").alias("uses"))
             .join(from_centre.groupBy("a").agg(F.count("*").alias("members")), "a").where("2 * uses > members")
             .groupBy("a").agg(F.collect_list("shingle").alias("usual")))
    both = F.concat(F.array_except("differ", "usual"), F.array_except("usual", "differ"))
    return written(from_centre.join(usual, "a", "left").withColumn("differ", F.coalesce(both, "differ")).drop("usual"), "differences")


def _unmet(left: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that may be similar, of those with one centre that are in different components.

    Let D be the differences of a member and S its whole set. With p = ``min_percent``, two
    members are similar exactly if they share (x + y) / (2 (100 + p)) of D or more, where x is
    (100 + p) |D| - (100 - p) |S| of one and y that of the other. So the member with the
    least x is similar to all with which that sum is not positive (``close``), and stands
    for all pairs of these. Of any other pair at least one is not close. If a member has to share
    t of D, one of its |D| - t + 1 rarest is shared: ``few`` is that number for partners
    that are not close, ``many`` for all.
    """
    members = left.select(F.col("centre.node").alias("a"), F.col("node").alias("b"), "n", "component").distinct()
    differ = _differences(written(members, "members"), sets)
    unit = 2 * (100 + min_percent)
    x = (100 + min_percent) * F.size("differ") - (100 - min_percent) * F.col("n")
    rated = differ.withColumn("x", x)
    rated = rated.join(rated.groupBy("a").agg(F.min(F.struct("x", "b", "component")).alias("least")), "a").select(
        "a", "b", "n", "component", "least", "differ", F.size("differ").alias("size"), (F.col("x") <= -F.col("least.x")).alias("close"),
        (F.size("differ") - F.floor((F.col("x") - F.col("least.x")) / unit)).alias("few"),
        (F.size("differ") + 1 - F.greatest(F.lit(1), F.ceil((F.col("x") + F.col("least.x")) / unit))).alias("many"))
    to_least = rated.where(F.col("close") & (F.col("component") != F.col("least.component"))).select(F.col("least.b").alias("a"), "b")

    each = rated.withColumn("shingle", F.explode("differ")).drop("least", "differ")
    uses = each.groupBy("a", "shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    # Shingles that no other member has come first in the order, and are in no pair.
    of_member = Window.partitionBy("a", "b")
    place = F.col("size") - F.count("*").over(of_member) + F.row_number().over(of_member.orderBy("uses", "shingle"))
    rare = written(each.join(uses, ["a", "shingle"]).withColumn("place", place).where("place <= many")
                   .select("a", "shingle", "b", "n", "component", "close", (F.col("place") <= F.col("few")).alias("early")), "rare")
    one = rare.where("early").select("a", "shingle", *[F.col(c).alias(f"{c}_1") for c in ("b", "n", "component", "close")])
    other = rare.where("NOT close").withColumnsRenamed({"a": "centre", "shingle": "same"})
    sharing = one.join(other, (F.col("a") == F.col("centre")) & (F.col("shingle") == F.col("same"))
                       & (F.col("component_1") != F.col("component")) & _near("n_1", "n", min_percent)
                       & (F.col("close_1") | (F.col("early") & (F.col("b_1") < F.col("b")))))
    return sharing.select(F.col("b_1").alias("a"), "b").unionAll(to_least).distinct()


def similar_sets(docs: DataFrame, signatures: DataFrame, size: int, min_percent: int) -> DataFrame:
    """(node, component) of every set that is linked to a different one."""
    buckets = written(_buckets(signatures), "buckets")
    sets = written(_sets(docs, buckets.select("doc"), size), "sets")
    centres = buckets.groupBy("key").agg(F.max(F.struct("met", "node", "n")).alias("centre"))
    buckets = written(buckets.join(centres, "key").select("key", "node", "n", "centre"), "buckets")
    pairs = buckets.where((F.col("node") != F.col("centre.node")) & _near("n", "centre.n", min_percent)).select(
        F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct()
    links = written(_confirmed(written(pairs, "pairs"), sets, min_percent), "links")
    groups = written(connected_components(links), "groups")
    left = (buckets.where("node <> centre.node").join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    mixed = left.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    unmet = written(_unmet(left.join(mixed.select("key"), "key"), sets, min_percent), "pairs")
    rest = written(_confirmed(unmet, sets, min_percent), "links")
    return groups if rest.isEmpty() else written(connected_components(links.unionAll(rest)), "groups")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if they share at least ``min_percent`` of the shingles
    that either has. component_id is the smallest doc_id reachable over links,
    and ``kept`` marks the document that bears it. Null texts and texts without words are
    linked with nothing. A null doc_id never names a group that has another; alone,
    it names itself and is kept. Repeated rows stay repeated, and so do equal ids.
    """
    docs = id_and_text(docs)
    signatures = written(_signatures(docs, shingle_words), "signatures")
    groups = similar_sets(docs, signatures, shingle_words, min_percent)
    nodes = signatures.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc"))
    named = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc").alias("least"))
    of_node = named.join(least, "component").select("node", "least")
    out = signatures.drop("bands").join(of_node, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of all documents that share 85 in 100 of their 5-word shingles."""
    return near_duplicates(documents(spark, source_dir))
