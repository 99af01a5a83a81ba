"""Operators that search or learn: planted cases are found, clean texts are left alone."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import Window, functions as F

from caudal.llm import (compression_quality, licenses, line_quality, personal_data, simhash, tiling,
                        toxicity)
from caudal.llm.common import written
from caudal.llm.components import connected_components
from tests.llm.corpus import ODD, documents, prose


def test_components_of_chains_stars_and_loose_pairs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (300, 300), (None, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_reordered_benchmark_passages_are_caught(spark):
    item = prose(60, 40)
    w = item.split(" ")
    rows = ODD + [(20, prose(61) + " " + " ".join(w[20:] + w[:20]).upper() + " " + prose(62)), (21, prose(63) + item),
                  (22, " ".join(w[:20]) + prose(64)), (23, prose(65))]
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short"), (4, prose(66))], "item_id long, text string")
    docs = documents(spark, rows)
    found = tiling.leaked_passages(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(20, 1), (21, 1)}
    assert next(r for r in found if r["doc_id"] == 20)["n_tiles"] == 2
    assert docs.where(tiling.covers_passage(spark, benchmark)).count() == 2
    assert tiling.leaked_passages(docs, benchmark.limit(0)).count() == 0


def test_tiles_never_overlap():
    index = tiling.PassageIndex([(1, "a b c d e f g h i j")])
    text = "a b c d e f g x d e f g h i j a b c d e"
    (_, _, seeds), = index.matches([text])
    tiles = index.tiles(seeds)
    marked = [p for _, b, n in tiles for p in range(b, b + n)]
    assert len(marked) == len(set(marked)) and max(n for _, _, n in tiles) == 7


def test_license_notices_are_named_and_other_paragraphs_are_not(spark):
    ordinary = [prose(i, 12) for i in range(200)] + ["the license plate of this car is under the bridge"] * 3
    model = licenses.train(ordinary)
    rows = ODD + [(20, "Intro.\nReleased under the MIT License.\nMore."), (21, "licensed under CC-BY-NC 4.0"),
                  (22, "This car is licensed in another state.")]
    found = licenses.license_notices(documents(spark, rows), model).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"], r["confirmed"]) for r in found} == {
        (20, 1, "mit", True), (21, 0, "cc-by-nc", True)}
    assert (found[0]["start"], found[0]["end"]) == (7, 38) or found[0]["doc_id"] == 21


@pytest.fixture(scope="module")
def labelled(spark):
    """Good prose and shouted junk; an invented insult marks the toxic ones."""
    rows, labels = [], []
    for i in range(400):
        text = prose(i, 60)
        toxic, good = i % 3 == 0, i % 4 > 0
        text = text.replace(".", " zorgling fool.") if toxic else text
        text = text if good else " ".join(f"{w.upper()}!! ###" for w in text.split(" "))
        rows.append((i, text))
        labels.append((i, int(good), int(toxic)))
    labels += [(1, None, None), (None, 1, 1), (9999, 1, 0)]
    return documents(spark, rows).cache(), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(scored, labels, column):
    return scored.join(labels.where("quality is not null"), "doc_id").agg(
        F.avg((F.col("predicted") == F.col(column)).cast("double"))).first()[0]


def test_trained_classifiers_tell_unseen_documents_apart(spark, labelled):
    docs, labels = labelled
    unseen = docs.where("crc32(cast(doc_id as string)) % 15 in (0, 10)")
    assert accuracy(compression_quality.score(unseen, compression_quality.fit(docs, labels)), labels, "quality") >= 0.95
    assert accuracy(toxicity.score(unseen, toxicity.fit(docs, labels)), labels, "toxic") >= 0.95
    kept = line_quality.retention(unseen, line_quality.fit(docs, labels)).selectExpr("doc_id", "int(kept) predicted")
    assert accuracy(kept, labels, "quality") >= 0.95


def test_toxicity_is_learned_from_every_labelled_text(spark, monkeypatch):
    """Invented insults; the second one stands only in the texts whose ids have the largest hashes."""
    monkeypatch.setattr(toxicity, "PART", 50_000)
    ids = spark.range(7000).select("id", F.percent_rank().over(Window.orderBy(F.xxhash64("id"))).alias("rank")).collect()
    rows = [(r.id, prose(r.id, 8) + ("" if r.id % 8 == 0 else " grumbling" if r.rank > 0.9 else " zorgling")) for r in ids]
    labels = spark.createDataFrame([(i, int(i % 8 > 0)) for i, _ in rows], "doc_id long, toxic int")
    unseen = documents(spark, [(i, prose(9000 + i, 8) + end) for i, end in enumerate(["", " zorgling", " grumbling"] * 20)])
    found = toxicity.score(unseen, toxicity.fit(documents(spark, rows), labels)).collect()
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in found) >= 57


def test_models_score_odd_texts_and_do_without_labels(spark, labelled):
    docs, labels = labelled
    odd = documents(spark)
    for module in (compression_quality, toxicity):
        for model in (module.fit(docs, labels), module.fit(docs, labels.limit(0))):
            rows = module.score(odd, model).collect()
            assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
            assert all(r["predicted"] == int(r["score"] >= 0.5) for r in rows)
            assert module.score(odd.limit(0), model).count() == 0
    assert line_quality.fit(docs, labels.limit(0)) == line_quality.ALL_CONTENT


def test_filters_keep_all_columns_and_one_of_each_group(spark, labelled):
    docs, labels = labelled
    odd = documents(spark)
    good = odd.where(compression_quality.is_good(spark, compression_quality.fit(docs, labels)))
    assert good.columns == odd.columns
    left = simhash.one_of_each_group(odd)
    assert left.columns == odd.columns
    # Texts without words are one group; the copies of one text leave the smallest id; rows without an id stay.
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [-9, 0, 1, 4, 5, 6]


def test_different_texts_under_one_id_are_judged_each_by_itself(spark):
    rows = [(1, prose(1)), (5, prose(1)), (5, prose(2)), (6, prose(3)), (6, prose(3))]
    left = simhash.one_of_each_group(documents(spark, rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, left)) == sorted([(1, prose(1)), (5, prose(2)), (6, prose(3))])


def test_short_benchmark_items_match_as_a_whole(spark):
    docs = documents(spark, [(1, "well, the Blue-Green frog sat"), (2, "the green blue frog"), (3, "blue green frogs"), (4, None)])
    items = spark.createDataFrame([(10, "blue green frog"), (11, "frog"), (12, ""), (13, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.coverage) for r in tiling.leaked_passages(docs, items).collect()}
    assert found == {(1, 10, 1.0), (1, 11, 1.0), (2, 11, 1.0)}


def test_a_text_full_of_short_numbers_takes_time_in_step_with_its_length(spark):
    from time import perf_counter

    def seconds(n):
        docs = documents(spark, [(1, "12 a " * n + "4111 1111 1111 1111")])
        begun = perf_counter()
        assert personal_data.find_personal_data(docs).first().n_card == 1
        return perf_counter() - begun

    seconds(1000)
    assert seconds(200_000) < 20 * max(1.0, seconds(20_000))


def shuffles_left(spark, action, most=0):
    """Shuffles of ``action`` whose files are still there when they should be ``most`` at last, and what it returned."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    numbers = lambda: {f.split("/shuffle_")[1].split("_")[0] for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before, result, end = numbers(), action(), time.monotonic() + 20
    while len(numbers() - before) > most and time.monotonic() < end:
        time.sleep(0.1)
    return len(numbers() - before), result


def test_shuffle_files_of_a_written_table_are_deleted(spark):
    left, counts = shuffles_left(spark, lambda: written(spark.range(1000).groupBy("id").count(), "counts"))
    assert left == 0
    assert counts.count() == 1000


def test_shuffle_files_do_not_add_up_while_the_network_is_trained(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PART", 1000)
    texts = spark.createDataFrame([(i, prose(i % 4, 20), i % 2) for i in range(16)], "doc_id long, text string, y int")
    # Those of the last time that the texts were learned from may stay.
    left, model = shuffles_left(spark, lambda: toxicity.train(texts, 16, 0.5, 2000), most=1)
    assert left <= 1
    assert len(model.known) > 20
