"""Benchmark passages in documents, found by greedy string tiling.

The longest run of words that a document shares with a benchmark item is
marked, then the longest among the rest, until nothing of the minimum length is
left. The marked share of the item decides, so a passage whose sentences were
reordered is caught as well as a plain copy. Runs start from seeds: windows of
the minimum length whose rolling (Karp-Rabin) hashes agree, confirmed word by word.

The benchmark is a stated set of queries. It is taken in blocks of bounded
size, and each block travels to all tasks and meets every document there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caudal.llm.common import documents, id_and_text, map_texts, words
from caudal.workers import ship_package

MIN_MATCH = 5
MIN_COVERAGE = 0.8
BLOCK_WORDS = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _rolling(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of ``length`` word codes."""
    n = len(codes) - length + 1
    out = np.zeros(max(n, 0), np.uint64)
    for j in range(length):
        out = out * _BASE + codes[j:j + len(out)].astype(np.uint64)
    return out


class PassageIndex:
    """The seeds of one block of benchmark items, and the tiling of texts against them."""

    def __init__(self, items: list[tuple[int, str]], min_match: int = MIN_MATCH):
        self.min_match = min_match
        lengths = [len(words(t)) for _, t in items]
        #: Items too short for a seed must stand in a text as a whole: their own length is the seed's.
        self.short = [PassageIndex([item for item, n in zip(items, lengths) if n == size], size)
                      for size in sorted({n for n in lengths if 0 < n < min_match})]
        split = [(i, words(t)) for i, t in items]
        split = [(i, w) for i, w in split if len(w) >= min_match]
        self.vocabulary = {w: k + 1 for k, w in enumerate(sorted({w for _, ws in split for w in ws}))}
        self.ids = [i for i, _ in split]
        self.codes = [np.array([self.vocabulary[w] for w in ws], np.int32) for _, ws in split]
        hashes = [_rolling(c, min_match) for c in self.codes]
        seeds = np.concatenate([np.empty(0, np.uint64), *hashes])
        owner = np.repeat(np.arange(len(split)), [len(h) for h in hashes]).astype(np.int64)
        place = np.concatenate([np.empty(0, np.int64), *[np.arange(len(h)) for h in hashes]])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner, self.place = seeds[order], owner[order], place[order]

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """(text number, item number, rows of text position and item position) of all shared seeds."""
        split = [words(t) for t in texts]
        k, lengths = self.min_match, np.array([len(w) + 1 for w in split], np.int64)
        if not len(self.seeds) or not len(split):
            return
        # One array holds all texts; code 0 is a word that no item has, and ends each text.
        codes = np.zeros(int(lengths.sum()), np.int32)
        starts = np.cumsum(lengths) - lengths
        for at, w in zip(starts, split):
            codes[at:at + len(w)] = np.fromiter(map(self.vocabulary.get, w, repeat(0)), np.int32, len(w))
        known = np.concatenate([[0], np.cumsum(codes > 0)])
        windows = np.flatnonzero(known[k:] - known[:-k] == k)
        hashes = np.zeros(len(windows), np.uint64)
        for j in range(k):
            hashes = hashes * _BASE + codes[windows + j].astype(np.uint64)
        left, right = np.searchsorted(self.seeds, hashes, "left"), np.searchsorted(self.seeds, hashes, "right")
        found = np.flatnonzero(right > left)
        text_of = np.searchsorted(starts, windows[found], "right") - 1
        for t in np.unique(text_of):
            own = found[text_of == t]
            count = right[own] - left[own]
            seed = np.repeat(left[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = np.repeat(windows[own], count)
            for item in np.unique(self.owner[seed]):
                mine = self.owner[seed] == item
                a, b = at[mine], self.place[seed[mine]]
                same = np.all([codes[a + j] == self.codes[item][b + j] for j in range(k)], axis=0)
                if same.any():
                    yield int(t), int(item), np.stack([a[same] - starts[t], b[same]], 1)

    def tiles(self, seeds: np.ndarray) -> list[tuple[int, int, int]]:
        """Greedy tiles (text position, item position, length) made from the shared seeds of one text and item."""
        order = np.lexsort((seeds[:, 1], seeds[:, 0] - seeds[:, 1]))
        at, diagonal = seeds[order, 1], (seeds[:, 0] - seeds[:, 1])[order]
        breaks = np.flatnonzero((np.diff(diagonal) != 0) | (np.diff(at) != 1)) + 1
        first, last = np.r_[0, breaks], np.r_[breaks, len(at)] - 1
        heap = [(-int(at[e] - at[s] + self.min_match), int(at[s] + diagonal[s]), int(at[s])) for s, e in zip(first, last)]
        heapq.heapify(heap)
        in_text, in_item, out = set(), set(), []
        while heap:
            size, a, b = heapq.heappop(heap)
            free, start = [], None
            for j in range(-size + 1):
                if j < -size and a + j not in in_text and b + j not in in_item:
                    start = j if start is None else start
                elif start is not None:
                    free.append((start, j - start))
                    start = None
            if free == [(0, -size)]:
                out.append((a, b, -size))
                in_text.update(range(a, a - size))
                in_item.update(range(b, b - size))
            else:
                # Partly marked by a longer tile: what is left competes again by its own length.
                for s, n in free:
                    if n >= self.min_match:
                        heapq.heappush(heap, (-n, a + s, b + s))
        return out

    def covered(self, texts: list[str], min_coverage: float) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, item id, words of the item, words marked, tiles) wherever the coverage suffices."""
        for index in self.short:
            yield from index.covered(texts, min_coverage)
        for t, item, seeds in self.matches(texts):
            size = len(self.codes[item])
            if len(np.unique((seeds[:, 1][:, None] + np.arange(self.min_match)).ravel())) < min_coverage * size:
                continue  # even without the rule against overlaps too little of the item is shared
            tiles = self.tiles(seeds)
            marked = sum(n for _, _, n in tiles)
            if marked >= min_coverage * size:
                yield t, self.ids[item], size, marked, len(tiles)


def passage_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                   min_match: int = MIN_MATCH) -> Iterable[PassageIndex]:
    """Indexes over all items in blocks of about BLOCK_WORDS words, so that each has a bounded size."""
    block, size = [], 0
    for row in id_and_text(benchmark, id_col, text_col).distinct().toLocalIterator():
        n = row["text"].count(" ") + 1
        if block and size + n > BLOCK_WORDS:
            yield PassageIndex(block, min_match)
            block, size = [], 0
        block.append((row["doc_id"], row["text"]))
        size += n
    if block:
        yield PassageIndex(block, min_match)


def leaked_passages(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE,
                    min_match: int = MIN_MATCH) -> DataFrame:
    """A row for each document and benchmark item it covers to at least ``min_coverage``.

    Columns: doc_id, item_id, item_words, covered_words, n_tiles, coverage.
    Items with fewer than ``min_match`` words match where they stand as a whole;
    null and empty texts cover nothing. A repeated row gives repeated results,
    repeated benchmark rows count once.
    """
    schema = "doc_id long, item_id long, item_words int, covered_words int, n_tiles int, coverage double"

    def against(index: PassageIndex) -> DataFrame:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = batch.column("doc_id")
            found = list(index.covered(batch.column("text").to_pylist(), min_coverage))
            columns = list(zip(*found)) or [()] * 5
            return pa.record_batch({
                "doc_id": pa.array([ids[t].as_py() for t in columns[0]], pa.int64()),
                "item_id": pa.array(columns[1], pa.int64()),
                "item_words": pa.array(columns[2], pa.int32()), "covered_words": pa.array(columns[3], pa.int32()),
                "n_tiles": pa.array(columns[4], pa.int32()),
                "coverage": pa.array([m / n for n, m in zip(columns[2], columns[3])], pa.float64())})

        return map_texts(id_and_text(docs), run, schema)

    result = None
    for index in passage_blocks(benchmark, min_match=min_match):
        found = against(index)
        result = found if result is None else result.unionAll(found)
    return result if result is not None else docs.sparkSession.createDataFrame([], schema)


def covers_passage(spark: SparkSession, benchmark: DataFrame, text: str = "text",
                   min_coverage: float = MIN_COVERAGE) -> Column:
    """A condition on column ``text``: it covers some benchmark item to at least ``min_coverage``."""
    ship_package(spark)

    def against(index: PassageIndex) -> Column:
        @F.pandas_udf("boolean")
        def covers(texts: pd.Series) -> pd.Series:
            out = np.zeros(len(texts), bool)
            for at in range(0, len(texts), 500):
                for found in index.covered(texts.iloc[at:at + 500].fillna("").tolist(), min_coverage):
                    out[at + found[0]] = True
            return pd.Series(out)

        return covers(F.col(f"`{text}`"))

    condition = F.lit(False)
    for index in passage_blocks(benchmark):
        condition = condition | against(index)
    return condition


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages found in any document."""
    return leaked_passages(documents(spark, source_dir),
                           spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet"))
