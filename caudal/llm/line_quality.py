"""Which documents to keep, by fixed counts and by the share of content among their lines.

Lines are labelled content or boilerplate by a linear-chain conditional random
field: what a line looks like and what its neighbours are decide together, and
Viterbi decoding finds the best labels of a whole document. The field is trained
on lines of labelled documents: those of good documents are content, those of
bad ones boilerplate unless they look like content.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caudal.llm.common import documents, id_and_text, map_texts
from caudal.llm.learning import fit_logistic, labelled_sample, sigmoid

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 20  # per cent of the words
MIN_CONTENT = 0.5
_LINES = 100  # of a training sequence


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words stand in a window of ``window`` words that the text has at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number = defaultdict(count().__next__)
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    # Numbers for windows of one word, then two, and so on: equal numbers, equal words.
    ranks = codes
    for k in range(1, window):
        values, ranks = np.unique(ranks[:len(codes) - k] * len(codes) + codes[k:], return_inverse=True)
        if len(values) == len(ranks):
            return 0
    twice = np.bincount(ranks)[ranks] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[window:window + n] -= twice
    return int((np.cumsum(edges)[:-1] > 0).sum())


def line_features(lines: list[str]) -> np.ndarray:
    """What each line looks like, every feature between 0 and 1. Blank lines have none."""
    out = np.zeros((len(lines), 10), np.float32)
    earlier = set()
    for i, line in enumerate(lines):
        data = line.encode()
        words = data.split()
        if not words:
            continue
        n = len(words)
        out[i] = (len(data.translate(None, SYMBOLS)) < len(data), (len(data) - len(data.translate(None, SYMBOLS))) / n,
                  line.isupper(), data.count(b"!") / n, data.count(b"|") / n, 1 - len(set(words)) / n,
                  len(data) / n / 20, line in earlier, n < 4, data[-1:] not in b".!?:;\"')")
        earlier.add(line)
    return np.clip(out, 0, 1)


@dataclass(frozen=True)
class LineField:
    """Weights of a line's features for boilerplate (the last is constant) and scores of label changes."""

    weights: tuple[float, ...]
    links: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, lines: list[str]) -> list[int]:
        """The most likely labels of all lines together (Viterbi): 0 content, 1 boilerplate."""
        scores = (line_features(lines) @ np.array(self.weights[:-1]) + self.weights[-1]).tolist()
        (stay0, to1), (to0, stay1) = self.links
        content, boilerplate, back = 0.0, scores[0], []
        for score in scores[1:]:
            from0, from1 = content + stay0 >= boilerplate + to0, boilerplate + stay1 > content + to1
            back.append((0 if from0 else 1, 1 if from1 else 0))
            content, boilerplate = (content + stay0 if from0 else boilerplate + to0,
                                    (boilerplate + stay1 if from1 else content + to1) + score)
        out = [int(boilerplate > content)]
        for before in reversed(back):
            out.append(before[out[-1]])
        return out[::-1]

    def content_share(self, text: str) -> float:
        """Share of a text's non-blank lines, weighed by length, that are content; 0 for a blank text."""
        lines = [line for line in text.split("\n") if line.strip()]
        if not lines:
            return 0.0
        sizes = np.array([len(line) for line in lines])
        return float(sizes[np.array(self.labels(lines)) == 0].sum() / sizes.sum())


#: Without labels to learn from, every line is content.
ALL_CONTENT = LineField((0.0,) * 10 + (-1.0,), ((0.0, 0.0), (0.0, 0.0)))


def train(texts: list[list[str]], good: np.ndarray, steps: int = 150, rate: float = 0.1) -> LineField:
    """Fit the field to the lines of good (1) and bad (0) texts by likelihood."""
    features = [line_features(t) for t in texts]
    x = np.concatenate(features)
    bad = np.repeat(good == 0, [len(f) for f in features])
    y = bad.astype(float)
    for _ in range(3):
        w = fit_logistic(x, y, penalty=1.0)
        y = np.where(bad, sigmoid(x @ w[:-1] + w[-1]) > 0.5, 0.0)
    # Sequences of at most _LINES lines, side by side, so that all advance together.
    bounds = np.concatenate([[0], np.cumsum([len(f) for f in features])])
    cuts = [(s, min(s + _LINES, e)) for a, e in zip(bounds[:-1], bounds[1:]) for s in range(a, e, _LINES)]
    place = np.full((len(cuts), _LINES), -1)
    for i, (s, e) in enumerate(cuts):
        place[i, :e - s] = np.arange(s, e)
    real = place >= 0
    pair = real[:, 1:]
    x = np.column_stack([x, np.ones(len(x))])
    truth = y.astype(int)[place]
    seen = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & pair).sum() for b in (0, 1)] for a in (0, 1)])
    links, squares = np.zeros((2, 2)), [np.full(len(w), 1e-6), np.full((2, 2), 1e-6)]
    for _ in range(steps):
        score = np.zeros((*place.shape, 2))
        score[..., 1] = (x @ w)[place] * real
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, _LINES):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + links, axis=1)
            forward[:, t] = np.where(real[:, t, None], score[:, t] + step, forward[:, t - 1])
        for t in range(_LINES - 2, -1, -1):
            step = np.logaddexp.reduce(links + (score[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        likely = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])[real]
        both = np.exp(forward[:, :-1, :, None] + links + (score + backward)[:, 1:, None, :] - total[:, None, None, None])
        order = place[real]
        slopes = x[order].T @ (likely - y[order]) + w, (both * pair[..., None, None]).sum((0, 1)) - seen + links
        for value, square, slope in zip((w, links), squares, slopes):
            square += slope ** 2
            value -= rate * slope / np.sqrt(square)
    return LineField(tuple(w.tolist()), tuple(map(tuple, links.tolist())))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> LineField:
    """Train on at most ``per_class`` documents of each quality label."""
    texts, good = labelled_sample(docs, labels, "quality", (1, 1), per_class)
    lines = [[line for line in t.split("\n") if line.strip()] for t in texts]
    some = np.array([bool(t) for t in lines], bool)
    if min((good[some] == 0).sum(), (good[some] == 1).sum()) == 0:
        return ALL_CONTENT
    return train([t for t in lines if t], good[some])


def retention(docs: DataFrame, field: LineField) -> DataFrame:
    """The counts, the share of content and the decision for every document.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEATED per cent
    of them in repeated windows. kept: not failed and at least MIN_CONTENT
    content. Null, empty and blank texts fail. Repeated rows are judged alike.
    """
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"

    def judge(text: str) -> tuple:
        data = text.encode()
        words = data.split()
        lines = [line for line in text.split("\n") if line.encode().strip()]
        repeats = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED * len(words)
        share = field.content_share(text)
        return (len(words), len(text) - len(data) + len(data.translate(None, SPACES)),
                len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeats,
                failed, not failed and share >= MIN_CONTENT, share)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = list(zip(*map(judge, batch.column("text").to_pylist()))) or [()] * 8
        return pa.record_batch([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:5]],
                                *[pa.array(c, pa.bool_()) for c in columns[5:7]], pa.array(columns[7], pa.float64())],
                               names=["doc_id", *names, "base_failed", "kept", "content_share"])

    return map_texts(id_and_text(docs), run, "doc_id long, " + ", ".join(f"{n} long" for n in names)
                     + ", base_failed boolean, kept boolean, content_share double")


def document_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """The retention decision for every document."""
    docs = documents(spark, source_dir)
    return retention(docs, fit(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")))
