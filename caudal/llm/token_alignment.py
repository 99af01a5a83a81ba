"""How the tokens of two tokenizers line up over a corpus, and which tokens stand for each other.

Both tokenizers start a new token at a single space between two other signs, so texts
are cut there, and each distinct word of a block of texts is aligned once. Most groups
pair one token with the one of the same bytes: a table made beforehand names it, and
the documents with such a pair are counted in one vector as long as the vocabulary.
Only other pairs are shuffled, once for each block that has them, and return there
with their counts over the whole corpus.
"""

from __future__ import annotations

import json
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.llm.byte_bpe import _CUT, SPLIT_PATTERN
from caudal.llm.common import documents, id_and_text, slices, tokenizer_file, written
from caudal.workers import ship_package

BLOCK_BYTES = 8 << 20
#: Words whose alignment a worker remembers.
REMEMBERED = 150_000
_BLOCKS = ("block long, doc_ids array<long>, sizes array<int>, numbers binary, groups binary, counts binary, "
           "links binary, pairs binary, others array<long>, documents array<int>, exact array<int>, exact_documents array<int>")
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE definition (JSON) as bytes, with their ids; special tokens are left out."""
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    special = {token["content"] for token in definition.get("added_tokens", []) if token.get("special")}
    # Printable bytes stand for themselves, the others for the signs from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    return {bytes(map(byte_of.__getitem__, token)): rank for token, rank in definition["model"]["vocab"].items()
            if token not in special}


def piece_bytes(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes each piece of a sentencepiece model stands for."""
    return [bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i)
            else processor.id_to_piece(i).replace("▁", " ").encode() for i in range(processor.get_piece_size())]


class Aligner:
    """Aligns words, each with the space before it, by both tokenizers."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.first = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = {rank: token for token, rank in ranks.items()}
        self.bytes_b = piece_bytes(self.second)
        same = {token: i for i, token in reversed(list(enumerate(self.bytes_b))) if not self.second.is_control(i)}
        same |= {token: i for i, token in enumerate(self.bytes_b) if self.second.is_byte(i) and token not in same}
        #: For each token of the first tokenizer the one of the same bytes, or -1.
        self.same = np.full(max(ranks.values()) + 1, -1, np.int64)
        for token, rank in ranks.items():
            self.same[rank] = same.get(token, -1)
        self.known: dict[str, tuple | None] = {}

    def learn(self, words: list[str]) -> None:
        """Align the words that are not known yet; None marks those whose bytes a tokenizer changes."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        for word, b in zip(new, self.second.encode(new, num_threads=1) if new else []):
            a, data = self.first.encode_ordinary(" " + word), b" " + word.encode()
            whole = b"".join(map(self.bytes_b.__getitem__, b)) == data
            self.known[word] = self._align(a, b) if whole else None

    def _align(self, a: list[int], b: list[int]) -> tuple[str, int, int, int, bytes]:
        """Groups as text, the number of tokens of each kind and of groups, and the links (a << 32 | b, 8 bytes each)."""
        i = j = start_a = start_b = 0
        end_a, end_b = len(self.bytes_a[a[0]]), len(self.bytes_b[b[0]])
        groups, links = [], []
        while True:
            links.append(a[i] << 32 | b[j])
            both = end_a == end_b
            if both:
                groups.append(",".join(map(str, a[start_a:i + 1])) + "|" + ",".join(map(str, b[start_b:j + 1])))
                start_a, start_b = i + 1, j + 1
                if start_a == len(a):
                    return ";".join(groups), len(a), len(b), len(groups), struct.pack(f"<{len(links)}q", *links)
            if both or end_a < end_b:
                i += 1
                next_a = len(self.bytes_a[a[i]])
            else:
                next_a = 0
            if both or end_b < end_a:
                j += 1
                end_b += len(self.bytes_b[b[j]])
            end_a += next_a


@lru_cache(maxsize=1)
def _aligner(vocabulary: tuple) -> Aligner:
    return Aligner(dict(vocabulary[0]), vocabulary[1])


def _pack(values: np.ndarray | bytes) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(values if isinstance(values, bytes) else values.tobytes())


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class _Block:
    """Texts as numbers of distinct words, which are aligned once the block is full."""

    def __init__(self) -> None:
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.ids: list[int | None] = []
        self.texts: list[np.ndarray] = []
        self.bytes = 0

    def add(self, doc_id: int | None, text: str) -> None:
        words = _CUT.split(text) if text else []
        self.ids.append(doc_id)
        self.texts.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
        self.bytes += len(text) + 16

    def row(self, name: str, aligner: Aligner, exact: np.ndarray) -> pa.RecordBatch:
        """The block as a row. Pairs of tokens with the same bytes are counted in ``exact``."""
        aligner.learn(list(self.number))
        words = [aligner.known[w] for w in self.number]
        changed = np.array([w is None for w in words], bool)
        words = [w or ("", 0, 0, 0, b"") for w in words]
        texts = [t[:0] if changed[t].any() else t for t in self.texts]
        size = np.array([len(w[4]) // 8 for w in words], np.int64)
        start = np.cumsum(size) - size
        pairs, links = np.unique(np.frombuffer(b"".join(w[4] for w in words), "<i8"), return_inverse=True)
        held = np.zeros(len(pairs), np.int64)
        for text in texts:
            used = np.unique(text)
            held[np.unique(links[_ranges(start[used], size[used])])] += 1
        same = aligner.same[pairs >> 32] == (pairs & 0xFFFFFFFF)
        exact[pairs[same] >> 32] += held[same]
        other = ~same & (held > 0)
        return pa.record_batch([pa.array([v], f) for v, f in [
            (xxhash.xxh3_64_intdigest(name) >> 1, pa.int64()), (self.ids, pa.list_(pa.int64())),
            ([len(t) for t in texts], pa.list_(pa.int32())), (_pack(np.concatenate(texts)), pa.binary()),
            (_pack("\n".join(w[0] for w in words).encode()), pa.binary()),
            (_pack(np.array([(w[1], w[2], w[3], len(w[4]) // 8) for w in words], np.int32)), pa.binary()),
            (_pack(links.astype(np.int32)), pa.binary()), (_pack(pairs), pa.binary()),
            (pairs[other], pa.list_(pa.int64())), (held[other], pa.list_(pa.int32())),
            (None, pa.list_(pa.int32())), (None, pa.list_(pa.int32()))]], names=[c.split()[0] for c in _BLOCKS.split(", ")])


def align(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """How the tokens of each document line up: doc_id, counts and groups.

    The first tokenizer (A) is a byte-level BPE given by ``ranks`` and reads the text
    after a space; the second (B) is a sentencepiece ``model`` that adds the space
    itself. Where a token of each ends at the same byte, a group ends: groups lists them as
    ``a1,a2|b1;a3|b2``. A link is a pair of tokens whose bytes overlap. n_best counts
    the links whose pair occurs in as many documents as any pair of the same A token;
    count_sum adds up those numbers of documents over all links.

    Null and empty texts, and texts whose bytes a tokenizer changes, have no tokens:
    all counts are 0 and groups is empty. Repeated rows stay repeated and count each time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast((tuple(ranks.items()), model))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner, part, serial, block = _aligner(vocabulary.value), TaskContext.get().partitionId(), 0, _Block()
        exact = np.zeros(len(aligner.same), np.int64)
        for piece in slices(batches):
            for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                block.add(doc_id, text)
                if block.bytes >= BLOCK_BYTES:
                    yield block.row(f"{part}/{serial}", aligner, exact)
                    serial, block = serial + 1, _Block()
        if block.ids:
            last = block.row(f"{part}/{serial}", aligner, exact)
            used = np.flatnonzero(exact)
            yield last.set_column(10, "exact", pa.array([used], pa.list_(pa.int32()))).set_column(
                11, "exact_documents", pa.array([exact[used]], pa.list_(pa.int32())))
        elif exact.any():
            used = np.flatnonzero(exact)
            yield _Block().row("", aligner, exact).set_column(0, "block", pa.nulls(1, pa.int64())).set_column(
                10, "exact", pa.array([used], pa.list_(pa.int32()))).set_column(
                11, "exact_documents", pa.array([exact[used]], pa.list_(pa.int32())))

    blocks = written(id_and_text(docs).mapInArrow(cut, _BLOCKS), "blocks")
    pairs = written(blocks.select(F.explode(F.arrays_zip("others", "documents")).alias("p"))
                    .groupBy(F.col("p.others").alias("pair")).agg(F.sum("p.documents").alias("n")), "pairs")
    # Both answers have at most one row for each token of the vocabulary.
    exact = (blocks.select(F.explode(F.arrays_zip("exact", "exact_documents")).alias("p"))
             .groupBy(F.col("p.exact").alias("a")).agg(F.sum("p.exact_documents").alias("n")).toArrow())
    most = pairs.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("n")).toArrow()
    same_count, best = np.zeros((2, max(ranks.values()) + 1), np.int64)
    same_count[exact["a"].to_numpy()] = exact["n"].to_numpy()
    best[most["a"].to_numpy()] = most["n"].to_numpy()
    totals = spark.sparkContext.broadcast((same_count, np.maximum(best, same_count)))

    def assemble(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        same_count, best = totals.value
        answered, n = replies["pair"].to_numpy(), replies["n"].to_numpy()
        order = np.argsort(answered)
        answered, n = answered[order], n[order]
        out = []
        for row in texts.to_pylist():
            pairs = _unpack(row["pairs"], "<i8")
            if len(answered):
                at = np.minimum(np.searchsorted(answered, pairs), len(answered) - 1)
                held = np.where(answered[at] == pairs, n[at], same_count[pairs >> 32])
            else:
                held = same_count[pairs >> 32]
            counts = _unpack(row["counts"], "<i4").reshape(-1, 4).astype(np.int64)
            of_word = np.repeat(np.arange(len(counts)), counts[:, 3])
            links = _unpack(row["links"], "<i4")
            is_best, total = np.zeros((2, len(counts)), np.int64)
            np.add.at(is_best, of_word, (held == best[pairs >> 32])[links])
            np.add.at(total, of_word, held[links])
            table = np.column_stack([counts, is_best, total])
            groups = _unpack(row["groups"], "u1").tobytes().decode().split("\n")
            numbers, ends = _unpack(row["numbers"], "<i4"), np.cumsum(row["sizes"])
            texts_of = [numbers[e - s:e] for s, e in zip(row["sizes"], ends.tolist())]
            sums = np.array([table[t].sum(0) for t in texts_of], np.int64).reshape(-1, 6)
            out.append(pa.table({
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                **{c: sums[:, i] for i, c in enumerate(("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))},
                "groups": pa.array([";".join(map(groups.__getitem__, t.tolist())) for t in texts_of], pa.string())}))
        return pa.concat_tables(out)

    asked = blocks.where("block IS NOT NULL").select(F.col("block").alias("asker"), F.explode("others").alias("pair"))
    texts = blocks.where("block IS NOT NULL").drop("others", "documents", "exact", "exact_documents")
    return (texts.groupBy("block").cogroup(asked.join(pairs, "pair").groupBy("asker"))
            .applyInArrow(assemble, _ALIGNED))


def document_alignment(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """The 50k byte-level vocabulary aligned with the 32k pieces over all documents, groups as a digest."""
    with open(tokenizer_file("piece_bpe_32k.model", folder), "rb") as file:
        model = file.read()
    aligned = align(documents(spark, source_dir), byte_level_ranks(tokenizer_file("byte_bpe_50k.json", folder)), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
