"""Byte-level BPE over a corpus: every distinct word is encoded once, wherever it stands.

Texts are cut into words, each with the space before it. Tasks number the words of
a block of texts, and keep a text as the list of its word numbers, by position.
The distinct words of all blocks are dealt out by their hash, so that each is
encoded in one place, and its ids return to the blocks that asked. There each
text is put together again from the ids of its words. Only distinct words and
packed word numbers are shuffled: a frequent word crosses the network once per
block, not once per occurrence.

Decoding looks up the bytes of each id in the vocabulary, whose size is fixed.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.llm.common import documents, id_and_text, map_texts, slices, tokenizer_file
from caudal.workers import ship_package

#: How the vocabulary's texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A match of the pattern never spans a single space between two signs, so texts can be cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")
BLOCK_BYTES = 24 << 20
#: Words or tokens that are looked up at once; so many words a batch of results holds, unless one text has more.
PIECE = 1 << 16
#: Stored text for each group of distinct words, and how many groups there are at most where Spark cannot tell the size.
BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 20
_BLOCKS = "block long, bucket int, doc_ids array<long>, sizes array<int>, numbers binary, words binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(values: np.ndarray) -> bytes:
    """Compress unsigned 32-bit numbers, their low bytes first, then the next bytes, and so on."""
    planes = np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _pack_words(words: list[bytes]) -> bytes:
    lengths = np.fromiter(map(len, words), np.uint32, len(words))
    return zstandard.ZstdCompressor(level=3).compress(
        np.array([len(words)], "<u4").tobytes() + lengths.astype("<u4").tobytes() + b"".join(words))


def _lengths_and_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The length of each packed word, and the bytes of all words in a row."""
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    n = int(data[:4].view("<u4")[0])
    return data[4:4 + 4 * n].view("<u4"), data[4 + 4 * n:]


def _unpack_words(data: bytes) -> list[bytes]:
    lengths, joined = _lengths_and_bytes(data)
    ends, joined = np.cumsum(lengths, dtype=np.int64).tolist(), joined.tobytes()
    return [joined[s:e] for s, e in zip([0, *ends[:-1]], ends)]


class _Strings:
    """Runs of values (token ids or bytes) by number, in one array instead of an object for each."""

    def __init__(self, numbers: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> None:
        self.values, size = values, int(numbers.max()) + 1 if len(numbers) else 0
        self.lengths, self.starts = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.lengths[numbers] = lengths
        self.starts[numbers] = np.cumsum(lengths, dtype=np.int64) - lengths

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """The runs of some numbers one after another. Numbers beyond the last known one raise IndexError."""
        out = [self.values[:0]]
        for at in range(0, len(numbers), PIECE):
            some = numbers[at:at + PIECE]
            lengths = self.lengths[some]
            ends = np.cumsum(lengths)
            out.append(self.values[np.arange(ends[-1]) + np.repeat(self.starts[some] - ends + lengths, lengths)])
        return np.concatenate(out)


def _binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column from the values of all its rows, given the number of values in each row."""
    offsets = (np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _texts(doc_ids: pa.Array, sizes: np.ndarray, numbers: np.ndarray, ids_of: _Strings,
           bytes_of: _Strings | None) -> Iterator[pa.RecordBatch]:
    """The ids of a block's texts, given their words' numbers, and with ``bytes_of`` what the ids stand for."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        # As many texts as have PIECE words together, or one.
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + PIECE, "right")) - 1)
        some = numbers[ends[start]:ends[end]]
        tokens = np.concatenate([[0], np.cumsum(ids_of.lengths[some])])[ends[start:end + 1] - ends[start]]
        ids = ids_of.joined(some)
        columns = {"doc_id": doc_ids.slice(start, end - start), "ids": _binaries(ids, np.diff(tokens))}
        if bytes_of:
            total = np.concatenate([[0], np.cumsum(bytes_of.lengths[ids])])[tokens]
            columns["bytes"] = _binaries(bytes_of.joined(ids), np.diff(total))
        yield pa.record_batch(columns)
        start = end


class _Block:
    """Texts cut into words, as numbers of a dictionary of their own."""

    def __init__(self) -> None:
        self.number: dict = defaultdict(count().__next__)
        self.ids, self.sizes, self.numbers, self.bytes = [], [], [], 0
        self.content = xxhash.xxh64()

    def add(self, doc_id: int | None, text: str) -> None:
        first, *rest = _CUT.split(text)
        # The first word has no space before it; a tuple keeps it apart from the same word elsewhere.
        numbers = np.fromiter(map(self.number.__getitem__, rest), np.uint32, len(rest))
        if first:
            numbers = np.concatenate([[np.uint32(self.number[(first,)])], numbers])
        self.ids.append(doc_id)
        self.sizes.append(len(numbers))
        self.numbers.append(numbers)
        self.bytes += len(text) + 16
        self.content.update(text + "\n")

    def rows(self, place: str, buckets: int) -> pa.RecordBatch:
        # Named by place and content: a block that a retry cuts otherwise meets no dictionary, never a wrong one.
        self.content.update(place)
        block = self.content.intdigest() >> 1
        words = [w[0].encode() if isinstance(w, tuple) else b" " + w.encode() for w in self.number]
        self.number.clear()
        bucket_of = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int32, len(words))
        order = np.argsort(bucket_of, kind="stable")
        used, starts = np.unique(bucket_of[order], return_index=True)
        groups = np.split(order, starts[1:]) if len(used) else []
        n = len(groups)
        return pa.record_batch({
            "block": pa.array([block] * (n + 1), pa.int64()),
            "bucket": pa.array([-1, *used.tolist()], pa.int32()),
            "doc_ids": pa.array([self.ids] + [None] * n, pa.list_(pa.int64())),
            "sizes": pa.array([self.sizes] + [None] * n, pa.list_(pa.int32())),
            "numbers": pa.array([_pack(np.concatenate(self.numbers)), *map(_pack, groups)], pa.binary()),
            "words": pa.array([None, *[_pack_words([words[i] for i in g.tolist()]) for g in groups]], pa.binary())})


def _bytes(ids: bytes, token: dict[int, bytes]) -> bytes:
    """What packed ids stand for, by a table of each token's bytes."""
    return b"".join(map(token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit numbers) of every document, without special tokens.

    The ids are those of encoding each whole text at once. Null and empty texts
    have no ids. Repeated rows stay repeated. With ``decoded`` there is a column
    bytes too, decoded from the ids where they are put together.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = id_and_text(docs)
    size = int(str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    # More texts hold more distinct words, so their groups grow in number, not in size.
    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), min(size // BUCKET_BYTES, MAX_BUCKETS))
    vocabulary = spark.sparkContext.broadcast(ranks)
    result = pa.schema({"doc_id": pa.int64(), "ids": pa.binary()} | ({"bytes": pa.binary()} if decoded else {}))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, serial, block = TaskContext.get().partitionId(), 0, _Block()
        for piece in slices(batches):
            for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                block.add(doc_id, text)
                if block.bytes >= BLOCK_BYTES:
                    yield block.rows(f"{part}/{serial}", buckets)
                    serial, block = serial + 1, _Block()
        if block.ids:
            yield block.rows(f"{part}/{serial}", buckets)

    def encode_words(key: tuple, table: pa.Table) -> pa.Table:
        encoding = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=vocabulary.value, special_tokens={})
        known: dict[bytes, bytes] = {}
        replies = []
        for data in table.column("words"):
            words = _unpack_words(data.as_py())
            for w in words:
                if w not in known:
                    known[w] = np.array(encoding.encode_ordinary(w.decode()), "<u4").tobytes()
            replies.append(_pack_words([known[w] for w in words]))
        return pa.table({"block": table.column("block"), "numbers": table.column("numbers"),
                         "ids": pa.array(replies, pa.binary())})

    def assemble(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        # Workers keep what earlier groups took unless it is given back.
        pa.default_memory_pool().release_unused()
        texts = texts.filter(pc.equal(texts.column("bucket"), -1)).select(["doc_ids", "sizes", "numbers"])
        numbers = [_unpack(n.as_py()) for n in replies.column("numbers")]
        lengths, ids = zip(*(_lengths_and_bytes(i.as_py()) for i in replies.column("ids"))) if numbers else ((), ())
        del replies
        none = np.empty(0, "<u4")
        ids_of = _Strings(np.concatenate([none, *numbers]), np.concatenate([none, *lengths]) // 4,
                          np.concatenate([none, *(i.view("<u4") for i in ids)]))
        del numbers, lengths, ids
        bytes_of = None
        if decoded:
            tokens, ranks = list(vocabulary.value), np.fromiter(vocabulary.value.values(), np.int64)
            bytes_of = _Strings(ranks, np.fromiter(map(len, tokens), np.int64), np.frombuffer(b"".join(tokens), np.uint8))
        # Every piece travels as a batch of its own, so that neither side holds the results of a whole block twice.
        return pa.Table.from_batches(
            (batch for doc_ids, sizes, packed in zip(*texts.columns)
             for batch in _texts(doc_ids.values, sizes.values.to_numpy(), _unpack(packed.as_py()), ids_of, bytes_of)),
            result)

    # One shuffle carries the blocks; both their words and their texts are read from it.
    blocks = docs.mapInArrow(cut, _BLOCKS).repartition("block")

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.greater_equal(batch.column("bucket"), 0)).select(
                ["block", "bucket", "numbers", "words"])

    replies = (blocks.mapInArrow(asked, "block long, bucket int, numbers binary, words binary").groupBy("bucket")
               .applyInArrow(encode_words, "block long, numbers binary, ids binary"))
    return (blocks.groupBy("block").cogroup(replies.groupBy("block"))
            .applyInArrow(assemble, "doc_id long, ids binary" + ", bytes binary" * decoded))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, ids and bytes: the bytes that each row's ids stand for. Unknown ids raise KeyError."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = [_bytes(i, vocabulary.value) for i in batch.column("ids").to_pylist()]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "ids": batch.column("ids"),
                                "bytes": pa.array(out, pa.binary())})

    return map_texts(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, bytes binary", text="ids")


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Every document's ids, their number, and digests of the ids and of the bytes decoded from them."""
    return encode(docs, ranks, decoded=True).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias(
        "ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"), "ids")


def document_tokens(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Every document encoded and decoded with the 50k vocabulary in the tokenizer folder."""
    return round_trip(documents(spark, source_dir), read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", folder))).drop("ids")
