"""Token ids of a corpus in as few bits as the vocabulary needs, readable at any position.

A token table is a folder with two Parquet tables. ``blocks`` holds whole
documents in ascending id order: their ids, sizes and tokens, each token in the
same number of bits. ``index`` says for each block how many tokens precede it in
the corpus. Any range of tokens is thus found by its position, and unpacked with
a few array operations, without reading what lies before it.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from caudal.llm.common import documents, id_and_text, slices, tokenizer_file
from caudal.sources.zones import shared_dir
from caudal.workers import ship_package

BLOCK_TOKENS = 1 << 20
#: Words whose ids a worker remembers between tasks, about 200 MB of them.
REMEMBERED = 1_200_000
_BLOCKS = "part int, block int, width int, n_tokens long, doc_ids array<long>, sizes array<long>, packed binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` (1 to 32) bits each, the lowest bits first. Eight ids fill ``width`` bytes."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.ravel()[:len(ids)] = ids
    out = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for k in range(-(-(width + shift) // 8)):
            out[:, byte + k] |= ((value >> np.uint64(8 * k)) & np.uint64(255)).astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of packed data, as unsigned 32-bit numbers."""
    stored = np.frombuffer(data, np.uint8)
    if width == 16:
        return stored.view("<u2")[start:stop].astype("<u4")
    bit = np.arange(start, stop, dtype=np.int64) * width
    byte, shift = bit >> 3, (bit & 7).astype(np.uint64)
    value = np.zeros(len(bit), np.uint64)
    for k in range(-(-(width + 7) // 8)):
        value |= stored[np.minimum(byte + k, len(stored) - 1)].astype(np.uint64) << np.uint64(8 * k)
    return ((value >> shift) & np.uint64((1 << width) - 1)).astype("<u4")


class WordEncoder:
    """Ids of texts by a tokenizer that drops white space and case, one word at a time.

    White space always ends a token of such a tokenizer, so a text's ids are its
    words' ids. So does the step from a letter or digit to other signs: signs that
    end a word are taken as a word of their own, and more words are alike.
    """

    SIGNS_AT_END = re.compile(rb"([a-z0-9])([!-/:-@\[-`{-~]++)(?!\S)")
    #: Begins the marks that change what a capital letter before them becomes, such as a caron after J.
    MARK = b"\xcc"

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def _words(self, text: str) -> list[bytes]:
        data = text.encode()
        return self.SIGNS_AT_END.sub(rb"\1 \2", data if self.MARK in data else data.lower()).split()

    def _learn(self, words: Iterable[bytes]) -> None:
        others = []
        for word in words:
            if word.isalpha() and word.islower():
                # Plain letters need no normalising or splitting.
                ids = [token.id for token in self.model.tokenize(word.decode())]
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                others.append(word)
        texts = [word.decode() for word in others]
        for word, found in zip(others, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.known[word] = struct.pack(f"<{len(found.ids)}I", *found.ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self._words(t) for t in texts]
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every document, append ``end_id`` to each, and write the token table to the new folder ``path``.

    ``definition`` is the content of a tokenizer file whose tokens end at white
    space. Null and empty texts consist of the end id. Documents with equal or
    null ids all stay, null ids first, equal ids in the order of their texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)
    from tokenizers import Tokenizer

    width = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id, 1).bit_length()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        doc_ids, encoded, size, block = [], [], 0, 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            values = part, block, width, len(ids), doc_ids, [len(e) // 4 for e in encoded], pack(ids, width)
            kinds = pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            names = "part", "block", "width", "n_tokens", "doc_ids", "sizes", "packed"
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        for piece in slices(batches):
            for doc_id, ids in zip(piece.column("doc_id").to_pylist(), encoder.encode(piece.column("text").to_pylist())):
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_TOKENS:
                    yield row()
                    doc_ids, encoded, size, block = [], [], 0, block + 1
        if doc_ids:
            yield row()

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, _BLOCKS).write.option("compression", "zstd").parquet(f"{path}/blocks")
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks").select("part", "block", "n_tokens")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per written part, so the running total over all of them is short.
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    (blocks.join(before, "part").select("part", "block", (F.col("before") + within).alias("start"), "n_tokens")
     .write.parquet(f"{path}/index"))


def _located(spark: SparkSession, path: str) -> DataFrame:
    index = spark.read.schema("part int, block int, start long, n_tokens long").parquet(f"{path}/index")
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    return blocks.drop("n_tokens").join(index, ["part", "block"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it) and ids (little-endian unsigned 32-bit) per document."""
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, sizes, packed, width, start = (batch.column(c)[row] for c in
                                                        ("doc_ids", "sizes", "packed", "width", "start"))
                sizes = np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(sizes)
                ids = unpack(packed.as_py(), width.as_py(), 0, int(ends[-1])).tobytes()
                yield pa.record_batch({
                    "doc_id": pa.array(doc_ids.as_py(), pa.int64()), "start": pa.array(start.as_py() + ends - sizes),
                    "ids": pa.array([ids[4 * s:4 * e] for s, e in zip(ends - sizes, ends)], pa.binary())})

    return (_located(spark, path).select("doc_ids", "sizes", "packed", "width", "start")
            .mapInArrow(run, "doc_id long, start long, ids binary"))


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """The tokens at corpus positions ``start`` to ``stop``; only the blocks that hold them are unpacked."""
    rows = (_located(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))
            .select("start", "n_tokens", "width", "packed").orderBy("start").collect())
    parts = [unpack(r.packed, r.width, max(0, start - r.start), min(r.n_tokens, stop - r.start)) for r in rows]
    return np.concatenate([np.empty(0, np.uint32), *parts])


def document_token_table(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write all documents as a token table, with id 1 after each, and describe each as read back."""
    with open(tokenizer_file("word_bpe_49k.json", folder)) as file:
        definition = file.read()
    path = f"{shared_dir(spark)}/caudal-llm/tokens-{uuid.uuid4().hex}"
    write_tokens(documents(spark, source_dir), path, definition, end_id=1)
    return read_documents(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                              F.crc32("ids").alias("ids_crc32"))
