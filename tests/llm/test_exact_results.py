"""Operators with one right answer, against plain computations on odd and random texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from caudal.llm import byte_bpe, line_quality, packed_tokens, personal_data, simhash
from tests.llm.corpus import ODD, documents, prose

WORD = r"[^\x20\x09-\x0D]+"


def random_texts(alphabet, n, longest=60, seed=4):
    pick = random.Random(seed)
    return ["".join(pick.choice(alphabet) for _ in range(pick.randint(1, longest))) for _ in range(n)]


def test_counts_of_a_text_are_those_of_a_plain_count(spark):
    rows = ODD + list(enumerate(random_texts("ab \n\t|é", 300, 200), 100))
    found = Counter(tuple(r)[:7] for r in line_quality.retention(documents(spark, rows), line_quality.ALL_CONTENT).collect())

    def plain(i, text):
        text = text or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return (i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated), failed)

    assert found == Counter(plain(*row) for row in rows)


def test_viterbi_labels_are_the_best_of_all(monkeypatch):
    from itertools import product

    field = line_quality.LineField(tuple(np.linspace(-2, 2, 10)) + (0.3,), ((0.5, -0.7), (-0.2, 0.9)))
    lines = ["plain words here.", "ALL BIG | ##", "a", "b b b b b", "plain words here.", "end!"]
    scores = line_quality.line_features(lines) @ np.array(field.weights[:-1]) + field.weights[-1]

    def total(labels):
        return sum(s * y for s, y in zip(scores, labels)) + sum(field.links[a][b] for a, b in zip(labels, labels[1:]))

    assert tuple(field.labels(lines)) == max(product((0, 1), repeat=len(lines)), key=total)


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packed_numbers_come_back_from_any_position(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1003, dtype=np.uint64)
    data = packed_tokens.pack(ids, width)
    assert len(data) == -(-1003 // 8) * width
    for start, stop in ((0, 1003), (17, 18), (500, 1001), (3, 3)):
        assert (packed_tokens.unpack(data, width, start, stop) == ids[start:stop]).all()


def test_token_table_holds_the_tokenizers_ids_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(packed_tokens, "BLOCK_TOKENS", 500)
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read()
    rows = ODD + list(enumerate(random_texts("abS' é😀\n\t\x1c.,1s!ßΣ", 300), 100))
    packed_tokens.write_tokens(documents(spark, rows), f"{scratch}/tokens", definition, end_id=1)
    found = sorted(packed_tokens.read_documents(spark, f"{scratch}/tokens").collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_str(definition)
    expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
                for _, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in found] == expected
    assert [r["start"] for r in found] == [0, *np.cumsum([len(e) for e in expected])[:-1]]
    every = np.concatenate(expected)
    assert (packed_tokens.read_range(spark, f"{scratch}/tokens", 400, 1700) == every[400:1700]).all()


def test_encoding_by_words_equals_encoding_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # The last ones hold marks that make one letter with the capital before them.
    texts = [*random_texts("aBz09 .'!-_\n\tsTmlv&ÉßΣ中\u00a0", 3000), "it's. DON'T! <|endoftext|>.", "J\u030c H\u0331. I\u0307x, a\u0338=."]
    found = packed_tokens.WordEncoder(definition).encode(texts)
    assert found == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_fingerprints_and_groups_match_all_pairs(spark):
    base = [prose(s, 40) for s in range(20)]
    rows = ODD + [(100 + i, t + " " + prose(i, k)) for i, t in enumerate(base) for k in range(0, 3)]
    rows += [(1000 + i, t.upper()) for i, t in enumerate(base)]

    def fingerprint(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(WORD, text)
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    found = Counter(tuple(r) for r in simhash.near_duplicates(documents(spark, rows)).collect())
    assert found == Counter((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))


def test_variants_meet_when_memory_forces_smaller_steps(monkeypatch):
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", 500)
    base = np.random.default_rng(1).integers(0, 1 << 63, 6, dtype=np.uint64)
    values = np.unique(np.concatenate([base, base ^ np.uint64(0b1011), base ^ np.uint64(1 << 60)]))
    pairs = np.concatenate([np.empty((0, 2), np.int64), *simhash._collisions(values, np.arange(18), 0, 0, 2)])
    roots = simhash._roots(len(values), pairs)
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    assert ((roots[:, None] == roots) == near).all()


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
            "card": 12 <= len(digits) <= 19 and sum(t - 9 * (t > 9) for t in twice) % 10 == 0,
            "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_spans_match_plain_patterns(spark):
    # Invented addresses and numbers; the card number is a public test number.
    texts = ["😀 a@b.co_x@d.e.f", "1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111 1111 1111 and 41111111111111112", "9" * 30_000,
             "a@b" + ".c" * 20_000, "+1 (017) 555-0113"] + random_texts("12345+.@- ab(é😀\n", 800, 120)
    rows = ODD + list(enumerate(texts, 100))
    for found in personal_data.find_personal_data(documents(spark, rows).where("doc_id >= 100")).collect():
        text = texts[found["doc_id"] - 100]
        spans = sorted((m.start(), r, f"{k}:{m.start()}:{m.end()}") for r, (k, p) in enumerate(PATTERNS.items())
                       for m in re.finditer(p, text) if valid(k, m[0]))
        assert [s for s in found["spans"].split(",") if s.split(":")[0] in PATTERNS] == [s[2] for s in spans] or not spans
        assert found["base_sha256"] == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest()


def test_checksums_and_context_add_kinds_and_masks_hide_them(spark):
    # An invented key and the usual example of a bank account number.
    key = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    rows = [(1, f'token = "{key}" {key}'), (2, "IBAN GB82 WEST 1234 5698 7654 32"), (3, "IBAN GB83 WEST 1234 5698 7654 32"),
            (4, None), (5, "x@y.org!")]
    docs = documents(spark, rows)
    spans = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert spans == {1: "secret:9:49,secret:51:91", 2: "iban:5:32", 3: "", 4: "", 5: "email:0:7"}
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == {
        1: 'token = "[SECRET]" [SECRET]', 2: "IBAN [IBAN]", 3: rows[2][1], 4: None, 5: "[EMAIL]!"}


def test_one_context_word_names_all_keys_of_a_list(spark):
    # Invented keys.
    keys = [hashlib.sha1(bytes([i])).hexdigest() for i in range(4)]
    rows = [(1, "API keys:\n" + "\n".join(f"- {k}" for k in keys)), (2, "API keys: {}, {} and {}; 4. {}".format(*keys)),
            (3, f"token {keys[0]} was used by the build of commit {keys[1]}, {keys[2]}"), (4, " ".join(keys)),
            (5, f"{keys[0][:32]} password {keys[1][:32]} x {keys[2]}")]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(documents(spark, rows)).collect()}
    assert masked == {1: "API keys:" + "\n- [SECRET]" * 4, 2: "API keys: [SECRET], [SECRET] and [SECRET]; 4. [SECRET]",
                      3: rows[2][1].replace(keys[0], "[SECRET]"), 4: rows[3][1],
                      5: f"{keys[0][:32]} password [SECRET] x {keys[2]}"}


def test_word_wise_encoding_equals_encoding_whole_texts(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = ODD + list(enumerate(random_texts("ab' é😀\n\t\x1c\x85　.1s", 500), 100))
    encoded = byte_bpe.encode(documents(spark, rows), ranks)
    found = Counter((r["doc_id"], bytes(r["ids"]), bytes(r["bytes"])) for r in byte_bpe.decode(encoded, ranks).collect())
    assert found == Counter((i, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in rows)
    digests = byte_bpe.round_trip(documents(spark, rows[:1]), ranks).first()
    assert digests["n_tokens"] == 0 and digests["ids_sha256"] == hashlib.sha256(b"").hexdigest()


def test_crc_of_a_documents_tokens_is_that_of_its_bytes(spark):
    row = spark.createDataFrame([(b"\x01\x00\x00\x00",)], "ids binary").selectExpr("crc32(ids) c").first()
    assert row["c"] == zlib.crc32(b"\x01\x00\x00\x00")


def test_encoded_texts_leave_a_block_in_small_batches(monkeypatch):
    monkeypatch.setattr(byte_bpe, "PIECE", 10)
    pick = np.random.default_rng(3)
    ids = [pick.integers(0, 40, n).astype("<u4") for n in pick.integers(1, 4, 50)]
    token = [bytes([65 + i]) * (i % 4 + 1) for i in range(40)]
    ids_of = byte_bpe._Strings(np.arange(50), np.array([len(i) for i in ids]), np.concatenate(ids))
    bytes_of = byte_bpe._Strings(np.arange(40), np.array([len(t) for t in token]), np.frombuffer(b"".join(token), np.uint8))
    sizes = np.array([3, 0, 4, 25, 0, 9, 2, 0])
    numbers = pick.integers(0, 50, sizes.sum())
    batches = list(byte_bpe._texts(pa.array(range(8)), sizes, numbers, ids_of, bytes_of))
    assert all(b.num_rows == 1 or sizes[b["doc_id"].to_numpy()].sum() <= 10 for b in batches) and len(batches) > 3
    words = np.split(numbers, np.cumsum(sizes)[:-1])
    expected = [np.concatenate([ids[0][:0], *(ids[n] for n in w)]) for w in words]
    rows = pa.Table.from_batches(batches).to_pylist()
    assert [r["ids"] for r in rows] == [e.tobytes() for e in expected]
    assert [r["bytes"] for r in rows] == [b"".join(token[i] for i in e) for e in expected]
