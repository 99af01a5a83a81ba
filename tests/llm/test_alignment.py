"""Token alignment against a plain computation over whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from caudal.llm import token_alignment
from tests.llm.corpus import ODD, documents, prose


def plain(rows, folder):
    """Counts and groups of every row, from the tokens of its whole text."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    bytes_a = {i: token for token, i in token_alignment.byte_level_ranks(os.path.join(folder, "byte_bpe_50k.json")).items()}
    bytes_b = token_alignment.piece_bytes(second)
    found, held = [], Counter()
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        data = (" " + text).encode() if text else b""
        if b"".join(bytes_a[i] for i in a) != data or b"".join(bytes_b[i] for i in b) != data:
            a, b = [], []
        byte_a = [k for k, i in enumerate(a) for _ in bytes_a[i]]
        byte_b = [k for k, i in enumerate(b) for _ in bytes_b[i]]
        links = [(a[x], b[y]) for x, y in sorted(set(zip(byte_a, byte_b)))]
        held.update(set(links))
        groups, start = [], (0, 0)
        for k in range(len(byte_a)):
            last = k + 1 == len(byte_a)
            if last or (byte_a[k + 1] != byte_a[k] and byte_b[k + 1] != byte_b[k]):
                end = byte_a[k] + 1, byte_b[k] + 1
                groups.append(",".join(map(str, a[start[0]:end[0]])) + "|" + ",".join(map(str, b[start[1]:end[1]])))
                start = end
        found.append((doc_id, len(a), len(b), groups, links))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return Counter((i, n_a, n_b, len(groups), len(links), sum(held[p] == best[p[0]] for p in links),
                    sum(held[p] for p in links), ";".join(groups)) for i, n_a, n_b, groups, links in found)


def test_alignment_is_that_of_whole_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    pick = random.Random(5)
    signs = "ab  \n\t.,'é😀ßà1290<|endoftext|> 　中文́▁s</s>\x00"
    texts = ["".join(pick.choice(signs) for _ in range(pick.randint(1, 60))) for _ in range(300)]
    texts += ["<|endoftext|> and <s> stay text", " leading", "trailing ", "a  b   c", "it's we'll don't", "\r\n\r\n x", "aaaa" * 40]
    rows = ODD + list(enumerate(texts + [prose(i) for i in range(20)], 100))
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    ranks = token_alignment.byte_level_ranks(os.path.join(folder, "byte_bpe_50k.json"))
    expected = plain(rows, folder)
    assert Counter(map(tuple, token_alignment.align(documents(spark, rows), ranks, model).collect())) == expected


def test_no_documents_give_no_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        found = token_alignment.align(documents(spark, []), {b" ": 0}, file.read())
    assert found.count() == 0
