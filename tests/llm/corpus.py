"""Small invented texts for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, component_id string, kept int"


def prose(seed: int, n: int = 120) -> str:
    """Made-up sentences of n words."""
    pick = random.Random(seed)
    words = ["".join(pick.choice(("ba", "ti", "ro", "mel", "sun", "ka")) for _ in range(pick.randint(1, 4))) for _ in range(n)]
    return " ".join(words) + "."


#: Null and empty texts, marks and letters outside ASCII, a long text, a null id and a repeated row.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, "é😀 ß\x85x\x1cy  z"), (6, "long text " * 20_000),
       (None, prose(1)), (7, prose(2)), (7, prose(2)), (8, prose(2)), (-9, prose(2))]


def documents(spark, rows=ODD):
    """Rows of (id, text) with the other columns of a corpus, some named like results."""
    return spark.createDataFrame([(i, t, None, None, None, 0.5, "x", 1) for i, t in rows], SCHEMA)
