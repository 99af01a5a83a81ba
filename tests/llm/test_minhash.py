"""Near-duplicates by shared shingles against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from caudal.llm import minhash
from tests.llm.corpus import ODD, documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def plain(rows):
    """Every row with the size of its set and the smallest id reachable over links, from all pairs."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 85 * len(one | sets[j]):
                root[top(i)] = top(j)
    members = {}
    for i, (doc_id, _) in enumerate(rows):
        members.setdefault(top(i), []).append(doc_id)
    least = {k: min((i for i in v if i is not None), default=None) for k, v in members.items()}
    return Counter((doc_id, len(s), doc_id if not s else least[top(i)], doc_id == (doc_id if not s else least[top(i)]))
                   for i, ((doc_id, _), s) in enumerate(zip(rows, sets)))


def edited(text, places, seed):
    """The text with single words replaced at some places."""
    words, pick = text.split(), random.Random(seed)
    for at in pick.sample(range(len(words)), places):
        words[at] = f"new{pick.random()}"
    return " ".join(words)


def test_groups_are_those_of_all_pairs(spark):
    rows = list(ODD)
    for family in range(25):
        text = prose(100 + family, 60 + 20 * family)
        # The text comes last, so the smallest id is not the one that is linked to all.
        copies = [edited(text, 1 + c % (2 + family // 4), c) for c in range(12)] + [text, text.upper()]
        rows += [(1000 * (family + 1) + i, t) for i, t in enumerate(copies)]
    found = Counter(map(tuple, minhash.near_duplicates(documents(spark, rows)).collect()))
    assert found == plain(rows)


def test_a_chain_of_edits_is_one_group(spark):
    text, rows = prose(5, 200), []
    for i in range(30):
        rows.append((i, text))
        text = edited(text, 2, i)
    assert {r.component_id for r in minhash.near_duplicates(documents(spark, rows)).collect()} == {0}


def test_no_documents_give_no_rows(spark):
    assert minhash.near_duplicates(documents(spark, [])).count() == 0


def test_a_centre_that_is_like_no_other_hides_no_link(spark):
    text = prose(7, 200)
    docs = documents(spark, [(1, text), (2, edited(text, 1, 0)), (3, prose(8, 200)), (4, prose(9, 200))])
    # One bucket holds the two copies and document 3, which meets most others and so becomes its centre.
    buckets = F.when(F.col("doc_id") == 3, F.array(F.lit(1), F.lit(2))).when(F.col("doc_id") == 4, F.array(F.lit(2)))
    signatures = minhash._signatures(docs, 5).withColumn("bands", buckets.otherwise(F.array(F.lit(1))).cast("array<long>"))
    found = minhash.similar_sets(docs, signatures, 5, 85).collect()
    nodes = {r.node for r in signatures.where("doc_id < 3").collect()}
    assert {r.node for r in found} == nodes and len({r.component for r in found}) == 1


def test_edited_copies_unlike_their_source_give_few_comparisons(spark, monkeypatch):
    compared, made = minhash._confirmed, []
    monkeypatch.setattr(minhash, "_confirmed", lambda pairs, *rest: made.append(pairs.count()) or compared(pairs, *rest))
    source, n = prose(11, 150), 300
    rows = [(0, source), *((i, edited(source, 4 + i % 5, i)) for i in range(1, n))]
    # Some copies are edited once more: each is like one other copy and unlike the source.
    rows += [(n + i, edited(rows[20 * i + 4][1], 1, n + i)) for i in range(10)]
    docs = documents(spark, rows)
    # All documents share a bucket, so that every similar pair has to be found.
    signatures = minhash._signatures(docs, 5).withColumn("bands", F.array(F.lit(1)).cast("array<long>"))
    name = {r.node: r.doc_id for r in signatures.collect()}
    found = {}
    for r in minhash.similar_sets(docs, signatures, 5, 85).collect():
        found.setdefault(r.component, set()).add(name[r.node])
    expected = {}
    for (doc_id, _, component, _), _ in plain(rows).items():
        expected.setdefault(component, set()).add(doc_id)
    assert sorted(map(sorted, found.values())) == sorted(sorted(v) for v in expected.values() if len(v) > 1)
    assert sum(made) <= 6 * len(rows)
