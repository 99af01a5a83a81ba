"""Join-key normalisation: remove spaces, decompose accents and drop the marks.

``normalize_key`` deletes U+0020 spaces, applies canonical decomposition (NFD)
and drops nonspacing marks (category Mn); case and every other character are
kept. Spark has no NFD function, so the JVM expression uses ``translate`` with
a table derived from :mod:`unicodedata`: every code point whose decomposition,
stripped of marks, is one character (or nothing) is mapped to it. A final
``\\p{Mn}`` removal drops marks that were already separate. Some code points
(Hangul syllables and a few others) become several characters. Keys that hold
one are taken apart, and each such character is put together from one table for
each place of its decomposition.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column, functions as F


def normalize_text(s: str | None) -> str | None:
    """Python statement of the rule, from which the tables are made."""
    if s is None:
        return None
    s = s.replace(" ", "")
    return "".join(ch for ch in unicodedata.normalize("NFD", s)
                   if unicodedata.category(ch) != "Mn")


@functools.lru_cache(maxsize=1)
def _translation_table() -> tuple[str, str, str]:
    """(matching, replacement, multi) derived from the Unicode database.

    ``matching`` lists code points mapped to one character, followed by those
    deleted outright; ``replacement`` holds the single characters, so that
    ``translate`` deletes the tail of ``matching``. ``multi`` lists the code
    points this table cannot express.
    """
    single_src, single_dst, deleted, multi = [], [], [], []
    # Canonical decompositions end at the CJK compatibility supplement (U+2FA1D).
    for cp in range(0x30000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if 0xAC00 <= cp <= 0xD7A3:
            # Hangul syllables decompose algorithmically into two or three jamo.
            multi.append(ch)
            continue
        mapping = unicodedata.decomposition(ch)
        if not mapping or mapping.startswith("<"):
            # No canonical decomposition: NFD leaves the character as it is.
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        stripped = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if stripped == ch:
            continue
        if len(stripped) == 1:
            single_src.append(ch)
            single_dst.append(stripped)
        elif not stripped:
            deleted.append(ch)
        else:
            multi.append(ch)
    return "".join(single_src + deleted), "".join(single_dst), "".join(multi)


@functools.lru_cache(maxsize=1)
def _place_tables() -> list[tuple[str, str]]:
    """For each place of a longer decomposition, the ``translate`` arguments that give its character or nothing."""
    _, _, multi = _translation_table()
    parts = {ch: normalize_text(ch) for ch in multi}
    tables = []
    for k in range(max(map(len, parts.values()))):
        longer = [ch for ch in multi if len(parts[ch]) > k]
        shorter = [ch for ch in multi if len(parts[ch]) <= k]
        tables.append(("".join(longer + shorter), "".join(parts[ch][k] for ch in longer)))
    return tables


def normalize_key(col: Column | str) -> Column:
    """JVM-side key normalisation; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    matching, replacement, multi = _translation_table()
    no_spaces = F.replace(c, F.lit(" "), F.lit(""))
    folded = F.translate(no_spaces, matching, replacement)
    several = "[\uac00-\ud7a3" + "".join(ch for ch in multi if not "\uac00" <= ch <= "\ud7a3") + "]"

    def apart(ch: Column) -> Column:
        return F.when(ch.rlike(several), F.concat(*[F.translate(ch, *t) for t in _place_tables()])).otherwise(ch)

    whole = F.when(folded.rlike(several), F.array_join(F.transform(F.split(folded, ""), apart), "")).otherwise(folded)
    return F.regexp_replace(whole, r"\p{Mn}", "")
