"""Personal data in texts, found with Spark's own functions only.

Regular expressions propose spans, checksums confirm them (Luhn for cards,
mod 97 for bank accounts), and words nearby adjust a score that decides about
the kinds no pattern can settle alone. Positions come from cutting a text at
the matches of a pattern: the lengths of the parts and of the matches add up to
each match's start. Everything is a column expression on the document's row, so
nothing is shuffled.

The quantifiers are possessive where the next character cannot belong to the
repeated class. They match the same text as greedy ones, without the
backtracking that overflows the stack on long runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caudal.llm.common import documents, id_and_text

WITHIN = 40
THRESHOLD = 0.5
#: What stands between the items of a list: marks, white space, short numbers, "and" or "or".
BETWEEN_ITEMS = r"^(?:[^\p{L}\p{N}]|(?<![\p{L}\p{N}])(?:and|or|[0-9]{1,3})(?![\p{L}\p{N}]))*+$"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a pattern without which no match exists; it is cheap to test.
    ``prior`` is the score of a confirmed match; ``boost`` is added if a word
    of ``context`` stands up to WITHIN characters before it, or before the first
    of the matches it is listed with.
    """

    name: str
    pattern: str
    needs: str
    prior: float = 1.0
    context: str = ""
    boost: float = 0.0


#: Base kinds in their order of output, then the kinds that checks and context add.
KINDS = (
    Kind("email", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)", r"[0-9]\.[0-9]"),
    # Only whole runs of digits that can be a card: a text full of short numbers has no matches to go through.
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])", r"[0-9](?:[\x20-]?[0-9]){11}"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}",
         0.7, r"(?i)\b(iban|account|konto|cuenta|compte)\b", 0.3),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Fa-f0-9]{32,128}(?![A-Za-z0-9])", r"[A-Fa-f0-9]{32}",
         0.2, r"(?i)(token|secret|password|passwd|api[_ -]?key|access[_ -]?key)", 0.6),
)
BASE = tuple(k.name for k in KINDS[:4])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """Whether an international bank account number leaves 1 on division by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, sign: Column) -> Column:
        value = F.when(sign.between("0", "9"), F.ascii(sign) - 48).otherwise(F.ascii(sign) - 55)
        return F.when(value < 10, (rest * 10 + value) % 97).otherwise((rest * 100 + value) % 97)

    signs = F.filter(F.split(moved, ""), lambda s: s != "")
    return F.aggregate(signs, F.lit(0), step) == 1


def _confirmed(kind: str, match: Column) -> Column:
    """Whether a proposed match passes its kind's checks."""
    digits = _digits(match)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: (F.length(F.regexp_replace(part, "^0+", "")) <= 3)
                        & (F.coalesce(F.substring(F.regexp_replace(part, "^0+", ""), 1, 3).try_cast("int"), F.lit(0))
                           <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _mod_97(match)
    return F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    """Array of confirmed matches of one kind: start, rank, end, kind and score, by start."""
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    parts = F.split(text, kind.pattern, -1)
    rank = [k.name for k in KINDS].index(kind.name)

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["part"])
        end = start + F.length(pair["match"])
        before, named = F.lit(""), F.lit(False)
        if kind.context:
            before = F.right(F.concat(done["before"], pair["part"]), F.lit(WITHIN))
            named = before.rlike(kind.context) | (done["named"] & pair["part"].rlike(BETWEEN_ITEMS))
            before = F.right(F.concat(before, pair["match"]), F.lit(WITHIN))
        return F.struct(end.alias("at"), before.alias("before"), named.alias("named"), F.array_append(
            done["found"], F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"),
                                    named.alias("named"))).alias("found"))

    none = F.array().cast("array<struct<start:int,end:int,match:string,named:boolean>>")
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("named"), none.alias("found"))
    pairs = F.filter(F.arrays_zip(parts.alias("part"), matches.alias("match")), lambda p: p["match"].isNotNull())
    placed = F.aggregate(pairs, first, step, lambda done: done["found"])
    good = F.filter(placed, lambda m: _confirmed(kind.name, m["match"]))
    scored = F.transform(good, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind.name).alias("kind"),
        (F.lit(kind.prior) + F.when(m["named"], kind.boost).otherwise(0.0)).alias("score")))
    return F.when(text.rlike(kind.needs), F.filter(scored, lambda m: m["score"] >= THRESHOLD)).otherwise(empty)


def with_spans(docs: DataFrame, text: str, result: str) -> DataFrame:
    """Add column ``result``: all spans of personal data in column ``text``, by start, then kind."""
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.withColumn(result, F.array_sort(F.flatten(F.array(*[_spans(source, k) for k in KINDS]))))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts, digest and list of the personal data in every document.

    Spans are ``kind:start:end`` in code points, the end exclusive. The counts
    and base_sha256 cover e-mail addresses, IP addresses, cards and phone
    numbers; spans also lists bank accounts and secrets. Null and empty texts
    give zeros and empty lists. Repeated rows each give their own result.
    """
    found = with_spans(id_and_text(docs), "text", "found").select("doc_id", "found")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    counts = [_count(F.col("found"), kind).alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    Of overlapping spans the first, then the longest, is named; the rest of the
    later one is removed with it. Null texts stay null, all other columns stay as they are.
    """
    temporary = "__personal_data"
    while temporary in docs.columns:
        temporary += "_"
    source = F.col(f"`{text}`")

    def step(done: Column, span: Column) -> Column:
        between = F.substring(source, done["at"] + 1, span["start"] - done["at"])
        named = F.concat(between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], F.array_append(done["out"], named)).otherwise(done["out"])
                        .alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate(F.col(temporary), start, step, lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(source, done["at"] + 1, F.length(source))))
    return (with_spans(docs, text, temporary)
            .withColumn(text, F.when(F.size(temporary) > 0, masked).otherwise(source)).drop(temporary))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data of every document."""
    return find_personal_data(documents(spark, source_dir))
