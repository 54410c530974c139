"""Personal data in texts: patterns propose spans, checksums confirm, context adjusts.

Everything is a Spark SQL expression, so texts never leave the JVM. Positions
are code points, ends exclusive. Patterns use possessive repeats, so Java
matches them without recursion and long runs cost linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from loanlens.llm.arrays import cut, let, pieces, running_totals

#: Characters before and after a span in which a context word counts.
CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
#: Spans that score less are dropped.
MIN_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _small_octets(value: Column) -> Column:
    """Every dotted part is at most 255, leading zeros allowed."""
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))


def _luhn(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _mod97(value: Column) -> Column:
    """The account-number check: country and check digits moved to the end leave 1 modulo 97."""
    plain = F.replace(value, F.lit(" "))
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))

    def step(rest, char):
        number = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), char) - 1
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.length(plain).between(15, 34) & (F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a string that every match contains, or a pattern that every text
    with a valid match has; texts without it are not searched further.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    hint: str = ""


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"

KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
         lambda v: F.lit(True), 0.9, "mail|contact|write to", hint="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_octets, 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", _luhn, 0.7, "card|visa|master|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(8, 15), 0.6, "phone|call|tel|mobile|fax", hint="+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _mod97, 0.8, "iban|account|bank"),
    # Three groups of digits mean little by themselves: only context lifts them over the limit.
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda v: F.lit(True), 0.3, "ssn|social security|national id|tax id"),
)


def _matches(text: Column, pattern: str) -> Column:
    """All matches, left to right, as structs of start, end and value.

    The pieces between the matches give the positions, as Spark returns matched
    strings only.
    """
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = let(found, lambda f: F.zip_with(F.slice(gaps, F.lit(1), F.size(f)), f, lambda g, v: F.struct(
        (F.length(g) + F.length(v)).alias("step"), F.length(v).alias("length"), v.alias("value"))))
    return let(pairs, lambda p: F.zip_with(p, running_totals(p["step"]), lambda m, end: F.struct(
        (end - m["length"]).alias("start"), end.alias("end"), m["value"].alias("value"))))


def _spans(text: Column, kind: Kind) -> Column:
    def scored(parts, span):
        before = cut(parts, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"])
        after = cut(parts, span["end"], span["end"] + CONTEXT_CHARS)
        word = rf"(?i)\b(?:{kind.context})"
        near = before.rlike(word) | after.rlike(word)
        score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"))

    valid = F.filter(_matches(text, kind.pattern), lambda s: kind.valid(s["value"]))
    spans = let(pieces(text), lambda parts: F.transform(valid, lambda span: scored(parts, span)))
    hinted = F.contains(text, F.lit(kind.hint)) if kind.hint else text.rlike(kind.pattern)
    return F.when(hinted, F.filter(spans, lambda s: s["score"] >= MIN_SCORE)).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data",
                       kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add the spans of personal data of each row's whole text.

    ``into`` is an array of (kind, start, end, score), by kind as listed, then by
    start. Null and empty texts have none. Rows, repeated ones included, and other
    columns stay as they are; a column named ``into`` is replaced.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.withColumn(into, F.concat(*[_spans(value, kind) for kind in kinds]))
