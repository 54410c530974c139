"""Chat formatting: records of any known layout become turns, turns become marked-up text.

A record is a VARIANT value (``parse_json`` of a JSON line, ``to_variant_object``
of typed columns). The paths of its nested fields, hashed, name its layout; each
layout maps to turns by declaration, not by code. Everything is a Spark SQL
expression.

The template marks turns with control strings. Texts may hold the same strings:
``<|`` inside a text is written ``<~|``, and one more ``~`` is added to ``<~|``,
``<~~|`` and so on, which is undone exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from loanlens.llm.arrays import cut, let, pieces, running_totals

START, END = "<|im_start|>", "<|im_end|>"
TURNS_TYPE = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How one shape of record gives turns.

    ``paths`` are the record's nested fields, sorted by name. ``turns`` pairs a role
    with the fields that make up its text, joined by blank lines; a role starting
    with ``$.`` is itself read from the record. With ``each``, the turns come from
    that array, and the pair names fields of its items.
    """

    paths: str
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str | None = None


LAYOUTS = (
    Layout("role, text", (("$.role", ("text",)),)),
    Layout("content, role", (("$.role", ("content",)),)),
    Layout("completion, prompt", (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt, response", (("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("answer, question", (("user", ("question",)), ("assistant", ("answer",)))),
    Layout("instruction, output", (("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("input, instruction, output", (("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("instruction, response, system",
           (("system", ("system",)), ("user", ("instruction",)), ("assistant", ("response",)))),
    Layout("messages[content, role]", (("role", ("content",)),), each="messages"),
    Layout("conversations[from, value]", (("from", ("value",)),), each="conversations"),
)

#: Names that some layouts use for the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: Column) -> Column:
    """The record's nested field names, without types: ``messages[content, role]``."""
    shape = F.schema_of_variant(record)
    shape = F.regexp_replace(shape, r"ARRAY<OBJECT<([^<>]*)>>", "[$1]")
    shape = F.regexp_replace(shape, r": (?:[A-Z_]+(?:\([0-9, ]+\))?)(?=[,>\]]|$)", "")
    return F.regexp_replace(F.regexp_replace(shape, r": \[", "["), "^OBJECT<(.*)>$", "$1")


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths; records of one layout share it."""
    return F.xxhash64(field_paths(record))


def _layout_turns(record: Column, layout: Layout) -> Column:
    if layout.each:
        (role, (text,)), = layout.turns
        items = F.try_variant_get(record, f"$.{layout.each}", f"array<struct<`{role}`:string,`{text}`:string>>")
        return F.transform(items, lambda m: F.struct(_canonical(m[role]).alias("role"),
                                                     F.coalesce(m[text], F.lit("")).alias("text")))

    def read(field):
        return F.try_variant_get(record, f"$.{field}", "string")

    def turn(role, fields):
        parts = [F.when(read(f) != "", read(f)) for f in fields]
        return F.struct((read(role[2:]) if role.startswith("$.") else F.lit(role)).alias("role"),
                        F.concat_ws("\n\n", *parts).alias("text"))

    return F.array(*[turn(role, fields) for role, fields in layout.turns])


def _canonical(role: Column) -> Column:
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.coalesce(F.element_at(names, role), role)


def to_turns(records: DataFrame, record: str = "record", into: str = "turns",
             layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add each record's turns, an array of (role, text).

    A null text is an empty one. A record whose layout is not listed, or a null
    record, gets null turns; ``field_paths`` tells what to declare for it. All rows
    and other columns stay.
    """
    value = F.col(f"`{record}`")
    shape = fingerprint(value)
    turns = None
    for layout in layouts:
        match = shape == F.xxhash64(F.lit(layout.paths))
        got = _layout_turns(value, layout).cast(TURNS_TYPE)
        turns = F.when(match, got) if turns is None else turns.when(match, got)
    return records.withColumn(into, turns)


def join_turns(records: DataFrame, key: str, order: str, turns: str = "turns") -> DataFrame:
    """One row per conversation from records that hold a part of it each.

    Records follow one another by ``order``, nulls last; ties by their turns. Records
    with null turns, those of an unlisted layout, add nothing; a conversation of such
    records alone has no turns. The result is as large as a conversation, which has to
    be one row in any case.
    """
    place = F.struct(F.col(order).isNull().alias("last"), F.col(order).alias("at"), F.col(turns).alias("turns"))
    return (records.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.when(F.col(turns).isNotNull(), place))).alias("parts"))
            .select(key, F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns")))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", "<$1~|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)~\|", "<$1|")


def format_turns(chats: DataFrame, turns: str = "turns", learn_from: str = "assistant") -> DataFrame:
    """Add ``formatted``, the marked-up text, and ``loss_mask``, the spans to learn from.

    The spans (start, end, in code points of ``formatted``) cover the text of each
    turn of the role ``learn_from``. Roles are written URL-encoded, so any role can
    be read back; a null role is an empty one. No turns give an empty text. Other columns
    stay; ones with the names of the added two are replaced.
    """
    tail = f"{END}\n"
    parts = F.transform(F.coalesce(F.col(turns), F.array().cast(TURNS_TYPE)), lambda t: F.struct(
        F.concat(F.lit(START), F.url_encode(F.coalesce(t["role"], F.lit(""))), F.lit("\n")).alias("head"),
        escape(F.coalesce(t["text"], F.lit(""))).alias("body"),
        F.coalesce(t["role"] == learn_from, F.lit(False)).alias("learn")))

    def mask(marked):
        ends = running_totals(F.transform(
            marked, lambda p: F.length(p["head"]) + F.length(p["body"]) + F.lit(len(tail))))
        spans = F.zip_with(marked, ends, lambda p, end: F.struct(
            p["learn"].alias("learn"), (end - len(tail) - F.length(p["body"])).alias("start"),
            (end - len(tail)).alias("end")))
        return F.transform(F.filter(spans, lambda s: s["learn"]),
                           lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    added = let(parts, lambda marked: F.struct(
        F.array_join(F.transform(marked, lambda p: F.concat(p["head"], p["body"], F.lit(tail))), "").alias("formatted"),
        mask(marked).alias("loss_mask")))
    kept = [F.col(f"`{c}`") for c in chats.columns if c not in ("formatted", "loss_mask")]
    return chats.select(F.struct(*kept).alias("row"), added.alias("added")).select("row.*", "added.*")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, exactly as they went in."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    whole = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part):
        role = F.substring_index(part, "\n", 1)
        return F.struct(F.url_decode(F.substring(role, len(START) + 1, 2**31 - 1)).alias("role"),
                        unescape(F.substring(part, F.length(role) + 2, F.length(part))).alias("text"))

    return F.transform(whole, turn)


def read_learned(formatted: Column, mask: Column) -> Column:
    """The texts under the loss mask, in order."""
    return let(pieces(formatted), lambda parts: F.transform(
        mask, lambda s: unescape(cut(parts, s["start"], s["end"]))))
