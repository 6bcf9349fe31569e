"""Turns chat records of any known layout into canonical turns and training text.

Datasets write chats as prompt and completion, as instruction and output, or as lists of
messages under various names.  The names and nesting of a record's fields, hashed, tell which
layout it has; each layout has a declared mapping to turns.  The training text marks turns
with control strings, and escapes whatever looks like one inside a text, so that the turns can
be read back exactly.  Everything runs as native expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.llm.texts import quoted


@dataclass(frozen=True)
class Layout:
    """A record's fields, shown by an example, and how they become turns.

    ``turns`` pairs a role with the fields whose texts it says, joined by blank lines.
    ``messages`` instead names a list with its fields for role and text.
    """

    example: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: tuple[str, str, str] | None = None


LAYOUTS = (
    Layout('{"messages": [{"role": "", "content": ""}]}', messages=("messages", "role", "content")),
    Layout('{"conversations": [{"from": "", "value": ""}]}', messages=("conversations", "from", "value")),
    Layout('{"prompt": "", "completion": ""}', turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout('{"system": "", "prompt": "", "response": ""}', turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout('{"instruction": "", "output": ""}', turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout('{"instruction": "", "input": "", "output": ""}', turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
)
#: Names that some datasets give to the roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}
TURNS = "array<struct<role:string,text:string>>"

#: The name of a field of a json record, or else the quotes of a text.
_NAME_OR_QUOTES = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"\s*+:)|(")[^"\\]*+(?:\\.[^"\\]*+)*+(")'
_BROKEN = "not json"

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: What follows < or [ in control strings: <|...|>, <s>, </s>, [INST] and [/INST].
_ANGLE, _SQUARE = r"\\*(?:\||/?s>)", r"\\*/?INST\]"
_TO_ESCAPE = rf"<(?={_ANGLE})|\[(?={_SQUARE})"
_ESCAPED = rf"(?<=<)\\(?={_ANGLE})|(?<=\[)\\(?={_SQUARE})"


def layout_fingerprint(record: Column) -> Column:
    """A hash of the names and nesting of the fields of a json text, whatever their values.

    Texts are emptied before the record is parsed for its fields, so their length does not matter.
    """
    fields = F.schema_of_variant(F.try_parse_json(F.regexp_replace(record, _NAME_OR_QUOTES, "$1$2$3")))
    return F.xxhash64(F.regexp_replace(fields, r"(?<=: |ARRAY<)(?!OBJECT|ARRAY)[A-Z]+(?:\([^)]*\))?", ""))


def _turns(record: Column, layout: Layout) -> Column:
    """The turns of a record of this layout; null if it is not valid json after all."""
    name, role, text = layout.messages or ("", "", "")
    if layout.messages:
        schema = f"`{name}` array<struct<`{role}`:string,`{text}`:string>>"
    else:
        schema = ", ".join(f"`{name}` string" for _, names in layout.turns for name in names)
    parsed = F.from_json(record, f"{schema}, `{_BROKEN}` string", {"maxStringLen": str(2**31 - 1), "columnNameOfCorruptRecord": _BROKEN})

    def said(fields: Column) -> Column:
        if layout.messages:
            names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
            turns = F.transform(fields[name], lambda m: F.struct(F.coalesce(names[m[role]], m[role], F.lit("")).alias("role"), F.coalesce(m[text], F.lit("")).alias("text")))
        else:
            turns = F.array(*[
                F.struct(F.lit(by).alias("role"), F.array_join(F.filter(F.array(*[fields[n] for n in names]), lambda t: t != ""), "\n\n").alias("text"))
                for by, names in layout.turns
            ])
        return F.when(fields[_BROKEN].isNull(), turns.cast(TURNS))

    # Named once as the element of a list, so that the record is parsed once however often it is used.
    return F.get(F.transform(F.array(parsed), said), F.lit(0))


def canonical_turns(record: Column) -> Column:
    """The turns (role, text) of a json record, by its layout; null if the layout is unknown."""
    def chosen(fingerprint: Column) -> Column:
        turns = F.lit(None).cast(TURNS)
        for layout in LAYOUTS:
            turns = F.when(fingerprint == layout_fingerprint(F.lit(layout.example)), _turns(record, layout)).otherwise(turns)
        return turns

    return F.get(F.transform(F.array(layout_fingerprint(record)), chosen), F.lit(0))


def escaped(text: Column) -> Column:
    """Text without control strings: each gets a backslash after its first character."""
    return F.regexp_replace(text, _TO_ESCAPE, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "")


def format_chats(chats: DataFrame, record: str = "record", learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``chats`` with ``formatted``, the training text, and ``loss``, the spans to learn.

    ``loss`` lists (start, end) in characters of ``formatted`` for the texts of ``learned``
    roles.  Null texts and roles are empty ones.  A record whose layout is unknown, or that is
    not json, has null in both columns.  Input columns of those names give way.
    """
    turns = F.transform(canonical_turns(F.col(quoted(record))), lambda t: F.struct(
        t["role"].isin(*learned).alias("learned"),
        F.concat(F.lit(START), escaped(t["role"]), F.lit(MESSAGE)).alias("head"), escaped(t["text"]).alias("text")))
    kept = [c for c in chats.columns if c.lower() not in ("formatted", "loss")]
    marked = chats.select(*map(quoted, kept), turns.alias("formatted"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(t["head"])
        end = begin + F.length(t["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(t["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("formatted", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    return marked.select(*map(quoted, kept), text.alias("formatted"), F.aggregate("formatted", start, add, lambda s: s["spans"]).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that ``format_chats`` wrote."""
    pattern = F.lit(r"(?s)<\|start\|>(.*?)<\|message\|>(.*?)<\|end\|>")
    pairs = F.zip_with(F.regexp_extract_all(formatted, pattern, 1), F.regexp_extract_all(formatted, pattern, 2), lambda r, t: F.struct(unescaped(r).alias("role"), unescaped(t).alias("text")))
    return pairs


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss spans, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
