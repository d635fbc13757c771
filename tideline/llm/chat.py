"""Chat formatting: any known layout of conversations to one marked-up text with a loss mask.

The layout of a record is recognised by a hash of the nested field paths that hold a
value.  Each known layout has a declarative mapping that says where its turns, roles and
texts are.  Formatted text marks turns with control strings; the same strings inside a
text are escaped, so reading the output gives back every turn exactly.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"
TURNS = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    """Where a layout keeps its turns.

    turns: array of messages with the fields role and text; or, if there is no array,
    single fields given as (role, path), in the order of speaking.  roles: names that the
    layout has for the usual roles.
    """
    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: str | None
    role: str | None
    text: str | None
    single: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = {
    "messages": Layout(("messages",), ("messages.role", "messages.content"), "messages", "role", "content"),
    "conversations": Layout(("conversations",), ("conversations.from", "conversations.value"), "conversations", "from", "value",
                            roles=(("human", "user"), ("gpt", "assistant"), ("bot", "assistant"))),
    "turns": Layout(("turns",), ("turns.role", "turns.text"), "turns", "role", "text"),
    "instruction": Layout(("instruction",), ("system", "input", "output"), None, None, None,
                          (("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    "prompt": Layout(("prompt",), ("system", "response"), None, None, None,
                     (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
}


def fingerprint(paths: Column) -> Column:
    return F.sha2(F.array_join(F.array_sort(paths), "\n").cast("binary"), 256)


def _has(field: str):
    return lambda message: message[field].isNotNull()


def field_paths(schema: T.StructType, known: set[str]) -> Column:
    """Those of the known nested paths that hold a value in a record, as an array."""
    found = []
    for f in schema:
        if f.name not in known:
            continue
        column = F.col(f"`{f.name}`")
        found.append(F.when(column.isNotNull(), F.lit(f.name)))
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            found += [F.when(F.exists(column, _has(g.name)), F.lit(f"{f.name}.{g.name}"))
                      for g in f.dataType.elementType if f"{f.name}.{g.name}" in known]
    return F.array_compact(F.array(*found))


def _listed_turns(layout: Layout, fields: list[str]) -> Column:
    """The turns of a layout that keeps them in an array of messages with these fields."""
    def value(message: Column, field: str) -> Column:
        return F.coalesce(message[field], F.lit("")) if field in fields else F.lit("")

    def turn(message: Column) -> Column:
        role = value(message, layout.role)
        renamed = [F.when(role == theirs, F.lit(ours)) for theirs, ours in layout.roles]
        return F.struct(F.coalesce(*renamed, role).alias("role"), value(message, layout.text).alias("text"))

    return F.transform(layout.turns, turn)


def canonical_turns(records: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """(conv_id, layout, turns): every record's turns as (role, text) in order of speaking.

    Fields that no layout knows are ignored, as long as they clash with none.  A record
    that fits no layout gets a null layout and no turns.  Null roles and texts are empty.
    """
    schema = records.schema
    shape = fingerprint(field_paths(schema, {p for x in LAYOUTS.values() for p in x.required + x.optional}))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for name, x in LAYOUTS.items():
        if not {p.split(".")[0] for p in x.required} <= set(schema.names):
            continue
        ways = [fingerprint(F.array(*map(F.lit, x.required + extra)))
                for n in range(len(x.optional) + 1) for extra in combinations(x.optional, n)]
        if x.turns:
            made = _listed_turns(x, schema[x.turns].dataType.elementType.names)
        else:
            made = F.filter(F.array(*(F.struct(F.lit(r).alias("role"), F.col(p).alias("text"))
                                      for r, p in x.single if p in schema.names)), lambda t: t["text"].isNotNull())
        fits = shape.isin(ways)
        layout, turns = F.when(fits, F.lit(name)).otherwise(layout), F.when(fits, made.cast(TURNS)).otherwise(turns)
    return records.select(F.col(conv_id).alias("conv_id"), layout.alias("layout"),
                          F.coalesce(turns, F.array().cast(TURNS)).alias("turns"))


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from a table with one row per turn: conv_id, turn, role, text.

    Turns are ordered by number; rows with equal numbers by role, then text, and none is
    dropped.  Rows without a conversation id form one conversation.
    """
    turn = F.struct("turn", F.col("role").cast("string").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def escape(text: Column) -> Column:
    """Keep backslashes, and the pairs that open and close a control string, apart by a backslash."""
    for plain, marked in (("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>")):
        text = F.replace(text, F.lit(plain), F.lit(marked))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss): marked-up text and the spans of it that a model is trained to write.

    Spans are (start, stop) in characters and cover the escaped text of each assistant turn.
    """
    parts = F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), F.concat(F.lit(OPEN), escape(t["role"]), F.lit(CLOSE)).alias("head"),
        escape(t["text"]).alias("body")))
    state = "struct<at:bigint,spans:array<struct<start:bigint,stop:bigint>>>"
    spans = F.aggregate("parts", F.struct(F.lit(0), F.array()).cast(state), lambda a, p: F.struct(
        (a["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
        F.when(p["role"] == "assistant", F.concat(a["spans"], F.array(F.struct(
            (a["at"] + F.length(p["head"])).alias("start"),
            (a["at"] + F.length(p["head"]) + F.length(p["body"])).alias("stop"))))).otherwise(a["spans"]).alias("spans"),
    ).cast(state), lambda a: a["spans"])
    return conversations.withColumn("parts", parts).select(
        "conv_id", F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        spans.alias("loss"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, learned, formatted): the turns, and the texts under the loss mask, read back."""
    pieces = F.filter(F.split("formatted", r"<\|end\|>\n"), lambda p: p != "")
    head = lambda p: F.instr(p, CLOSE)
    return formatted.select(
        "conv_id", F.transform(pieces, lambda p: F.struct(
            unescape(p.substr(F.lit(len(OPEN) + 1), head(p) - len(OPEN) - 1)).alias("role"),
            unescape(p.substr(head(p) + len(CLOSE), F.length(p))).alias("text"))).alias("turns"),
        F.transform("loss", lambda s: unescape(F.col("formatted").substr(
            s["start"].cast("int") + 1, (s["stop"] - s["start"]).cast("int")))).alias("learned"),
        "formatted")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations of a table of turns, read the output back and digest what it holds."""
    back = read_turns(format_turns(canonical_turns(gather_turns(rows))))
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
               .cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
