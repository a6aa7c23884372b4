"""Chat formatting: records of differing layouts become one training text with marked turns and a loss mask.

A record's layout is recognised by a fingerprint, a hash of its nested field
paths, which selects a declared mapping to turns. Adding a layout means adding
an entry to ``LAYOUTS``. Everything is a column expression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "struct<role string, text string>"
START, END = "<|im_start|>", "<|im_end|>\n"
# Strings that tokenizers of chat models read as control marks: <|...|>, <s>, </s>, [INST], [/INST].
# A backslash after the first character makes them plain text; more backslashes than that were there before.
MARK = r"([<\[])(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


# A field whose value is a string, up to that string and from its end on; or another string.
STRINGS = r'("(?:[^"\\]++|\\.)*+"\s*+:\s*+")(?:[^"\\]++|\\.)*+(")|("(?:[^"\\]++|\\.)*+")'
# Spark's JSON reader refuses longer strings than 20 million characters unless told otherwise.
ANY_LENGTH = "map('maxStringLen', '2147483647')"


class Layout(NamedTuple):
    """``shape``: field paths as Spark prints a record's schema, each scalar as ``_``; ``turns``: an expression over ``r``."""

    shape: str
    schema: str
    turns: str


LAYOUTS = [
    Layout(
        "OBJECT<messages: ARRAY<OBJECT<content: _, role: _>>>",
        "messages array<struct<role string, content string>>",
        "transform(r.messages, m -> named_struct('role', m.role, 'text', m.content))",
    ),
    Layout(
        "OBJECT<conversations: ARRAY<OBJECT<from: _, value: _>>>",
        "conversations array<struct<`from` string, value string>>",
        "transform(r.conversations, m -> named_struct('role', case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end, 'text', m.value))",
    ),
    Layout(
        "OBJECT<prompt: _, response: _>",
        "prompt string, response string",
        "array(named_struct('role', 'user', 'text', r.prompt), named_struct('role', 'assistant', 'text', r.response))",
    ),
    Layout(
        "OBJECT<instruction: _, output: _, system: _>",
        "system string, instruction string, output string",
        "array(named_struct('role', 'system', 'text', r.system), named_struct('role', 'user', 'text', r.instruction), named_struct('role', 'assistant', 'text', r.output))",
    ),
]


def fingerprint(record: Column) -> Column:
    """Hash of a JSON record's nested field paths; null if it is no JSON.

    The texts are left out before parsing, so their length does not matter.
    """
    shape = F.schema_of_variant(F.try_parse_json(F.regexp_replace(record, STRINGS, "$1$2$3")))
    return F.xxhash64(F.regexp_replace(shape, r"(?<=[:<] |<)(STRING|VOID|BIGINT|DOUBLE|BOOLEAN|DECIMAL\(\d+,\d+\))(?=[,>])", "_"))


def escape(text: Column) -> Column:
    """Make control strings inside a text plain, reversibly."""
    return F.regexp_replace(text, MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def to_turns(column: str) -> Column:
    """The turns of the JSON records in ``column`` by the mapping of their layout; null for an unknown layout."""
    mapped = [
        F.when(
            fingerprint(F.col(column)) == F.xxhash64(F.lit(layout.shape)),
            F.expr(f"get(transform(array(from_json(`{column}`, '{layout.schema}', {ANY_LENGTH})), r -> {layout.turns}), 0)"),
        ).cast(f"array<{TURN}>")
        for layout in LAYOUTS
    ]
    return F.coalesce(*mapped)


def format_chats(records: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Format the JSON in column ``record``; the other columns stay.

    Adds ``segments``, pieces of text with a flag ``loss`` that is true for the
    texts of ``learn_role``, and ``formatted``, the segments in a row. Null
    roles and texts count as empty, and a line break in a role becomes a blank.
    Records of an unknown layout, or that are no JSON, get null in both.
    """
    turns = F.transform(
        F.col("__turns"),
        lambda t: F.struct(
            F.translate(F.coalesce(t["role"], F.lit("")), "\n", " ").alias("role"),
            F.coalesce(t["text"], F.lit("")).alias("text"),
        ),
    )

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(START), escape(t["role"]), F.lit("\n"))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == learn_role).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    shaped = records.withColumn("__turns", to_turns("record"))
    out = shaped.withColumn("segments", F.flatten(F.transform(turns, segments))).drop("__turns")
    return out.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    bodies = F.transform(
        F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), lambda x: F.substr(x, F.lit(len(START) + 1))
    )
    return F.transform(
        bodies,
        lambda x: F.struct(
            unescape(F.substring_index(x, "\n", 1)).alias("role"),
            unescape(F.substr(x, F.instr(x, "\n") + 1)).alias("text"),
        ),
    )


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
