"""Bring conversations of different layouts into one form and format them as training text.

The layout of a record is known by its fingerprint: a hash of the nested field paths that it fills.
The fingerprint selects a declared mapping to turns of a role and a text.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURNS = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    """`paths` are the fields a record of this layout fills; `turns` maps it to an array of turns."""
    paths: tuple[str, ...]
    turns: Callable[[], Column]


def _turns(*pairs: tuple[str, str]) -> Callable[[], Column]:
    return lambda: F.array(*[F.struct(F.lit(role).alias("role"), F.col(text).alias("text")) for role, text in pairs]).cast(TURNS)


def _messages(field: str, role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform(field, lambda m: F.struct(m[role], m[text])).cast(TURNS)


def _prompt_and_messages() -> Column:
    """The messages, behind the prompt unless one of them repeats it."""
    messages = _messages("messages", "role", "content")()
    repeated = F.exists(messages, lambda m: F.coalesce(m["text"] == F.col("prompt"), F.lit(False)))
    return F.when(repeated, messages).otherwise(F.concat(_turns(("user", "prompt"))(), messages))


LAYOUTS = (
    Layout(("messages[].role", "messages[].content"), _messages("messages", "role", "content")),
    Layout(("messages[].role", "messages[].content", "prompt"), _prompt_and_messages),
    Layout(("conversations[].from", "conversations[].value"), _messages("conversations", "from", "value")),
    Layout(("prompt", "response"), _turns(("user", "prompt"), ("assistant", "response"))),
    Layout(("prompt", "completion"), _turns(("user", "prompt"), ("assistant", "completion"))),
    Layout(("instruction", "output"), _turns(("user", "instruction"), ("assistant", "output"))),
    Layout(("instruction", "input", "output"), _turns(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(("role", "text"), lambda: F.array(F.struct("role", "text")).cast(TURNS)),
)
#: Who speaks in fields that are a turn each.
SPEAKERS = {"prompt": "user", "instruction": "user", "input": "user", "response": "assistant", "completion": "assistant", "output": "assistant"}
#: What other names for the two speakers become.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(schema: StructType) -> dict[str, Column]:
    """Each field path of the first two levels, with whether a record fills it."""
    out = {}
    for field in schema.fields:
        inner = field.dataType.elementType if isinstance(field.dataType, ArrayType) else None
        if isinstance(inner, StructType):
            out |= {f"{field.name}[].{f.name}": F.exists(f"{field.name}.{f.name}", F.isnotnull) for f in inner.fields}
        else:
            out[field.name] = F.col(f"`{field.name}`").isNotNull()
    return out


def _parts(layout: Layout) -> dict[str, Callable[[], Column]]:
    """Mappings of the records that fill only some fields of `layout`."""
    some = [paths for n in range(1, len(layout.paths)) for paths in itertools.combinations(layout.paths, n)]
    return {fingerprint(paths): _turns(*[(SPEAKERS[p], p) for p in paths]) if set(paths) <= set(SPEAKERS) else layout.turns for paths in some}


def to_turns(records: DataFrame, keys: list[str]) -> DataFrame:
    """The `keys` of each record with its turns: position, role, text.

    A table whose known fields make up one layout has that layout throughout, nulls included.  In a
    table of several layouts each record is judged by the fields it fills; if those are part of a layout,
    it has the turns of that part.  One that fills none gives a single turn without role and text, and
    one whose fields fit no layout raises an error.  Fields that no layout knows are ignored.
    """
    known = {path for layout in LAYOUTS for path in layout.paths}
    filled = {path: is_filled for path, is_filled in field_paths(records.schema).items() if path in known and path not in keys}
    possible = {fingerprint(layout.paths): layout.turns for layout in LAYOUTS if set(layout.paths) <= set(filled)}
    whole = fingerprint(tuple(filled))
    if whole in possible and len(possible) == 1:
        turns = possible[whole]()
    else:
        paths = F.array_sort(F.array_compact(F.array(*[F.when(is_filled, path) for path, is_filled in filled.items()])))
        own = F.md5(F.array_join(paths, "\n"))
        parts = {}
        for layout in LAYOUTS:
            if set(layout.paths) <= set(filled):
                parts = _parts(layout) | parts
        # Fields of their own are turns even where the rest of their layout is no column.
        parts |= {fingerprint((path,)): _turns((SPEAKERS[path], path)) for path in filled if path in SPEAKERS}
        unknown = F.raise_error(F.concat(F.lit("No layout has just the fields "), F.array_join(paths, ", "))).cast(TURNS)
        turns = F.coalesce(*[F.when(own == print_, mapped()) for print_, mapped in (parts | possible).items()], F.when(F.size(paths) > 0, unknown))
    role = F.coalesce(*[F.when(F.col("_turn.role") == other, name) for other, name in ROLES.items()], "_turn.role")
    return records.select(*keys, F.posexplode_outer(turns).alias("position", "_turn")).select(
        *keys, "position", role.alias("role"), F.col("_turn.text").alias("text"))


def format_turns(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Add `formatted`, and the part of it to learn from as loss_start (from 0) and loss_chars.

    A conversation's training text is its turns' `formatted` in order.  Markers inside a text get a
    backslash in front, which `read_turns` takes away again.  The role is URL-encoded; null role or
    text are empty.  Only turns of the role `learn` have a part to learn from.
    """
    head = F.concat(F.lit("<turn "), F.url_encode(F.coalesce("role", F.lit(""))), F.lit(">\n"))
    body = F.regexp_replace(F.coalesce("text", F.lit("")), r"(?=</?turn)", r"\\")
    learnt = F.coalesce(F.col("role") == learn, F.lit(False))
    return turns.select("*", F.concat(head, body, F.lit("\n</turn>\n")).alias("formatted"),
                        F.length(head).alias("loss_start"), F.when(learnt, F.length(body)).otherwise(0).alias("loss_chars"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(?=</?turn)", "")


def read_turns(formatted: DataFrame) -> DataFrame:
    """Role, text and learnt text of `formatted` turns, added as read_role, read_text and read_learnt."""
    role = F.url_decode(F.regexp_extract("formatted", r"^<turn ([^>]*)>\n", 1))
    text = unescape(F.regexp_extract("formatted", r"(?s)^<turn [^>]*>\n(.*)\n</turn>\n$", 1))
    learnt = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_chars")))
    return formatted.select("*", role.alias("read_role"), text.alias("read_text"), learnt.alias("read_learnt"))


def conversation_digests(records: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its formatted text holds when read back.

    `records` has conv_id, turn and any layout.  Turns are ordered by turn, position, role and text,
    nulls first; a null conv_id is a conversation of its own.  Digests are built while sorted turns
    stream by, so a long conversation takes no more memory than a short one.
    """
    turns = read_turns(format_turns(to_turns(records, ["conv_id", "turn"])))
    order = ["conv_id", "turn", "position", "read_role", "read_text"]
    ordered = turns.select(*order, "read_learnt", F.length("formatted").alias("chars")).repartition("conv_id").sortWithinPartitions(*order)
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    names = [part.split()[0] for part in schema.split(", ")]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or current["conv_id"] != row["conv_id"]:
                    done += [current] if current else []
                    current = {"conv_id": row["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                               "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                current["n_turns"] += 1
                current["turns_sha256"].update(f"{row['read_role']}\n{row['read_text']}\n".encode())
                current["loss_chars"] += len(row["read_learnt"])
                current["loss_sha256"].update(row["read_learnt"].encode())
                current["formatted_chars"] += row["chars"]
            yield _finished(done)
        if current:
            yield _finished([current])

    def _finished(done: list[dict]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        values = [[c[n].hexdigest() if n.endswith("sha256") else c[n] for c in done] for n in names]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names=names)

    return ordered.mapInArrow(digest, schema)
