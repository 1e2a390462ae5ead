"""Chat formatting: records of many layouts become turns, and turns become text with a loss mask.

A record's layout is told by a fingerprint: the hash of those of its nested
field paths that a layout names.  It selects a mapping that says where the turns
are, so a new layout needs a new entry and no code, and further fields don't matter.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncforge.llm.storage import free_name


class Layout(NamedTuple):
    """Where a record has its turns: a list of messages, or one field for each role."""

    name: str
    messages: tuple[str, str, str] | None = None  # the list, and its fields for role and text
    fields: tuple[tuple[str, str], ...] = ()  # role and field, in order
    optional: tuple[str, ...] = ()  # fields that may be missing

    def path_sets(self) -> Iterator[set[str]]:
        """The paths that a record of this layout can have, of all that the layout names."""
        if self.messages:
            at, role, text = self.messages
            both = {f"{at}[].{role}", f"{at}[].{text}"}
            yield {at}  # no messages
            yield from ({at, f"{at}[]", *some} for some in (both, *({path} for path in both)))
            return
        names = [field for _, field in self.fields]
        for chosen in range(1 << len(self.optional)):
            left_out = {f for k, f in enumerate(self.optional) if chosen >> k & 1}
            yield {f for f in names if f not in left_out}


LAYOUTS = (
    Layout("messages", messages=("messages", "role", "content")),
    Layout("conversations", messages=("conversations", "from", "value")),
    Layout("prompt", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("instruction", fields=(("system", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
)
# Names of roles that mean the same.
ROLES = {"human": "user", "gpt": "assistant"}

START, MIDDLE, END = "### ", ":\n", "\n</turn>\n"
# In roles and texts a backslash stands before each backslash and before what could be taken for control text.
_CONTROL = r"(\\|###|:\n|\n</turn>|</turn>)"
_TURN = re.compile(r"### ((?:[^\\:]|\\.|:(?!\n))*+):\n((?:[^\\\n]|\\.|\n(?!</turn>\n))*+)\n</turn>\n", re.DOTALL)


def paths(value: object, at: str = "") -> set[str]:
    """The nested field paths of a JSON value, those of objects and lists included."""
    own = {at} if at else set()
    if isinstance(value, dict):
        return own.union(*(paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return own.union(*(paths(v, f"{at}[]") for v in value))
    return own


def fingerprint(found: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(found)))


def _said(value: object) -> str:
    """A role or text as text: null is empty, anything else but text is its JSON; half a surrogate pair can't be kept."""
    text = "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", "\ufffd", text)


NO_OBJECT, UNKNOWN, EMPTY = "no JSON object", "unknown layout", "no turns"


def turns_of(record: Column | str, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Struct of ``layout``, ``turns`` (``role`` and ``text``, in order) and ``problem`` of a JSON record.

    A message may lack its role or text, which then count as empty like null
    ones.  Values that are no text give their JSON text.  A record without turns
    tells why in ``problem``: it is no JSON object, its layout is unknown, or it has no messages.
    """
    known = [(layout, set().union(*layout.path_sets()), {fingerprint(found) for found in layout.path_sets()}) for layout in layouts]
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kind = pa.struct([("layout", pa.string()), ("turns", pa.list_(turn)), ("problem", pa.string())])

    def read(text: str | None) -> dict:
        try:
            value = json.loads(text or "")
            found = paths(value) if isinstance(value, dict) else None
        except (ValueError, RecursionError):
            found = None
        if found is None:
            return {"layout": None, "turns": [], "problem": NO_OBJECT}
        layout = next((layout for layout, named, prints in known if fingerprint(found & named) in prints), None)
        if layout is None:
            return {"layout": None, "turns": [], "problem": UNKNOWN}
        if layout.messages:
            at, role, said = layout.messages
            listed = value[at] if isinstance(value[at], list) else [value[at]]
            pairs = [(m.get(role), m.get(said)) if isinstance(m, dict) else (None, m) for m in listed]
        else:
            pairs = [(role, value[field]) for role, field in layout.fields if field in value]
        turns = [{"role": ROLES.get(_said(r), _said(r)), "text": _said(t)} for r, t in pairs]
        return {"layout": layout.name, "turns": turns, "problem": None if turns else EMPTY}

    @F.arrow_udf("layout string, turns array<struct<role: string, text: string>>, problem string")
    def turns(records: pa.Array) -> pa.Array:
        return pa.array([read(r.as_py()) for r in records], kind)

    return turns(record)


def escaped(text: Column | str) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def formatted(records: DataFrame, record: str = "record") -> DataFrame:
    """One row a turn, with ``formatted`` text and where the loss counts in it.

    The other columns stay, followed by ``place``, ``formatted``,
    ``loss_start``, ``loss_length`` and ``problem``, each with a longer name if
    ``records`` has it already.  ``place`` is the turn's place in its record.  A
    conversation's text is that of its turns in order; a long one may be
    spread over many records.  ``loss_start`` and ``loss_length`` are code
    points that cover an assistant's escaped text and nothing else.  A record
    without turns keeps one row that only tells its ``problem``.
    """
    others = [F.col(f"`{c}`") for c in records.columns if c != record]
    place, text_name, start, length, problem = (free_name(records, n) for n in (
        "place", "formatted", "loss_start", "loss_length", "problem"))
    read = free_name(records, "read_record")
    turns = records.select(*others, turns_of(record).alias(read)).select(
        *others, F.col(read)["problem"].alias(problem), F.posexplode_outer(F.col(read)["turns"]).alias(place, read))
    role, text = F.col(read)["role"], F.col(read)["text"]
    head, said = F.concat(F.lit(START), escaped(role), F.lit(MIDDLE)), escaped(text)
    return turns.select(*others, place, F.concat(head, said, F.lit(END)).alias(text_name), F.length(head).alias(start),
                        F.when(role == "assistant", F.length(said)).when(role.isNotNull(), 0).alias(length), problem)


def read_back(turns: DataFrame, key: str, *order: str) -> DataFrame:
    """Digests of what a reader of the text from :func:`formatted` gets, one row a conversation that has turns.

    Turns are read in a stream sorted by conversation, so a very long one
    needs no more memory than others.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            n, chars, loss_chars, all_turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for _, text, start, length in own:
                role, said = map(unescaped, _TURN.fullmatch(text).groups())
                counted = unescaped(text[start:start + length])
                n, chars, loss_chars = n + 1, chars + len(text), loss_chars + len(counted)
                all_turns.update(f"{role}\n{said}\n".encode())
                loss.update(counted.encode())
            yield pa.RecordBatch.from_pylist([{
                key: conversation, "n_turns": n, "turns_sha256": all_turns.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": chars}])

    *_, text, start, length, _ = turns.columns
    return (turns.where(F.col(text).isNotNull()).repartition(key).sortWithinPartitions(key, *order).select(key, text, start, length)
            .mapInArrow(digests, f"{key} long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                 "formatted_chars long"))


_KEEP_NULLS = {"ignoreNullFields": "false"}


def as_records(turns: DataFrame) -> DataFrame:
    """Conversations given as rows (``conv_id``, ``turn``, ``role``, ``text``) as JSON records.

    Two- and three-turn chats get layouts with a field for each role, longer
    ones a message list for each turn, so that none has to fit into one row.
    """
    turns = turns.withColumn("text", F.coalesce("text", F.lit("")))
    short = turns.groupBy("conv_id").count().where("count <= 3 and conv_id is not null").drop("count")
    lists = (turns.join(short, "conv_id", "left_semi").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    roles, text = F.col("turns.role"), lambda k: F.get(F.col("turns.text"), k)
    prompt = F.to_json(F.struct(text(0).alias("prompt"), text(1).alias("completion")))
    instruction = F.to_json(F.struct(text(0).alias("instruction"), text(1).alias("input"), text(2).alias("output")))
    messages = F.to_json(F.struct(F.transform("turns", lambda t: F.struct(
        t["role"].alias("from"), t["text"].alias("value"))).alias("conversations")), _KEEP_NULLS)
    is_roles = lambda *names: roles == F.array(*map(F.lit, names))
    whole = lists.select("conv_id", F.lit(0).cast("long").alias("turn"), F.when(is_roles("user", "assistant"), prompt)
                         .when(is_roles("system", "user", "assistant"), instruction).otherwise(messages).alias("record"))
    one = F.to_json(F.struct(F.array(F.struct("role", F.col("text").alias("content"))).alias("messages")), _KEEP_NULLS)
    long = turns.join(short.withColumnRenamed("conv_id", "short_id"), F.col("conv_id") == F.col("short_id"), "left_anti")
    return whole.unionByName(long.select("conv_id", "turn", one.alias("record")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of all conversations after formatting, read back from the formatted text."""
    return read_back(formatted(as_records(turns)), "conv_id", "turn", "place", "formatted")
