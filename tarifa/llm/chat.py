"""Chat records of different layouts as canonical turns, and those as training text.

A record's layout shows in which of its nested fields have values. A fingerprint
of them, one bit for each path, selects the mapping that turns the record into
rows of ``conv_id, turn, role, text``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

#: Names that other layouts give to the two speakers.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
#: Everything that marks a turn starts with this sign, which the marked text itself never holds.
MARK, ESCAPE = "<", "\\"
OPEN, CLOSE = "<turn ", "</turn>\n"


def leaf_fields(kind: DataType, above: str = "") -> dict[str, tuple[bool, Callable[[Column], Column]]]:
    """For the path of each leaf field, whether it can hold text and a test that it has a value.

    ``[]`` stands for the elements of an array; one with a value is enough.
    """
    if isinstance(kind, StructType):
        inner = ((f.name, leaf_fields(f.dataType, f"{above}.{f.name}" if above else f.name)) for f in kind.fields)
        return {path: (text, _in_field(name, test)) for name, leaves in inner for path, (text, test) in leaves.items()}
    if isinstance(kind, ArrayType):
        return {path: (text, _in_elements(test)) for path, (text, test) in leaf_fields(kind.elementType, f"{above}[]").items()}
    return {above: ("string" in kind.simpleString(), lambda value: value.isNotNull())}


def _in_field(name: str, test: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda value: test(value[name])


def _in_elements(test: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda value: F.coalesce(F.exists(value, lambda element: test(element)), F.lit(False))


def _said(turn: Column, role: Column, text: Column) -> Column:
    return F.struct(turn.cast("long").alias("turn"), role.cast("string").alias("role"), text.cast("string").alias("text"))


def _pair(asked: Column, answered: str) -> Column:
    return F.array(_said(F.lit(0), F.lit("user"), asked), _said(F.lit(1), F.lit("assistant"), F.col(answered)))


def _elements(messages: str, role: str, text: str) -> Column:
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(messages, lambda m, i: _said(i, F.coalesce(names[m[role]], m[role]), m[text]))


@dataclass(frozen=True)
class Layout:
    """A layout's field paths and its turns as an array of ``turn, role, text``."""

    paths: tuple[str, ...]
    turns: Callable[[], Column]


#: The first layout that fits is taken, so those with more fields stand first.
LAYOUTS = (
    Layout(("messages[].role", "messages[].content"), lambda: _elements("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), lambda: _elements("conversations", "from", "value")),
    Layout(
        ("instruction", "input", "output"),
        lambda: _pair(F.concat_ws("\n\n", F.nullif("instruction", F.lit("")), F.nullif("input", F.lit(""))), "output"),
    ),
    Layout(("instruction", "output"), lambda: _pair(F.col("instruction"), "output")),
    Layout(("prompt", "completion"), lambda: _pair(F.col("prompt"), "completion")),
    Layout(("prompt", "response"), lambda: _pair(F.col("prompt"), "response")),
    Layout(("turn", "role", "text"), lambda: F.array(_said(F.col("turn"), F.col("role"), F.col("text")))),
)


def canonical_turns(records: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The turns of all records as ``conv_id, turn, role, text``.

    Records of several layouts may stand in one table, the fields of the others
    null. Each takes the first layout whose fields all have values; its further
    fields are ignored. A null text is an empty one: where no layout is complete, the
    first one counts that leaves out no text, and a null or empty list has no
    turns. A record with text that fits no layout ends the query with an error; so
    select only the fields of the conversation where others hold text. Raises
    ``ValueError`` where the table's fields fit no layout.
    """
    fields = leaf_fields(StructType([f for f in records.schema.fields if f.name != id_column]))
    there = [layout for layout in LAYOUTS if fields.keys() >= set(layout.paths)]
    if not there:
        raise ValueError(f"no chat layout has the fields {sorted(fields)}")
    bits = {path: 1 << i for i, path in enumerate(sorted({p for layout in there for p in layout.paths}))}
    other = [test(records) for path, (text, test) in fields.items() if text and path not in bits]
    held = [F.when(fields[path][1](records), bit).otherwise(0) for path, bit in bits.items()]
    held.append(F.when(reduce(or_, other), 1 << len(bits)).otherwise(0) if other else F.lit(0))
    own = [sum(bits[p] for p in layout.paths) for layout in there]
    fingerprint = F.col("_fingerprint")
    complete = [F.when(fingerprint.bitwiseAND(F.lit(mask)) == mask, layout.turns()) for layout, mask in zip(there, own, strict=True)]
    partial = [F.when(fingerprint.bitwiseAND(F.lit(~mask)) == 0, layout.turns()) for layout, mask in zip(there, own, strict=True)]
    chosen = reduce(lambda rest, case: case.otherwise(rest), reversed([*complete, *partial]), _no_layout(F.col(id_column)))
    turns = records.withColumn("_fingerprint", reduce(add, held)).select(F.col(id_column).alias("conv_id"), F.inline(chosen))
    return turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))


def _no_layout(record: Column) -> Column:
    message = F.concat(F.lit("no chat layout fits the record "), F.coalesce(record.cast("string"), F.lit("null")))
    return F.raise_error(message).cast("array<struct<turn:bigint,role:string,text:string>>")


def escape(text: Column) -> Column:
    """The text without any sign that could start a mark; ``unescape`` gives it back."""
    return F.replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "0")), F.lit(MARK), F.lit(ESCAPE + "1"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(ESCAPE + "1"), F.lit(MARK)), F.lit(ESCAPE + "0"), F.lit(ESCAPE))


def format_turns(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row for each conversation: ``conv_id, formatted, loss_spans``.

    ``formatted`` joins the marked turns in order; turns with the same number
    follow in the order of role and text, and repeated rows are turns of their own.
    ``loss_spans`` are the first character (from 0) and the length of each text
    that the model learns to write.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opening = F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit(">"), F.lit(ESCAPE + "2")), F.lit(">"))
    body = escape(F.col("text"))
    marked = (
        turns.withColumn("marked", F.concat(opening, body, F.lit(CLOSE)))
        .withColumn("place", F.count(F.lit(1)).over(in_order))
        .withColumn("end", F.sum(F.length("marked").cast("long")).over(in_order))
    )
    span = F.struct((F.col("end") - F.length(body) - len(CLOSE)).alias("start"), F.length(body).cast("long").alias("length"))
    by_place = marked.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "marked"))).alias("pieces"),
        F.array_sort(F.collect_list(F.when(F.col("role") == learned_role, span))).alias("loss_spans"),
    )
    return by_place.select("conv_id", F.array_join(F.col("pieces.marked"), "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    parts = F.filter(F.split(formatted, OPEN), lambda part: part != "")
    return F.transform(
        parts,
        lambda part: F.struct(
            unescape(F.replace(F.substring_index(part, ">", 1), F.lit(ESCAPE + "2"), F.lit(">"))).alias("role"),
            unescape(F.regexp_replace(part, rf"\A[^>]*>|{CLOSE}\z", "")).alias("text"),
        ),
    )


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before marking, joined in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of each formatted conversation, all read back from its text."""
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("learned", read_learned(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
