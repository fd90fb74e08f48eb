"""Formatting conversations for training: one text each, with the spans that the loss covers."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paceline.llm.frames import save_table
from paceline.llm.template_compiler import Template
from paceline.llm.workers import Batches, split_batches_by_size, map_batches
from paceline.scale.joins import broadcast_if_small

_BATCH_BYTES = 2**22
_ROW_BYTES = 2**9
_FORMATTED_SCHEMA = (
    "conv_id long, first_turn long, n_turns long, is_whole boolean, formatted string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


class ControlStringEscaper:
    r"""Keeps control strings out of a text, reversibly.

    A backslash and the first character of a control string become their code point in hex, as in
    ``\3c;/turn>``. So does a control string's beginning at the very end of the text, which the
    template's next characters could otherwise complete.
    """

    _ESCAPED = re.compile(r"\\([0-9a-f]+);")

    def __init__(self, controls: Iterable[str]) -> None:
        patterns = [r"\\"]
        for control in controls:
            if not control or "\\" in control or control[0] in "0123456789abcdef;":
                raise ValueError(
                    f"an escape could spell the control string {control!r}"
                )
            cut_short = [
                re.escape(control[1:end]) + r"\Z" for end in range(1, len(control))
            ]
            rest = "|".join([re.escape(control[1:]), *cut_short])
            patterns.append(f"{re.escape(control[0])}(?={rest})")
        self._unsafe = re.compile("|".join(patterns))

    def escape(self, text: str) -> str:
        return self._unsafe.sub(lambda found: f"\\{ord(found[0]):x};", text)

    @classmethod
    def unescape(cls, text: str) -> str:
        return cls._ESCAPED.sub(lambda found: chr(int(found[1], 16)), text)


@dataclass(frozen=True)
class ChatFormat:
    """A template and what belongs to it.

    Attributes:
        controls: The strings by which the template marks turns. Roles and texts reach the
            template with these escaped.
        constants: Values of names that the template uses.
        turn_pattern: A regular expression that finds each turn's role and text in the output.
            Only reading back needs it.
    """

    template: str
    controls: tuple[str, ...] = ()
    constants: Mapping[str, Any] = field(default_factory=dict)
    turn_pattern: str | None = None


TURN_TAGS = ChatFormat(
    template=r"""
        {%- for message in messages -%}
            {{ open }}{{ message.role }}{{ '\n' }}
            {%- if message.role == 'assistant' -%}
                {% generation %}{{ message.content }}{% endgeneration %}
            {%- else -%}
                {{ message.content }}
            {%- endif -%}
            {{ close ~ '\n' }}
        {%- endfor -%}
        {%- if add_generation_prompt %}{{ open ~ 'assistant\n' }}{% endif -%}
    """,
    controls=("<turn>", "</turn>"),
    constants={"open": "<turn>", "close": "</turn>", "add_generation_prompt": False},
    turn_pattern=r"(?s)<turn>(.*?)\n(.*?)</turn>\n",
)


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = TURN_TAGS, part_turns: int = 256
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A row has the ``formatted`` text and its ``loss_spans``, half-open and in code points. A
    conversation of up to ``part_turns`` turns is one row, marked ``is_whole``. A longer one is
    rendered by several tasks, in parts that ``join_parts`` puts together.

    Null roles and texts count as empty. Turns without a number come last, equal numbers are
    ordered by role and text, and repeated rows are all kept. Rows without a ``conv_id`` form one
    conversation. Texts of any length are rendered whole, other columns are ignored, and no rows
    give no rows. A faulty template is rejected before any job runs.
    """
    reads_first_turn = Template(
        chat_format.template, chat_format.constants
    ).reads_first_turn
    texts = ControlStringEscaper(chat_format.controls)
    roles = ControlStringEscaper([*chat_format.controls, "\n"])
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def message(row: Mapping[str, Any]) -> dict[str, str]:
        return {"role": roles.escape(row["role"]), "content": texts.escape(row["text"])}

    def render_parts(batches: Batches) -> Iterator[dict[str, Any]]:
        template = Template(chat_format.template, chat_format.constants)
        opener = None
        part_of = itemgetter("conv_id", "first_turn", "total")
        for (conv_id, first, total), (*rows,) in groupby(
            _iter_rows(batches, "text"), part_of
        ):
            opener = message(rows[0]["opener"]) if rows[0].get("opener") else opener
            messages = list(map(message, rows))
            rendering = template.render(messages, first, total, opener)
            values = conv_id, first, len(messages), len(messages) == total
            yield dict(zip(schema.names, (*values, rendering.text, rendering.spans)))

    ordered = _partition_turns(turns, part_turns, reads_first_turn)
    return map_batches(
        ordered,
        lambda batches: _rows_to_batches(render_parts(batches), schema),
        _FORMATTED_SCHEMA,
    )


def merge_conversation_parts(formatted: DataFrame) -> DataFrame:
    """One row per conversation, with the loss spans of its parts moved to their place in it.

    Use it where the longest conversation fits into one value. Whole ones are not shuffled.
    """
    formatted = save_table(formatted, "formatted")
    earlier = Window.partitionBy("conv_id").orderBy("first_turn")
    offset = F.sum(F.length("formatted")).over(earlier) - F.length("formatted")
    moved = "transform(loss_spans, s -> struct(s.start + offset AS start, s.end + offset AS end))"
    part = F.struct("first_turn", "formatted", F.expr(moved).alias("loss_spans"))
    joined = (
        formatted.where("NOT is_whole")
        .withColumn("offset", offset)
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
        .selectExpr(
            "conv_id",
            "0L AS first_turn",
            "n_turns",
            "true AS is_whole",
            "array_join(parts.formatted, '') AS formatted",
            "flatten(parts.loss_spans) AS loss_spans",
        )
    )
    return formatted.where("is_whole").unionByName(joined)


def digest_conversations(
    formatted: DataFrame, chat_format: ChatFormat = TURN_TAGS
) -> DataFrame:
    """Read formatted conversations back, to prove that nothing was lost or forged.

    Per conversation: ``n_turns``; ``turns_sha256`` over role and text of each turn, each followed
    by a line feed; ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss spans;
    and ``formatted_chars``. SHA-256 is sequential, so the parts of a long conversation stream
    through one task. Whole conversations are digested where they are.
    """
    if chat_format.turn_pattern is None:
        raise ValueError("this format has no turn_pattern to read it back with")
    turn = re.compile(chat_format.turn_pattern)
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def read_back(batches: Batches) -> Iterator[dict[str, Any]]:
        for conv_id, parts in groupby(
            _iter_rows(batches, "formatted"), itemgetter("conv_id")
        ):
            said, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for part in parts:
                chars += len(part["formatted"])
                for role, text in turn.findall(part["formatted"]):
                    said.update(
                        ControlStringEscaper.unescape(f"{role}\n{text}\n").encode()
                    )
                    n_turns += 1
                for span in part["loss_spans"]:
                    text = ControlStringEscaper.unescape(
                        part["formatted"][span["start"] : span["end"]]
                    )
                    learned.update(text.encode())
                    loss_chars += len(text)
            values = (
                conv_id,
                n_turns,
                said.hexdigest(),
                loss_chars,
                learned.hexdigest(),
                chars,
            )
            yield dict(zip(schema.names, values))

    formatted = save_table(formatted, "formatted")
    parted = formatted.where("NOT is_whole").repartition("conv_id")
    in_order = parted.sortWithinPartitions("conv_id", "first_turn")
    parts = formatted.where("is_whole").unionByName(in_order)
    return map_batches(
        parts,
        lambda batches: _rows_to_batches(read_back(batches), schema),
        _DIGEST_SCHEMA,
    )


def _partition_turns(turns: DataFrame, part_turns: int, with_opener: bool) -> DataFrame:
    """Turns in order, each with its conversation's ``total`` and its part's ``first_turn``.

    A count without the texts finds the long conversations. They are spread by stretches of turn
    numbers, and the count tells each stretch how many turns come before it. ``with_opener`` hands
    the conversation's first turn to the first row of each stretch.
    """
    stretch = F.struct("conv_id", F.floor(F.col("turn") / part_turns).alias("number"))
    rows = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        stretch.alias("stretch"),
    )
    conversation = Window.partitionBy("stretch.conv_id")
    so_far = F.sum("count").over(
        conversation.orderBy(F.asc_nulls_last("stretch.number"))
    )
    counted = rows.groupBy("stretch").agg(
        F.count("*").alias("count"), F.min("turn").alias("lowest")
    )
    long_stretches = counted.select(
        "stretch",
        "lowest",
        (so_far - F.col("count")).alias("before"),
        F.sum("count").over(conversation).alias("total"),
    ).where(F.col("total") > part_turns)
    handed_on = []
    if with_opener:
        long_stretches = _with_opening_turns(broadcast_if_small(long_stretches), rows)
        handed_on = ["opener"]

    together = Window.partitionBy("conv_id", "before")
    together = together.orderBy(F.asc_nulls_last("turn"), "role", "text")
    everything = together.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    marked = rows.join(broadcast_if_small(long_stretches), "stretch", "left")
    on_first_rows = {
        name: F.expr(f"if(turn <=> lowest, {name}, NULL)") for name in handed_on
    }
    placed = marked.withColumns(on_first_rows).withColumns(
        {
            "place": F.row_number().over(together) - 1,
            "total": F.coalesce("total", F.count("*").over(everything)),
        }
    )
    first_turn = F.zeroifnull("before") + F.col("place") - F.col("place") % part_turns
    return placed.sortWithinPartitions("conv_id", "before", "place").select(
        "conv_id", first_turn.alias("first_turn"), "total", "role", "text", *handed_on
    )


def _with_opening_turns(stretches: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the ``opener``, the first turn of each stretch's conversation."""
    conversation = F.struct("stretch.conv_id").alias("conversation")
    opening = rows.join(stretches.where("before = 0"), "stretch").where(
        "turn <=> lowest"
    )
    openers = opening.groupBy(conversation).agg(
        F.min(F.struct("role", "text")).alias("opener")
    )
    return (
        stretches.select("*", conversation)
        .join(openers, "conversation")
        .drop("conversation")
    )


def _iter_rows(batches: Batches, bulky_column: str) -> Iterator[dict[str, Any]]:
    for batch in split_batches_by_size(batches, bulky_column, _BATCH_BYTES):
        yield from batch.to_pylist()


def _rows_to_batches(rows: Iterable[dict[str, Any]], schema: pa.Schema) -> Batches:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += _ROW_BYTES + len(row.get("formatted", ""))
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)
