"""Format conversations as training text with turn markers and loss spans."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.batches import (
    arrow_schema,
    rows_to_batches,
    chunk_rows_by_size,
    iter_rows,
    text_or_empty,
)
from ratebook.llm.template_compiler import ChatTemplate

PARTS_SCHEMA = """conv_id BIGINT, turns_before BIGINT, n_turns BIGINT, total_turns BIGINT, text STRING,
    loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"""

_INSTRUCT_SOURCE = """
{{- bos_token }}
{%- for message in messages %}
    {%- if message.role == 'user' -%}
        [INST]{{ message.content }}[/INST]
    {%- elif message.role == 'assistant' -%}
        [REPLY]{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
    {%- else -%}
        [ROLE]{{ message.role }}[TEXT]{{ message.content }}[/TEXT]
    {%- endif %}
{%- endfor %}
{%- if add_generation_prompt %}[REPLY]{% endif -%}
"""
_INSTRUCT_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[TEXT]",
    "[/TEXT]",
)
_INSTRUCT_TURN_RE = re.compile(
    r"(?s)\[INST\](?P<user>.*?)\[/INST\]|\[REPLY\](?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[TEXT\](?P<other>.*?)\[/TEXT\]"
)


class InstructTemplate(ChatTemplate):
    """Default chat template. Accepts any roles in any order, and its output can be parsed back into turns."""

    def __init__(self, add_generation_prompt: bool = False):
        constants = {
            "bos_token": "<s>",
            "eos_token": "</s>",
            "add_generation_prompt": add_generation_prompt,
        }
        super().__init__(_INSTRUCT_SOURCE, _INSTRUCT_CONTROL_TOKENS, constants)

    def read_turns(self, text: str) -> Iterator[tuple[str, str]]:
        """Parse rendered text and yield the role and original content of each turn."""
        for turn in _INSTRUCT_TURN_RE.finditer(text):
            role = (
                self.escaping.unescape(turn["role"])
                if turn.lastgroup == "other"
                else turn.lastgroup
            )
            yield role, self.escaping.unescape(turn[turn.lastgroup])


def format_conversations(
    turns: DataFrame, template: ChatTemplate, segment_turns: int = 1024
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``text`` and ``loss_spans`` columns.

    A typical conversation produces one row. Very long conversations are distributed across tasks in segments of
    ``segment_turns`` turn numbers and split into parts of a few megabytes. Concatenating the parts in ``turns_before``
    order reproduces the full text exactly.

    Messages are sorted by ``turn`` (nulls last), then by role and text. A null role or text is treated as empty,
    duplicate rows are kept as repeated messages, and all rows with a null ``conv_id`` form one conversation. Empty
    input returns no rows, and extra columns are ignored.
    """
    messages = turns.select(
        F.col("conv_id").cast("long"),
        F.floor(F.col("turn") / segment_turns).alias("segment"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("content"),
    )

    # Prepend a header row to each segment with its message offset and the conversation's total message count.
    window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("segment"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = F.zeroifnull(F.sum("count").over(preceding)).alias("before"), F.sum(
        "count"
    ).over(unbounded).alias("total")
    headers = (
        messages.groupBy("conv_id", "segment")
        .count()
        .select("conv_id", "segment", *counts)
    )
    schema = arrow_schema(PARTS_SCHEMA)

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            _render_segments(iter_rows(batches, "content"), template), schema, "text"
        )

    return (
        messages.unionByName(headers, allowMissingColumns=True)
        .repartition("conv_id", "segment")
        .sortWithinPartitions(
            "conv_id",
            "segment",
            F.isnull("total"),
            F.asc_nulls_last("turn"),
            "role",
            "content",
        )
        .drop("turn")
        .mapInArrow(render_partition, PARTS_SCHEMA)
    )


def _render_segments(rows: Iterable[dict], template: ChatTemplate) -> Iterator[dict]:
    for (conv_id, _), segment_rows in groupby(rows, itemgetter("conv_id", "segment")):
        offset, total_turns = itemgetter("before", "total")(next(segment_rows))
        messages = (
            {"role": row["role"], "content": row["content"]} for row in segment_rows
        )
        for chunk in chunk_rows_by_size(messages, "content"):
            rendered = template.render(chunk, offset, total_turns)
            metadata = {
                "conv_id": conv_id,
                "turns_before": offset,
                "n_turns": len(chunk),
                "total_turns": total_turns,
            }
            yield {**metadata, "text": rendered.text, "loss_spans": rendered.loss_spans}
            offset += len(chunk)
