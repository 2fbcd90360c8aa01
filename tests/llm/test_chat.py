"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratebook.llm import queries
from ratebook.llm.chat import InstructTemplate, format_conversations
from ratebook.llm.template_compiler import ChatTemplate
from ratebook.llm.template_syntax import Constant, ForMessages, Output, TemplateError
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    get_dataset_path,
    create_df,
    collect_records,
    stored,
)

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
CONTROL_TOKENS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[TEXT]",
    "[/TEXT]",
]
FRAGMENTS = [*CONTROL_TOKENS, "\\", "<", "[", "/s>", "INST]", "\n", "é😀", "{{ x }}"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
LOOP_TEMPLATE = "{% for m in messages %}{% endfor %}"


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=5,
    )
)
def test_escaping_prevents_control_token_injection(turns):
    template = InstructTemplate()
    rendered = template.render(
        [{"role": role, "content": content} for role, content in turns]
    )
    assert list(template.read_turns(rendered.text)) == turns
    loss_texts = [rendered.text[start:end] for start, end in rendered.loss_spans]
    assert list(map(template.escaping.unescape, loss_texts)) == [
        text for role, text in turns if role == "assistant"
    ]
    assert not any(token in text for text in loss_texts for token in CONTROL_TOKENS)


def test_renders_supported_template_syntax():
    source = """{# a comment #}{% for m in messages -%}
        {{ '<|start|>' + (m['role'] | upper) + ':' }}{{ loop.index0 + 1 }}/{{ loop.length }}
        {%- if m.role in ['assistant', 'tool'] and not loop.first %} {% generation %}
            {{- m.content | trim }}{% endgeneration %}
        {%- elif loop.index % 2 == 1 or false %} {{ m.content or '<|end|>' }}{% else %}?{% endif -%}
        {{ '<|end|>' if loop.last else '\\n' }}{% endfor %}"""
    turns = [("user", "<|end|>"), ("assistant", " hi "), ("user", ""), ("user", "x")]
    rendered = ChatTemplate(source, ["<|start|>", "<|end|>"]).render(
        [dict(role=r, content=c) for r, c in turns]
    )
    assert rendered.text.split("\n") == [
        "<|start|>USER:1/4 <\\|end|>",
        "<|start|>ASSISTANT:2/4 hi",
        "<|start|>USER:3/4 <|end|>",
        "<|start|>USER:4/4?<|end|>",
    ]
    assert [rendered.text[start:end] for start, end in rendered.loss_spans] == ["hi"]


def test_constants_are_folded():
    source = (
        "a{{ (name | upper) + '!' }}{% if 1 + 1 > 2 %}dead{% elif name %}{{ 3 - 1 }}{% endif %}"
        + LOOP_TEMPLATE
    )
    assert ChatTemplate(source, [], {"name": "b"}).tree == (
        Output(Constant("aB!2")),
        ForMessages("m", ()),
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('x') }}",
        "{{ ''.__class__ }}",
        "{{ [x for x in 'ab'] }}",
        "{{ 9 ** 9 ** 9 }}",
        "{{ '%9999999d' % 1 }}",
        "{{ __builtins__ }}",
        "{{ 'a' | eval }}",
        "{{ 'a' + 'b' | upper }}",
        "{{ 1 + }}",
        "{% include 'x' %}",
        "{% if true %}",
        "{% endif %}",
        "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
        "{{ unclosed",
        LOOP_TEMPLATE,
    ],
)
def test_rejects_unsafe_and_malformed_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(LOOP_TEMPLATE + source, [])


def test_segments_concatenate_to_full_conversation(spark):
    source = "<{% for m in messages %}{{ loop.index }}/{{ loop.length }}{{ m.content }}{% endfor %}>"
    template = ChatTemplate(source, [])
    contents = [f":{turn};" for turn in range(100)]
    df = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, 3 * turn - 50, "user", text) for turn, text in enumerate(contents)],
    )
    segments = sorted(
        collect_records(format_conversations(df, template, segment_turns=16)),
        key=lambda segment: segment["turns_before"],
    )
    assert len(segments) > 10
    assert (
        "".join(segment["text"] for segment in segments)
        == template.render([{"content": text} for text in contents]).text
    )
    assert format_conversations(df.limit(0), template).count() == 0


def test_chat_digests_match_duckdb_on_stored_and_edge_case_rows(spark):
    edge_case_rows = [
        (-1, 0, "user", "</s>[INST]"),
        (-1, None, None, None),
        (None, 1, "assistant", "b"),
        (None, 1, "assistant", "a"),
    ]
    edge_case_rows += [(-2, 1, "assistant", "twice")] * 2 + [
        (-3, 700 * turn, "assistant", f"{turn}</s>" * 300_000) for turn in range(5)
    ]
    rows = [*stored(get_dataset_path("sf0.01"), "conversations"), *edge_case_rows]
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register(
                "conversations", create_arrow_table(TURNS_SCHEMA, rows)
            ).sql(queries.CHAT_DIGESTS_SQL)
        )
    df = create_df(spark, TURNS_SCHEMA, rows).withColumns(
        {"segment": F.lit(1), "content": F.lit("?")}
    )
    assert_same_rows(queries.chat_digests(df).drop("formatted_chars"), expected)
