"""AST nodes and parser for chat templates.

Text is literal, except for ``{{ expression }}``, ``{# comment #}`` and these blocks::

    {% for message in messages %} ... {% endfor %}
    {% if condition %} ... {% elif condition %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}

A ``-`` just inside a tag delimiter strips whitespace on that side. Expressions support literals, variables, ``a.key``,
``a[key]``, ``a | filter``, ``+ - %``, comparisons, ``in``, ``and or not`` and ``a if condition else b``. Calls are
not allowed and keys use item lookup, never attribute access, so a template cannot execute arbitrary code.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class TemplateError(ValueError):
    pass


class Constant(NamedTuple):
    value: object


class Variable(NamedTuple):
    name: str


class Apply(NamedTuple):
    function: Callable
    arguments: tuple[Expression, ...]


class Conditional(NamedTuple):
    condition: Expression
    then: Expression
    otherwise: Expression


class Output(NamedTuple):
    value: Expression


class If(NamedTuple):
    condition: Expression
    then: Block
    otherwise: Block


class ForMessages(NamedTuple):
    name: str
    body: Block


class Generation(NamedTuple):
    body: Block


Expression = Constant | Variable | Apply | Conditional
Block = tuple[Output | If | ForMessages | Generation, ...]

FILTERS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
}

_LITERALS = {"true": True, "false": False, "none": None}
_TAG_RE = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, modulus: operator.index(number) % modulus,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


def parse(source: str) -> Block:
    return _block(_tokenize(source), "end of template")[0]


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield the template's tokens as ``(keyword, content)`` pairs."""
    parts = ["", *_TAG_RE.split(source), ""]
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}.")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield "literal text", text.rstrip() if tag[2:3] == "-" else text
        tag_content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "printed expression", tag_content
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", tag_content, re.DOTALL).groups()
    yield "end of template", ""


def _block(
    tokens: Iterator[tuple[str, str]], *end_keywords: str
) -> tuple[Block, str, str]:
    """Parse up to one of ``end_keywords`` and return the statements, the matched keyword and the rest of its tag."""
    statements = []
    while (token := next(tokens))[0] not in end_keywords:
        match token:
            case "literal text", text:
                statements.append(Output(Constant(text)))
            case "printed expression", source:
                statements.append(Output(_parse_expression(source)))
            case "if", condition:
                statements.append(_parse_if(tokens, condition))
            case "for", header if loop_match := re.fullmatch(
                r"(\w+)\s+in\s+messages", header
            ):
                statements.append(
                    ForMessages(loop_match[1], _block(tokens, "endfor")[0])
                )
            case "generation", "":
                statements.append(Generation(_block(tokens, "endgeneration")[0]))
            case _:
                raise TemplateError(
                    f"Expected {' or '.join(end_keywords)}, but found: {' '.join(token)}"
                )
    return tuple(statements), *token


def _parse_if(tokens: Iterator[tuple[str, str]], condition: str) -> If:
    then, end_keyword, next_condition = _block(tokens, "elif", "else", "endif")
    if end_keyword == "elif":
        return If(
            _parse_expression(condition), then, (_parse_if(tokens, next_condition),)
        )
    return If(
        _parse_expression(condition),
        then,
        _block(tokens, "endif")[0] if end_keyword == "else" else (),
    )


def _parse_expression(source: str) -> Expression:
    try:
        return _convert_ast_node(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"Not an expression: {source}") from error


def _convert_ast_node(node: ast.expr) -> Expression:
    """Convert an allowlisted Python AST node to a template expression without evaluating it. Reject all other nodes."""
    match node:
        case ast.Constant(value=str() | int() | None as value):
            return Constant(value)
        case ast.Name(id=name):
            return Constant(_LITERALS[name]) if name in _LITERALS else Variable(name)
        case ast.List(elts=items):
            return Apply(lambda *values: values, tuple(map(_convert_ast_node, items)))
        case ast.Attribute(value=value, attr=key):
            return Apply(operator.getitem, (_convert_ast_node(value), Constant(key)))
        case ast.Subscript(value=value, slice=key):
            return Apply(
                operator.getitem, (_convert_ast_node(value), _convert_ast_node(key))
            )
        case ast.BinOp(op=ast.BitOr(), left=left, right=ast.Name(id=name)) if (
            name in FILTERS
        ):
            # Template authors expect a filter to bind tighter than "+", but Python gives "|" lower precedence.
            is_arithmetic = isinstance(left, ast.BinOp) and not isinstance(
                left.op, ast.BitOr
            )
            if is_arithmetic and left.col_offset == node.col_offset:
                raise TemplateError(
                    f"Use parentheses to say what is filtered in: {ast.unparse(node)}"
                )
            return Apply(FILTERS[name], (_convert_ast_node(left),))
        case ast.BinOp(op=op, left=left, right=right) | ast.Compare(
            ops=[op], left=left, comparators=[right]
        ) if (type(op) in _OPERATORS):
            return Apply(
                _OPERATORS[type(op)],
                (_convert_ast_node(left), _convert_ast_node(right)),
            )
        case ast.UnaryOp(op=op, operand=operand) if type(op) in _OPERATORS:
            return Apply(_OPERATORS[type(op)], (_convert_ast_node(operand),))
        case ast.IfExp(test=condition, body=then, orelse=otherwise):
            return Conditional(*map(_convert_ast_node, (condition, then, otherwise)))
        case ast.BoolOp(op=op, values=[head, *tail]):
            first = _convert_ast_node(head)
            rest = _convert_ast_node(ast.BoolOp(op, tail) if len(tail) > 1 else tail[0])
            return (
                Conditional(first, rest, first)
                if isinstance(op, ast.And)
                else Conditional(first, first, rest)
            )
    raise TemplateError(f"Not allowed in a template: {ast.unparse(node)}")
