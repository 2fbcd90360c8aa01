"""Chat template compiler: folds constants, then compiles each remaining AST node to a closure."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence

from ratebook.llm.template_syntax import (
    Apply,
    Block,
    Conditional,
    Constant,
    Expression,
    ForMessages,
    Generation,
    If,
    Output,
    TemplateError,
    Variable,
    parse,
)


class ControlTokenEscaper:
    """Escapes control tokens by inserting a backslash after their first character. Existing backslashes are doubled."""

    def __init__(self, control_strings: Sequence[str]):
        if any(len(token) < 2 or "\\" in token for token in control_strings):
            raise TemplateError(
                "A control string needs two characters or more, and no backslash."
            )
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_strings
        )
        self._unsafe = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        return self._unsafe.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


class RenderBuffer:
    """Accumulates rendered text and the spans of its generation blocks, as code point offsets."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.loss_spans: list[tuple[int, int]] = []

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


Writer = Callable[[dict, RenderBuffer], None]


class ChatTemplate:
    """A template with exactly one loop over ``messages``, so any slice of a conversation can be rendered independently.

    Each message exposes ``role`` and ``content``, and ``loop`` exposes ``index``, ``index0``, ``first``, ``last`` and
    ``length``. ``constants`` defines additional template variables. Values interpolated from a message are escaped;
    literal template text is not.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str],
        constants: Mapping[str, object] | None = None,
    ):
        self.escaping = ControlTokenEscaper(control_strings)
        self.tree = fold_constants(
            parse(source),
            {name: Constant(value) for name, value in (constants or {}).items()},
        )
        loop_indices = [
            i
            for i, statement in enumerate(self.tree)
            if isinstance(statement, ForMessages)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs exactly one loop over the messages, outside other blocks."
            )
        (index,) = loop_indices
        self._name, body = self.tree[index]
        self._opening, self._turn, self._closing = map(
            self._block, (self.tree[:index], body, self.tree[index + 1 :])
        )

    def render(
        self,
        messages: Sequence[Mapping[str, str]],
        offset: int = 0,
        total: int | None = None,
    ) -> RenderBuffer:
        """Render a full conversation, or the slice starting at ``offset`` in a conversation of ``total`` messages."""
        total = offset + len(messages) if total is None else total
        buffer = RenderBuffer()
        if offset == 0:
            self._opening({}, buffer)
        for i, message in enumerate(messages, offset):
            loop = {
                "index": i + 1,
                "index0": i,
                "first": i == 0,
                "last": i + 1 == total,
                "length": total,
            }
            self._turn({"loop": loop, self._name: message}, buffer)
        if offset + len(messages) == total:
            self._closing({}, buffer)
        return buffer

    def _block(self, block: Block, generating: bool = False) -> Writer:
        writers = [self._statement(statement, generating) for statement in block]

        def write_all(scope: dict, buffer: RenderBuffer) -> None:
            for write in writers:
                write(scope, buffer)

        return writers[0] if len(writers) == 1 else write_all

    def _statement(
        self, statement: Output | If | ForMessages | Generation, generating: bool
    ) -> Writer:
        match statement:
            case Output(Constant(text)):
                return lambda scope, buffer: buffer.write(text)
            case Output(expression):
                evaluate = _compile_expression(expression)
                escape = self.escaping.escape
                return lambda scope, buffer: buffer.write(escape(str(evaluate(scope))))
            case If(condition, then, otherwise):
                predicate = _compile_expression(condition)
                write_then = self._block(then, generating)
                write_else = self._block(otherwise, generating)
                return lambda scope, buffer: (
                    write_then if predicate(scope) else write_else
                )(scope, buffer)
            case Generation(body) if not generating:
                return _with_generation_span(self._block(body, generating=True))
        raise TemplateError("Neither the loop nor a generation block may be nested.")


def fold_constants(block: Block, bindings: Mapping[str, Constant | Variable]) -> Block:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal text."""
    folded = []
    for statement in _fold_statements(block, bindings):
        match folded[-1:], statement:
            case _, Output(Constant("")):
                pass
            case [Output(Constant(previous_text))], Output(Constant(text)):
                folded[-1] = Output(Constant(previous_text + text))
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statements(
    block: Block, bindings: Mapping[str, Constant | Variable]
) -> Iterator:
    for statement in block:
        match statement:
            case Output(expression):
                yield from _expand_output(_fold_expression(expression, bindings))
            case If(condition, then, otherwise):
                condition = _fold_expression(condition, bindings)
                if isinstance(condition, Constant):
                    yield from fold_constants(
                        then if condition.value else otherwise, bindings
                    )
                else:
                    yield If(
                        condition,
                        fold_constants(then, bindings),
                        fold_constants(otherwise, bindings),
                    )
            case ForMessages(name, body):
                yield ForMessages(
                    name,
                    fold_constants(
                        body,
                        {**bindings, name: Variable(name), "loop": Variable("loop")},
                    ),
                )
            case Generation(body):
                yield Generation(fold_constants(body, bindings))


def _fold_expression(
    expression: Expression, bindings: Mapping[str, Constant | Variable]
) -> Expression:
    match expression:
        case Variable(name):
            if name not in bindings:
                raise TemplateError(f"Unknown name: {name}")
            return bindings[name]
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, bindings) for argument in arguments
            )
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, LookupError, ArithmeticError) as error:
                raise TemplateError(
                    f"An expression can never be computed: {error}"
                ) from error
        case Conditional():
            condition, then, otherwise = (
                _fold_expression(operand, bindings) for operand in expression
            )
            if isinstance(condition, Constant):
                return then if condition.value else otherwise
            return Conditional(condition, then, otherwise)
    return expression


def _expand_output(expression: Expression) -> Iterator[Output | If]:
    """Split concatenations and conditionals into separate outputs so that only message values are escaped."""
    match expression:
        case Constant(value):
            yield Output(Constant(str(value)))
        case Apply(operator.add, operands) if _contains_string_literal(expression):
            for operand in operands:
                yield from _expand_output(operand)
        case Conditional(condition, then, otherwise):
            yield If(
                condition, tuple(_expand_output(then)), tuple(_expand_output(otherwise))
            )
        case _:
            yield Output(expression)


def _contains_string_literal(expression: Expression) -> bool:
    match expression:
        case Apply(operator.add, (left, right)) | Conditional(_, left, right):
            return _contains_string_literal(left) or _contains_string_literal(right)
    return isinstance(expression, Constant) and isinstance(expression.value, str)


def _compile_expression(expression: Expression) -> Callable[[dict], object]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            return operator.itemgetter(name)
        case Apply(function, arguments):
            evaluators = [_compile_expression(argument) for argument in arguments]
            return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])
    predicate, then, otherwise = map(_compile_expression, expression)
    return lambda scope: then(scope) if predicate(scope) else otherwise(scope)


def _with_generation_span(write: Writer) -> Writer:
    def write_and_record_span(scope: dict, buffer: RenderBuffer) -> None:
        start = buffer.length
        write(scope, buffer)
        buffer.loss_spans.append((start, buffer.length))

    return write_and_record_span
