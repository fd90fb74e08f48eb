"""Abstract syntax tree (AST) nodes and parser for chat templates.

The language is a small subset of Jinja::

    {{ expression }}   {# comment #}   {% set name = expression %}
    {% if test %} {% elif test %} {% else %} {% endif %}
    {% for name in expression %} {% endfor %}
    {% generation %} text that the model should learn to write {% endgeneration %}

A ``-`` inside either tag delimiter strips the adjacent whitespace. Expressions support strings,
integers, lists, ``true``, ``false``, ``none``, names, ``a.b``, ``a[b]``, ``a[b:c]``,
``a | filter(b)``, ``+ - % ~``, comparisons, ``in``, ``is defined``, ``is none``, ``is string``,
``not``, ``and``, ``or`` and ``a if test else b``. Calls, imports and macros are not supported.
"""

from __future__ import annotations

import ast
import re
from collections import deque
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator, filter or test applied to its operands."""

    operation: str
    operands: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """A short-circuiting conditional expression, also used to represent ``and`` and ``or``."""

    test: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class Emit:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class For:
    name: str
    items: Expression
    body: Block


@dataclass(frozen=True)
class Generation:
    body: Block


Expression = Constant | Name | Apply | Conditional
Statement = Emit | Assign | If | For | Generation
Block = tuple[Statement, ...]

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*" """.strip()
_TAG = re.compile(
    rf"""(?:\s*(?=\{{[{{%\#]-))?
    (?: \{{\{{-? (?P<output> (?:{_STRING}|[^'"])*? ) (?: -\}}\}}\s* | \}}\}} )
      | \{{%-?   (?P<statement> (?:{_STRING}|[^'"])*? ) (?: -%\}}\s* | %\}} )
      | \{{\#    .*? (?: -\#\}}\s* | \#\}} )
      | (?P<unclosed> \{{[{{%\#] ) )""",
    re.VERBOSE | re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_BINARY_OPERATORS = (
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
)
_OPEN, _CLOSE = "{%", "%}"


def parse(source: str) -> Block:
    """Parse template source into an AST."""
    parser = _Parser(_tokenize(source))
    return parser.block()


def _tokenize(source: str) -> deque[str]:
    """Tokenize a template, converting plain text and ``{{ }}`` tags to ``print`` statements."""
    tokens: deque[str] = deque()
    position = 0
    for tag in [*_TAG.finditer(source), None]:
        if text := source[position : tag.start() if tag else None]:
            tokens += [_OPEN, "print", repr(text), _CLOSE]
        if tag is None:
            break
        position = tag.end()
        if tag["unclosed"]:
            raise TemplateError(f"the tag at character {tag.start()} is never closed")
        if tag["output"] is not None:
            tokens += [_OPEN, "print", *_TOKEN.findall(tag["output"]), _CLOSE]
        elif tag["statement"] is not None:
            tokens += [_OPEN, *_TOKEN.findall(tag["statement"]), _CLOSE]
    return tokens


@dataclass
class _Parser:
    """Recursive descent parser that consumes a token queue."""

    tokens: deque[str]

    def block(self, *end_tags: str) -> Block:
        """Parse statements until the end of input or one of ``end_tags`` is reached."""
        statements = []
        while self.accept(_OPEN):
            if self.tokens[0] in end_tags:
                return tuple(statements)
            statements.append(self.statement())
            self.expect(_CLOSE)
        if end_tags:
            raise TemplateError(f"{end_tags[-1]} is missing")
        return tuple(statements)

    def body(self, end_tag: str) -> Block:
        self.expect(_CLOSE)
        statements = self.block(end_tag)
        self.expect(end_tag)
        return statements

    def statement(self) -> Statement:
        match self.tokens.popleft():
            case "print":
                return Emit(self.expression())
            case "set":
                name = self.name()
                self.expect("=")
                return Assign(name, self.expression())
            case "if":
                return self.branches()
            case "for":
                name = self.name()
                self.expect("in")
                return For(name, self.expression(), self.body("endfor"))
            case "generation":
                return Generation(self.body("endgeneration"))
            case other:
                raise TemplateError(f"unexpected statement {other!r}")

    def branches(self) -> If:
        test = self.expression()
        self.expect(_CLOSE)
        then = self.block("elif", "else", "endif")
        match self.tokens.popleft():
            case "elif":
                return If(test, then, (self.branches(),))
            case "else":
                return If(test, then, self.body("endif"))
        return If(test, then, ())

    def expression(self) -> Expression:
        value = self.disjunction()
        if not self.accept("if"):
            return value
        test = self.disjunction()
        return Conditional(
            test, value, self.expression() if self.accept("else") else Constant(None)
        )

    def disjunction(self) -> Expression:
        left = self.conjunction()
        return (
            Conditional(left, left, self.disjunction()) if self.accept("or") else left
        )

    def conjunction(self) -> Expression:
        left = self.negation()
        return (
            Conditional(left, self.conjunction(), left) if self.accept("and") else left
        )

    def negation(self) -> Expression:
        return (
            Apply("not", (self.negation(),)) if self.accept("not") else self.binary(0)
        )

    def binary(self, precedence: int) -> Expression:
        if precedence == len(_BINARY_OPERATORS):
            return self.postfix()
        left = self.binary(precedence + 1)
        while self.tokens[0] in _BINARY_OPERATORS[precedence]:
            operation = self.tokens.popleft()
            if operation == "not":
                self.expect("in")
                operation = "not in"
            left = Apply(operation, (left, self.binary(precedence + 1)))
        return left

    def postfix(self) -> Expression:
        value = self.atom()
        while True:
            if self.accept("."):
                value = Apply("[]", (value, Constant(self.name())))
            elif self.accept("["):
                value = self.subscript(value)
                self.expect("]")
            elif self.accept("is"):
                is_negated = self.accept("not")
                value = Apply(f"is {self.name()}", (value,))
                value = Apply("not", (value,)) if is_negated else value
            elif self.accept("|"):
                name = self.name()
                value = Apply(
                    f"|{name}", (value, *(self.listed(")") if self.accept("(") else ()))
                )
            else:
                return value

    def subscript(self, container: Expression) -> Expression:
        start = Constant(None) if self.tokens[0] == ":" else self.expression()
        if not self.accept(":"):
            return Apply("[]", (container, start))
        end = Constant(None) if self.tokens[0] == "]" else self.expression()
        return Apply("[:]", (container, start, end))

    def atom(self) -> Expression:
        if self.accept("("):
            inner = self.expression()
            self.expect(")")
            return inner
        if self.accept("["):
            return Apply("list", self.listed("]"))
        if self.accept("-"):
            return Apply("-", (Constant(0), self.atom()))
        if self.tokens[0].isdecimal():
            return Constant(int(self.tokens.popleft()))
        if self.tokens[0][0] in "'\"":
            return Constant(
                ast.literal_eval(self.tokens.popleft().replace("\n", r"\n"))
            )
        name = self.name()
        return (
            Constant(_LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Name(name)
        )

    def listed(self, closing_token: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(closing_token):
            if items:
                self.expect(",")
            items.append(self.expression())
        return tuple(items)

    def name(self) -> str:
        if not self.tokens[0].isidentifier():
            raise TemplateError(f"expected a name, found {self.tokens[0]!r}")
        return self.tokens.popleft()

    def accept(self, token: str) -> bool:
        found = bool(self.tokens) and self.tokens[0] == token
        if found:
            self.tokens.popleft()
        return found

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise TemplateError(f"expected {token!r}, found {self.tokens[0]!r}")
