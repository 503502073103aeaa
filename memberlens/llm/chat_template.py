"""A small template language for conversations, compiled to Python functions.

A template is one loop over the messages::

    {% for message in messages %}<|im_start|>{{ message.role | escape }}<|im_sep|>
    {%- if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}
    {%- else %}{{ message.text | escape }}{% endif %}<|im_end|>{% endfor %}

Inside the loop stand text, ``{{ expression }}``, ``if``/``elif``/``else`` and ``generation``
blocks, which mark what a model should learn to write.  ``{%-`` drops the white space before
a tag.  Expressions know the fields of a message, constants, ``==``, ``!=``, ``in``,
``and``, ``or``, ``not``, ``+``, ``a if b else c``, and the filters ``escape``, ``trim``, ``upper`` and
``lower``, which apply to a sum as a whole.  Nothing else can be reached: no attributes of Python objects, no calls.

Because a message is rendered without looking at its neighbours, any run of a conversation
can be rendered on its own, and a conversation of any length in parts.

The source is parsed into a tree, constant parts are worked out once, and each remaining node
becomes one closure.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

Value = str | int | float | bool | None
Scope = Mapping[str, Value]
TAG = re.compile(r"(\s*\{%-|\{%|\{\{)\s*(.*?)\s*(?:%\}|\}\})", re.DOTALL)


class TemplateError(ValueError):
    """The template uses something that the language doesn't have."""


class Controls:
    """Control strings, and a reversible way to write them inside ordinary text.

    A text's own control strings get a backslash after their first character, and those that
    already have backslashes there get one more; so nothing in an escaped text is a control
    string, and taking one backslash away restores it."""

    def __init__(self, strings: Sequence[str]):
        starts = "".join({s[0] for s in strings})
        if "\\" in "".join(strings) or any(set(s[1:]) & set(starts) for s in strings):
            raise TemplateError("a control string holds a backslash or the start of another one")
        self.strings = tuple(strings)
        either = "|".join(re.escape(s[0]) + r"(?=\\*" + re.escape(s[1:]) + ")" for s in sorted(strings))
        self._start = re.compile(either)
        self._escaped = re.compile("|".join(f"(?<={re.escape(s[0])})" + r"\\(?=\\*" + re.escape(s[1:]) + ")" for s in sorted(strings)))

    def escape(self, text: str) -> str:
        return self._start.sub(lambda start: start[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub("", text)


# ---------------------------------------------------------------- syntax tree

@dataclass(frozen=True)
class Constant:
    value: Value


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Apply:
    """A function of other expressions; it depends on nothing else."""
    function: Callable[..., Value]
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Choice:
    """``when`` if the condition holds, else ``otherwise``; only one of them is evaluated."""
    condition: Expression
    when: Expression
    otherwise: Expression


Expression = Constant | Field | Apply | Choice


@dataclass
class Output:
    value: Expression


@dataclass
class Branch:
    condition: Expression
    body: list[Statement] = field(default_factory=list)
    otherwise: list[Statement] = field(default_factory=list)


@dataclass
class Generation:
    body: list[Statement] = field(default_factory=list)


Statement = Output | Branch | Generation

COMPARISONS: dict[type, Callable[[Value, Value], Value]] = {
    ast.Eq: lambda a, b: a == b, ast.NotEq: lambda a, b: a != b,
    ast.In: lambda a, b: written(a) in written(b), ast.NotIn: lambda a, b: written(a) not in written(b)}


def written(value: Value) -> str:
    """A value as text; nothing for null."""
    return "" if value is None else str(value)


class _Parser:
    def __init__(self, source: str, controls: Controls):
        self.filters = {"escape": lambda v: controls.escape(written(v)), "trim": lambda v: written(v).strip(),
                        "upper": lambda v: written(v).upper(), "lower": lambda v: written(v).lower()}
        self.parts: list[tuple[str, str]] = []  # kind (text, show, tag) and content
        at = 0
        for tag in TAG.finditer(source):
            self.parts.append(("text", source[at:tag.start()]))
            self.parts.append(("show" if tag[1] == "{{" else "tag", tag[2]))
            at = tag.end()
        self.parts.append(("text", source[at:]))
        self.parts = [p for p in self.parts if p != ("text", "")]
        self.at = 0

    def template(self) -> list[Statement]:
        kind, content = self.parts[0] if self.parts else ("text", "")
        loop = re.fullmatch(r"for\s+(\w+)\s+in\s+messages", content) if kind == "tag" else None
        if not loop:
            raise TemplateError("a template starts with a loop over messages")
        self.message, self.at = loop[1], 1
        body = self.block("endfor")
        if self.at < len(self.parts):
            raise TemplateError("nothing may follow the loop over messages")
        return body

    def block(self, *ends: str) -> list[Statement]:
        """Statements up to a tag that starts with one of ``ends``, which is passed."""
        found: list[Statement] = []
        while self.at < len(self.parts):
            kind, content = self.parts[self.at]
            self.at += 1
            word = content.split(None, 1)[0] if kind == "tag" and content else ""
            if kind != "tag":
                found.append(Output(Constant(content) if kind == "text" else self.expression(content)))
            elif word in ends:
                self.end = content
                return found
            elif word == "if":
                found.append(self.branch(content[2:]))
            elif content == "generation":
                found.append(Generation(self.block("endgeneration")))
            else:
                raise TemplateError(f"unknown tag: {content}")
        raise TemplateError(f"missing tag: {ends[0]}")

    def branch(self, condition: str) -> Branch:
        node = Branch(self.expression(condition), self.block("endif", "elif", "else"))
        if self.end.startswith("elif"):
            node.otherwise = [self.branch(self.end[4:])]
        elif self.end == "else":
            node.otherwise = self.block("endif")
        return node

    def expression(self, source: str) -> Expression:
        try:
            return self.node(ast.parse(source.strip(), mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"not an expression: {source}") from error

    def node(self, node: ast.expr) -> Expression:
        match node:
            case ast.Constant(value=str() | int() | float() | None as value):
                return Constant(value)
            case ast.Attribute(value=ast.Name(id=self.message), attr=name) | ast.Subscript(value=ast.Name(id=self.message), slice=ast.Constant(value=str() as name)):
                return Field(name)
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in self.filters:
                return folded(Apply(self.filters[name], (self.node(left),)))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return folded(Apply(lambda a, b: written(a) + written(b), (self.node(left), self.node(right))))
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                return folded(Apply(lambda a: not a, (self.node(operand),)))
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARISONS:
                return folded(Apply(COMPARISONS[type(op)], (self.node(left), self.node(right))))
            case ast.BoolOp(op=op, values=[first, *rest]):
                left, right = self.node(first), self.node(rest[0] if len(rest) == 1 else ast.BoolOp(op, rest))
                return folded(Choice(left, right, left) if isinstance(op, ast.And) else Choice(left, left, right))
            case ast.IfExp(test=test, body=when, orelse=otherwise):
                return folded(Choice(self.node(test), self.node(when), self.node(otherwise)))
        raise TemplateError(f"not allowed: {ast.unparse(node)}")


def folded(node: Apply | Choice) -> Expression:
    """Work out a node that depends on constants only."""
    if isinstance(node, Choice):
        return node if not isinstance(node.condition, Constant) else node.when if node.condition.value else node.otherwise
    if all(isinstance(a, Constant) for a in node.arguments):
        return Constant(node.function(*[a.value for a in node.arguments]))
    return node


def simplified(body: list[Statement]) -> list[Statement]:
    """Take branches with a constant condition, and join constant outputs that follow each other."""
    found: list[Statement] = []
    for node in body:
        if isinstance(node, Branch):
            node = Branch(node.condition, simplified(node.body), simplified(node.otherwise))
            parts = [node] if not isinstance(node.condition, Constant) else node.body if node.condition.value else node.otherwise
        else:
            parts = [Generation(simplified(node.body))] if isinstance(node, Generation) else [node]
        for part in parts:
            before = found[-1] if found else None
            if (isinstance(part, Output) and isinstance(part.value, Constant)
                    and isinstance(before, Output) and isinstance(before.value, Constant)):
                found[-1] = Output(Constant(written(before.value.value) + written(part.value.value)))
            else:
                found.append(part)
    return found


# ---------------------------------------------------------------- closures

def _value(node: Expression) -> Callable[[Scope], Value]:
    if isinstance(node, Constant):
        return lambda scope, value=node.value: value
    if isinstance(node, Field):
        return lambda scope, name=node.name: scope.get(name)
    if isinstance(node, Choice):
        condition, when, otherwise = _value(node.condition), _value(node.when), _value(node.otherwise)
        return lambda scope: when(scope) if condition(scope) else otherwise(scope)
    function, arguments = node.function, [_value(a) for a in node.arguments]
    if len(arguments) == 1:
        return lambda scope, only=arguments[0]: function(only(scope))
    return lambda scope: function(*[a(scope) for a in arguments])


# What has been written so far, its length, and the marked stretches.
@dataclass
class Page:
    parts: list[str] = field(default_factory=list)
    size: int = 0
    marked: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def _action(body: list[Statement]) -> Callable[[Scope, Page], None]:
    actions = []
    for node in body:
        if isinstance(node, Output):
            value = _value(node.value)
            actions.append(lambda scope, page, value=value: page.write(written(value(scope))))
        elif isinstance(node, Branch):
            def choose(scope, page, condition=_value(node.condition), when=_action(node.body), otherwise=_action(node.otherwise)):
                (when if condition(scope) else otherwise)(scope, page)
            actions.append(choose)
        else:
            def mark(scope, page, inner=_action(node.body)):
                start = page.size
                inner(scope, page)
                page.marked.append((start, page.size))
            actions.append(mark)

    def run(scope: Scope, page: Page) -> None:
        for action in actions:
            action(scope, page)
    return run


def compile_template(source: str, controls: Controls) -> Callable[[Scope, Page], None]:
    """A function that renders one message, given by field, onto a page."""
    return _action(simplified(_Parser(source, controls).template()))
