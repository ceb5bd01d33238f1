"""A small template language for chat formats.

Templates have text, ``{{ value }}``, ``{% for x in y %}``, ``{% if test %}``
with ``elif`` and ``else``, and ``{% generation %}``, which marks what a model
should learn to write. Values are Python expressions of names, attributes,
strings, ``+``, comparisons, ``and``, ``or``, ``not`` and filters
(``value | name``). Nothing else is accepted, so a template can't reach beyond
the data it is given.

A template is parsed into a tree, constant parts are worked out and joined, and
each node becomes a closure that yields its output piece by piece. Loops run
over any iterable, so a conversation never has to be in memory as a whole.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Scope = dict[str, object]
Piece = tuple[str, bool]  # text, and whether it is marked as generation
Render = Callable[[Scope, bool], Iterator[Piece]]
Filters = dict[str, Callable[[str], str]]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)


class TemplateError(ValueError):
    pass


@dataclass(frozen=True)
class Text:
    text: str


@dataclass(frozen=True)
class Value:
    tree: ast.expr


@dataclass(frozen=True)
class For:
    name: str
    over: ast.expr
    body: tuple


@dataclass(frozen=True)
class If:
    test: ast.expr
    body: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source.strip()}") from error


def parse(template: str) -> tuple:
    """The syntax tree of a template."""
    tags, at = [], 0
    for tag in _TAG.finditer(template):
        tags.append(("text", template[at : tag.start()]))
        value, statement = tag.groups()
        tags.append(("value", value) if statement is None else tuple([*statement.strip().split(None, 1), ""][:2]))
        at = tag.end()
    tags.append(("text", template[at:]))
    tags.reverse()

    def body(*ends: str) -> tuple[tuple, tuple[str, str]]:
        nodes = []
        while tags:
            kind, rest = tags.pop()
            if kind in ends:
                return tuple(nodes), (kind, rest)
            if kind == "text":
                nodes.append(Text(rest))
            elif kind == "value":
                nodes.append(Value(_expression(rest)))
            elif kind == "for":
                name, _, over = rest.partition(" in ")
                if not name.strip().isidentifier():
                    raise TemplateError(f"not a loop: {rest}")
                nodes.append(For(name.strip(), _expression(over), body("endfor")[0]))
            elif kind == "if":
                nodes.append(condition(rest))
            elif kind == "generation":
                nodes.append(Generation(body("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag: {kind}")
        if ends:
            raise TemplateError(f"missing {ends[0]}")
        return tuple(nodes), ("", "")

    def condition(test: str) -> If:
        then, (end, rest) = body("endif", "else", "elif")
        other = (condition(rest),) if end == "elif" else body("endif")[0] if end == "else" else ()
        return If(_expression(test), then, other)

    return body()[0]


def _value(tree: ast.expr, filters: Filters) -> tuple[Callable[[Scope], object], bool]:
    """A closure for an expression, and whether it is constant."""
    match tree:
        case ast.Constant(value=str() | int() | bool() | None as value):
            return lambda scope: value, True
        case ast.Name(id=name):
            return lambda scope: scope[name], False
        case ast.Attribute(value=inner, attr=name) | ast.Subscript(value=inner, slice=ast.Constant(value=str() as name)):
            of, _ = _value(inner, filters)
            return lambda scope: of(scope)[name], False
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            (of, constant), apply = _value(left, filters), filters[name]
            return _folded(lambda scope: apply(of(scope)), constant)
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            (a, one), (b, two) = _value(left, filters), _value(right, filters)
            return _folded(lambda scope: a(scope) + b(scope), one and two)
        case ast.Compare(left=left, ops=[ast.Eq() | ast.NotEq() as kind], comparators=[right]):
            (a, one), (b, two), equal = _value(left, filters), _value(right, filters), isinstance(kind, ast.Eq)
            return _folded(lambda scope: (a(scope) == b(scope)) is equal, one and two)
        case ast.UnaryOp(op=ast.Not(), operand=inner):
            of, constant = _value(inner, filters)
            return _folded(lambda scope: not of(scope), constant)
        case ast.BoolOp(op=kind, values=values):
            parts = [_value(v, filters) for v in values]
            decide = all if isinstance(kind, ast.And) else any
            return _folded(lambda scope: decide(of(scope) for of, _ in parts), all(c for _, c in parts))
    raise TemplateError(f"not allowed: {ast.unparse(tree)}")


def _folded(of: Callable[[Scope], object], constant: bool) -> tuple[Callable[[Scope], object], bool]:
    if not constant:
        return of, False
    value = of({})
    return lambda scope: value, True


def fold(nodes: tuple, filters: Filters) -> tuple:
    """Work out constant values and conditions, and join neighbouring texts."""
    out: list = []
    for node in nodes:
        parts: tuple = (node,)
        match node:
            case Value(tree):
                of, constant = _value(tree, filters)
                parts = (Text(str(of({}))),) if constant else parts
            case If(test, body, other):
                of, constant = _value(test, filters)
                body, other = fold(body, filters), fold(other, filters)
                parts = (body if of({}) else other) if constant else (If(test, body, other),)
            case For(name, over, body):
                parts = (For(name, over, fold(body, filters)),)
            case Generation(body):
                parts = (Generation(fold(body, filters)),)
        for part in parts:
            if isinstance(part, Text) and out and isinstance(out[-1], Text):
                out[-1] = Text(out[-1].text + part.text)
            elif part != Text(""):
                out.append(part)
    return tuple(out)


def _closure(nodes: tuple, filters: Filters) -> Render:
    parts = [_node(node, filters) for node in nodes]

    def render(scope: Scope, marked: bool) -> Iterator[Piece]:
        for part in parts:
            yield from part(scope, marked)

    return render


def _node(node, filters: Filters) -> Render:
    match node:
        case Text(text):
            return lambda scope, marked: iter([(text, marked)])
        case Value(tree):
            of, _ = _value(tree, filters)
            return lambda scope, marked: iter([(str(of(scope)), marked)])
        case Generation(body):
            inside = _closure(body, filters)
            return lambda scope, marked: inside(scope, True)
        case If(test, body, other):
            (of, _), then, otherwise = _value(test, filters), _closure(body, filters), _closure(other, filters)
            return lambda scope, marked: (then if of(scope) else otherwise)(scope, marked)
        case For(name, over, body):
            (of, _), inside = _value(over, filters), _closure(body, filters)

            def loop(scope: Scope, marked: bool) -> Iterator[Piece]:
                for item in of(scope):
                    yield from inside({**scope, name: item}, marked)

            return loop
    raise TemplateError(f"unknown node: {node}")


def compile_template(template: str, filters: Filters) -> Callable[[Scope], Iterator[Piece]]:
    """A function that renders the template as pieces of text."""
    render = _closure(fold(parse(template), filters), filters)
    return lambda scope: render(scope, False)
