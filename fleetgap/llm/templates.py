"""A small template language for conversations, compiled to Python closures.

    {{ value }}                                  print a value
    {% for x in list %} ... {% endfor %}         with loop.index, loop.first
    {% if a == 'b' %} ... {% elif %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}     text that a model learns to write

Values are names, 'text', whole numbers, true, false, none, fields (message.role or
message['role']), comparisons (== !=), ``~`` (joins texts), and, or, not, and filters
(value | name). A template sees the given names and filters alone: it can call nothing,
reach no attribute of Python's, and loop over given lists only. NULL prints as nothing.

The source is parsed into a syntax tree. Parts that depend on constants alone are worked
out at once; neighbouring texts are joined. What is left becomes nested generators, which
take a list item by item, so it need not fit in memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

Scope = dict[str, Any]
Filters = Mapping[str, Callable[[Any], Any]]

# What a rendering yields: (text, whether a model learns to write it), or None after each
# item of an outermost loop, where the output may be cut.
Piece = tuple[str, bool] | None
Render = Callable[[Scope], Iterator[Piece]]

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKENS = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|(\d+)|(\w+)|(==|!=|[~|.\[\]()]))", re.S)
_ESCAPES = {"\\n": "\n", "\\t": "\t"}


class TemplateError(ValueError):
    """The source is not a template of this language."""


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Operation(NamedTuple):
    """A function of other values, without effects."""

    apply: Callable
    of: tuple


class Text(NamedTuple):
    text: str


class Print(NamedTuple):
    value: Any


class For(NamedTuple):
    name: str
    items: Any
    body: tuple


class If(NamedTuple):
    condition: Any
    then: tuple
    otherwise: tuple


class Generation(NamedTuple):
    body: tuple


def _field(value: Any, name: Any) -> Any:
    return value.get(name) if isinstance(value, dict) else None


def _shown(value: Any) -> str:
    return "" if value is None else str(value)


# Binary operators from the loosest to the tightest.
_BINARY: tuple[dict[str, Callable], ...] = (
    {"or": lambda a, b: a or b},
    {"and": lambda a, b: a and b},
    {"==": lambda a, b: a == b, "!=": lambda a, b: a != b},
    {"~": lambda a, b: _shown(a) + _shown(b)},
)
_WORDS = {"true": True, "false": False, "none": None}


class _Expression:
    """Reads one expression by recursive descent, folding constants on the way."""

    def __init__(self, source: str, constants: Mapping[str, Any], filters: Filters):
        self.source, self.constants, self.filters = source, constants, filters
        self.tokens: list[str] = []
        at, source = 0, source.rstrip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:]!r} in {source!r}")
            self.tokens.append(found[0].strip())
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        """The next token, if it is one of these, or any with none given."""
        if self.tokens and (not wanted or self.tokens[0] in wanted):
            return self.tokens.pop(0)
        return None

    def need(self, *wanted: str) -> str:
        found = self.take(*wanted)
        if found is None:
            raise TemplateError(f"expected {' or '.join(wanted) or 'a value'} in {self.source!r}")
        return found

    def whole(self) -> Any:
        value = self.binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r} in {self.source!r}")
        return value

    def binary(self, level: int) -> Any:
        if level == len(_BINARY):
            return self.unary()
        value = self.binary(level + 1)
        while operator := self.take(*_BINARY[level]):
            value = _operation(_BINARY[level][operator], value, self.binary(level + 1))
        return value

    def unary(self) -> Any:
        if self.take("not"):
            return _operation(lambda a: not a, self.unary())
        value = self.atom()
        while operator := self.take(".", "[", "|"):
            if operator == "|":
                name = self.need()
                if name not in self.filters:
                    raise TemplateError(f"there is no filter {name!r}")
                value = _operation(self.filters[name], value)
            elif operator == ".":
                value = _operation(_field, value, Constant(self.need()))
            else:
                value = _operation(_field, value, self.binary(0))
                self.need("]")
        return value

    def atom(self) -> Any:
        token = self.need()
        if token == "(":
            value = self.binary(0)
            self.need(")")
            return value
        if token[0] == "'":
            return Constant(re.sub(r"\\.", lambda m: _ESCAPES.get(m[0], m[0][1]), token[1:-1], flags=re.S))
        if token.isdecimal():
            return Constant(int(token))
        if token in _WORDS:
            return Constant(_WORDS[token])
        if token in self.constants:
            return Constant(self.constants[token])
        if not token.isidentifier():
            raise TemplateError(f"unexpected {token!r} in {self.source!r}")
        return Name(token)


def _operation(apply: Callable, *of: Any) -> Any:
    if all(isinstance(part, Constant) for part in of):
        return Constant(apply(*(part.value for part in of)))
    return Operation(apply, of)


def _joined(nodes: list) -> tuple:
    """The nodes with constant prints made texts, and neighbouring texts made one."""
    done: list = []
    for node in nodes:
        if isinstance(node, Print) and isinstance(node.value, Constant):
            node = Text(_shown(node.value.value))
        if isinstance(node, Text) and done and isinstance(done[-1], Text):
            done[-1] = Text(done[-1].text + node.text)
        elif node != Text(""):
            done.append(node)
    return tuple(done)


def parse(source: str, constants: Mapping[str, Any] | None = None, filters: Filters | None = None) -> tuple:
    """The syntax tree of a template, with all constant parts folded."""
    constants, filters = constants or {}, filters or {}
    parts: list[tuple[str, str]] = []  # ("text" | "print" | "tag", content)
    at = 0
    for found in _TAGS.finditer(source):
        parts.append(("text", source[at : found.start()]))
        parts.append(("tag", found[2].strip()) if found[1] is None else ("print", found[1]))
        at = found.end()
    parts.append(("text", source[at:]))
    parts.reverse()

    def value(text: str) -> Any:
        return _Expression(text, constants, filters).whole()

    def block(*ends: str) -> tuple[tuple, str]:
        """Nodes up to a tag that begins with one of ``ends``, and that tag."""
        nodes: list = []
        while parts:
            kind, content = parts.pop()
            if kind == "text":
                nodes.append(Text(content))
            elif kind == "print":
                nodes.append(Print(value(content)))
            elif (word := content.partition(" ")[0]) in ends:
                return _joined(nodes), content
            elif word == "for" and (loop := re.fullmatch(r"for\s+([^\W\d]\w*)\s+in\s+(.+)", content, re.S)):
                nodes.append(For(loop[1], value(loop[2]), block("endfor")[0]))
            elif word == "generation":
                nodes.append(Generation(block("endgeneration")[0]))
            elif word == "if":
                nodes.extend(branches(content))
            else:
                raise TemplateError(f"unexpected tag {content!r}")
        if ends:
            raise TemplateError(f"{' or '.join(ends)} is missing")
        return _joined(nodes), ""

    def branches(tag: str) -> tuple:
        condition = value(tag.partition(" ")[2])
        then, end = block("elif", "else", "endif")
        otherwise: tuple = ()
        if end.startswith("elif"):
            otherwise = branches(end)
        elif end == "else":
            otherwise = block("endif")[0]
        if isinstance(condition, Constant):
            return then if condition.value else otherwise
        return (If(condition, then, otherwise),)

    return block()[0]


def _value(node: Any) -> Callable[[Scope], Any]:
    if isinstance(node, Constant):
        return lambda scope: node.value
    if isinstance(node, Name):
        return lambda scope: scope.get(node.name)
    apply, of = node.apply, [_value(part) for part in node.of]
    if len(of) == 1:
        (one,) = of
        return lambda scope: apply(one(scope))
    one, other = of
    return lambda scope: apply(one(scope), other(scope))


def _body(nodes: tuple, learnt: bool, inner: bool) -> Render:
    """One generator for some nodes; ``learnt`` inside a generation, ``inner`` inside a loop."""
    steps = [_node(node, learnt, inner) for node in nodes]
    if len(steps) == 1:
        return steps[0]

    def render(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return render


def _node(node: Any, learnt: bool, inner: bool) -> Render:
    if isinstance(node, Text):
        piece = (node.text, learnt)
        return lambda scope: iter((piece,))
    if isinstance(node, Print):
        value = _value(node.value)
        return lambda scope: iter(((_shown(value(scope)), learnt),))
    if isinstance(node, Generation):
        return _body(node.body, True, inner)
    if isinstance(node, If):
        condition, then, otherwise = (
            _value(node.condition), _body(node.then, learnt, inner), _body(node.otherwise, learnt, inner)
        )
        return lambda scope: then(scope) if condition(scope) else otherwise(scope)
    items, body, name = _value(node.items), _body(node.body, learnt, True), node.name

    def loop(scope: Scope) -> Iterator[Piece]:
        for i, item in enumerate(items(scope) or ()):
            yield from body({**scope, name: item, "loop": {"index": i + 1, "first": i == 0}})
            if not inner:
                yield None

    return loop


def compile_template(source: str, constants: Mapping[str, Any] | None = None, filters: Filters | None = None) -> Render:
    """A function from the values of a template's names to the pieces of its text.

    ``constants`` are names whose values are known now. ``filters`` are functions of one
    value that depend on it alone.
    """
    return _body(parse(source, constants, filters), learnt=False, inner=False)


def render_text(pieces: Iterable[Piece]) -> str:
    """The text that the pieces make."""
    return "".join(piece[0] for piece in pieces if piece)
