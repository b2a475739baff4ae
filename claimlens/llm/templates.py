"""A small template language for conversations, compiled to Python closures.

Templates hold text, ``{{ expression }}`` and the statements ``for x in y``,
``if``/``elif``/``else``, ``set x = ...`` and ``generation``, which marks what a
model learns to write.  Expressions know strings, whole numbers, names, members
(``a.b``, ``a['b']``), ``not``, ``and``, ``or``, ``==``, ``!=``, ``in``, ``+``
and filters (``a | trim``).  There are no calls and no Python attributes, so a
template reaches nothing but the values that it is given.

Compiling takes two steps: a syntax tree whose constant parts are folded, and a
closure for each node.  Closures yield their output piece by piece; a loop asks
for one item beyond the current one at most, so long conversations can stream.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

Piece = tuple[str, bool]  # text, and whether it is marked as generation

_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.S)
_TOKENS = re.compile(r"\s*(?:(\d+)|('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\w+)|(==|!=|[|.+()\[\]]))")
_ESCAPES = {"n": "\n", "t": "\t"}

FILTERS: dict[str, Callable] = {
    "trim": lambda value: _text(value).strip(),
    "upper": lambda value: _text(value).upper(),
    "lower": lambda value: _text(value).lower(),
    "length": len,
}
BINARY: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "in": lambda a, b: a in b,
    "+": lambda a, b: a + b,
}


class TemplateError(ValueError):
    """The template breaks the rules of the language."""


class _Expression:
    """Reads one expression; weakest first: or, and, not, comparison, +, filter, member."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.filters, self.tokens, at = filters, [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.tokens.append((0, ""))

    def take(self, *wanted: str) -> str | None:
        if self.tokens[0][0] in (3, 4) and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"expected {wanted!r}, found {self.tokens[0][1]!r}")

    def whole(self) -> tuple:
        tree = self.either()
        if self.tokens[0][0]:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = fold(("or", tree, self.both()))
        return tree

    def both(self) -> tuple:
        tree = self.negated()
        while self.take("and"):
            tree = fold(("and", tree, self.negated()))
        return tree

    def negated(self) -> tuple:
        if self.take("not"):
            return fold(("apply", lambda value: not value, self.negated()))
        tree = self.sum()
        while sign := self.take("==", "!=", "in"):
            tree = fold(("apply", BINARY[sign], tree, self.sum()))
        return tree

    def sum(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = fold(("apply", BINARY["+"], tree, self.filtered()))
        return tree

    def filtered(self) -> tuple:
        tree = self.member()
        while self.take("|"):
            name = self.tokens.pop(0)[1]
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            tree = fold(("apply", self.filters[name], tree))
        return tree

    def member(self) -> tuple:
        tree = self.atom()
        while sign := self.take(".", "["):
            key = ("constant", self.tokens.pop(0)[1]) if sign == "." else self.either()
            if sign == "[":
                self.need("]")
            tree = ("member", tree, key)
        return tree

    def atom(self) -> tuple:
        if self.take("("):
            tree = self.either()
            self.need(")")
            return tree
        kind, text = self.tokens.pop(0)
        if kind == 1:
            return "constant", int(text)
        if kind == 2:
            return "constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S)
        if kind == 3:
            words = {"true": True, "false": False, "none": None}
            return ("constant", words[text.lower()]) if text.lower() in words else ("name", text)
        raise TemplateError(f"expected a value, found {text!r}")


def fold(tree: tuple) -> tuple:
    """The value of an expression of constants, else the expression."""
    if all(part[0] == "constant" for part in tree if isinstance(part, tuple)):
        return "constant", evaluator(tree)({})
    return tree


def evaluator(tree: tuple) -> Callable[[dict], object]:
    """A closure that computes an expression from the names in scope."""
    kind, *parts = tree
    if kind == "constant":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope.get(parts[0])
    if kind == "apply":
        function, arguments = parts[0], [evaluator(part) for part in parts[1:]]

        def applied(scope: dict):
            values = [argument(scope) for argument in arguments]
            try:
                return function(*values)
            except (TypeError, ValueError, ArithmeticError) as error:
                raise TemplateError(f"can't compute with {values}: {error}") from error

        return applied
    left, right = map(evaluator, parts)
    if kind == "or":
        return lambda scope: left(scope) or right(scope)
    if kind == "and":
        return lambda scope: left(scope) and right(scope)

    def member(scope: dict):
        holder = left(scope)
        return holder.get(right(scope)) if isinstance(holder, dict) else None

    return member


def parse(source: str, filters: dict[str, Callable] | None = None) -> list[tuple]:
    """The syntax tree of a template."""
    parts = [part for part in _trimmed(_TAGS.split(source)) if part and not part.startswith("{#")]
    expression = lambda text: _Expression(text, FILTERS | (filters or {})).whole()

    def block(*ends: str) -> tuple[list[tuple], str]:
        """Nodes up to one of the closing statements, and that statement."""
        nodes: list[tuple] = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("write", expression(part[2:-2])))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return merged(nodes), f"{word} {rest}"
                nodes.append(statement(word, rest))
            else:
                nodes.append(("write", ("constant", part)))
        if ends:
            raise TemplateError(f"missing {ends[-1]!r}")
        return merged(nodes), ""

    def statement(word: str, rest: str) -> tuple:
        if word == "for":
            name, _, items = rest.partition(" in ")
            return "for", name.strip(), expression(items), block("endfor")[0]
        if word == "set":
            name, _, value = rest.partition("=")
            return "set", name.strip(), expression(value)
        if word == "generation":
            return "generation", block("endgeneration")[0]
        if word == "if":
            return choice(rest)
        raise TemplateError(f"unknown statement {word!r}")

    def choice(condition: str) -> tuple:
        test = expression(condition)
        then, end = block("elif", "else", "endif")
        word, _, rest = end.partition(" ")
        other = [choice(rest)] if word == "elif" else block("endif")[0] if word == "else" else []
        return "if", test, then, other

    return block()[0]


def _trimmed(parts: list[str]) -> list[str]:
    """Texts and tags in turn, without the white space that a tag's dashes cut off and without these dashes."""
    parts = list(parts)
    for at in range(1, len(parts), 2):
        tag = parts[at]
        if tag[2] == "-":
            parts[at - 1], tag = parts[at - 1].rstrip(), tag[:2] + tag[3:]
        if tag[-3] == "-" and len(tag) > 4:
            parts[at + 1], tag = parts[at + 1].lstrip(), tag[:-3] + tag[-2:]
        parts[at] = tag
    return parts


def merged(nodes: list[tuple]) -> list[tuple]:
    """The same nodes with neighbouring constants as one and decided branches resolved."""
    result: list[tuple] = []
    for node in nodes:
        if node[0] == "if" and node[1][0] == "constant":
            result = merged([*result, *(node[2] if node[1][1] else node[3])])
        elif node[0] == "write" and node[1][0] == "constant" and result and result[-1][:1] == ("write",) and result[-1][1][0] == "constant":
            result[-1] = "write", ("constant", _text(result[-1][1][1]) + _text(node[1][1]))
        else:
            result.append(node)
    return result


def _text(value) -> str:
    return "" if value is None else str(value)


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Callable[[dict], Iterator[Piece]]:
    """A function from the names in scope to the pieces of output."""
    return _sequence(parse(source, filters))


def _sequence(nodes: list[tuple]) -> Callable[[dict], Iterator[Piece]]:
    steps = [_writer(node) for node in nodes]
    return lambda scope: chain.from_iterable(step(scope) for step in steps)


def _writer(node: tuple) -> Callable[[dict], Iterator[Piece]]:
    kind, *parts = node
    if kind == "write":
        value = evaluator(parts[0])
        return lambda scope: ((_text(value(scope)), False),)
    if kind == "generation":
        body = _sequence(parts[0])
        return lambda scope: (("".join(text for text, _ in body(scope)), True),)
    if kind == "if":
        test, then, other = evaluator(parts[0]), _sequence(parts[1]), _sequence(parts[2])
        return lambda scope: then(scope) if test(scope) else other(scope)
    if kind == "set":
        name, value = parts[0], evaluator(parts[1])

        def assign(scope: dict) -> tuple:
            scope[name] = value(scope)
            return ()

        return assign
    name, items, body = parts[0], evaluator(parts[1]), _sequence(parts[2])

    def loop(scope: dict) -> Iterator[Piece]:
        rest, end = iter(items(scope) or ()), object()
        item, number = next(rest, end), 0
        while item is not end:
            following = next(rest, end)
            state = {"index0": number, "index": number + 1, "first": number == 0, "last": following is end}
            yield from body(scope | {name: item, "loop": state})
            item, number = following, number + 1

    return loop
