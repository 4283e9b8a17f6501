"""A small, closed template language for conversations, compiled to closures.

    {% for turn in messages %}...{% endfor %}
    {% if turn.role == "user" and not loop.first %}...{% elif ... %}...{% else %}...{% endif %}
    {% generation %}...{% endgeneration %}
    {{ "[" + turn.role + "]" }}  {{ turn.text | escape }}

Values are texts, numbers, true, false, none, and named fields of the given
dictionaries. No Python attribute, call or import can be reached. Whatever does
not depend on the conversation is computed while compiling. Output between the
generation tags is reported as spans, for a training loss to cover.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|.()]))""", re.S)
_WORDS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template is not well formed."""


# Syntax tree -----------------------------------------------------------------


@dataclass(frozen=True)
class Value:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Field:
    of: Any
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter on one or two parts."""

    name: str
    parts: tuple


@dataclass(frozen=True)
class Print:
    value: Any


@dataclass(frozen=True)
class If:
    test: Any
    then: tuple
    other: tuple


@dataclass(frozen=True)
class For:
    name: str
    over: Any
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


class _Expression:
    """Reads one expression, the loosest operators first."""

    def __init__(self, text: str):
        self.tokens: list[tuple[str, str]] = []
        text, at = text.strip(), 0
        while at < len(text):
            found = _TOKEN.match(text, at)
            if not found:
                raise TemplateError(f"unexpected text in an expression: {text[at:at + 20]!r}")
            kind = ("text", "number", "name", "sign")[found.lastindex - 1]
            self.tokens.append((kind, found[found.lastindex]))
            at = found.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] != "text" and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def whole(self) -> Any:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r} in an expression")
        return node

    def either(self) -> Any:
        node = self.both()
        while self.take("or"):
            node = Apply("or", (node, self.both()))
        return node

    def both(self) -> Any:
        node = self.negated()
        while self.take("and"):
            node = Apply("and", (node, self.negated()))
        return node

    def negated(self) -> Any:
        return Apply("not", (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Any:
        node = self.joined()
        while sign := self.take("==", "!="):
            node = Apply(sign, (node, self.joined()))
        return node

    def joined(self) -> Any:
        node = self.filtered()
        while self.take("+"):
            node = Apply("+", (node, self.filtered()))
        return node

    def filtered(self) -> Any:
        node = self.single()
        while self.take("|"):
            node = Apply("|" + self.name(), (node,))
        return node

    def name(self) -> str:
        if self.at >= len(self.tokens) or self.tokens[self.at][0] != "name":
            raise TemplateError("a name is missing in an expression")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def single(self) -> Any:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a closing bracket is missing")
            return node
        if self.at >= len(self.tokens):
            raise TemplateError("an expression ends too early")
        kind, word = self.tokens[self.at]
        if kind == "text":
            self.at += 1
            return Value(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), word[1:-1], flags=re.S))
        if kind == "number":
            self.at += 1
            return Value(int(word))
        node = self.name()
        node = Value(_WORDS[node]) if node in _WORDS else Name(node)
        while self.take("."):
            node = Field(node, self.name())
        return node


def parse(template: str) -> tuple:
    """The syntax tree of a template."""
    parts = _TAG.split(template)

    def block(at: int, *ends: str) -> tuple[tuple, int, str]:
        nodes: list[Any] = []
        while at < len(parts):
            part = parts[at]
            at += 1
            if part.startswith("{{") and part.endswith("}}"):
                nodes.append(Print(_Expression(part[2:-2]).whole()))
            elif part.startswith("{%") and part.endswith("%}"):
                tag = part[2:-2].strip()
                word, _, rest = tag.partition(" ")
                if word in ends:
                    return tuple(nodes), at, tag
                if word == "if":
                    node, at = condition(at, rest)
                elif word == "for":
                    name, _, over = rest.partition(" in ")
                    if not name.strip().isidentifier():
                        raise TemplateError(f"a loop without a name: {part}")
                    body, at, _ = block(at, "endfor")
                    node = For(name.strip(), _Expression(over).whole(), body)
                elif tag == "generation":
                    body, at, _ = block(at, "endgeneration")
                    node = Generation(body)
                else:
                    raise TemplateError(f"unknown or misplaced tag: {part}")
                nodes.append(node)
            elif part:
                nodes.append(Print(Value(part)))
        if ends:
            raise TemplateError(f"missing tag: {ends[-1]}")
        return tuple(nodes), at, ""

    def condition(at: int, test: str) -> tuple[If, int]:
        then, at, end = block(at, "elif", "else", "endif")
        other: tuple = ()
        if end == "else":
            other, at, _ = block(at, "endif")
        elif end != "endif":
            inner, at = condition(at, end.partition(" ")[2])
            other = (inner,)
        return If(_Expression(test).whole(), then, other), at

    return block(0)[0]


# Constants -------------------------------------------------------------------


def shown(value: Any) -> str:
    """A value as output; none is empty."""
    return "" if value is None else value if isinstance(value, str) else str(value).lower() if isinstance(value, bool) else str(value)


_OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else shown(a) + shown(b),
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}


def fold(node: Any, filters: Mapping[str, Callable]) -> Any:
    """The same tree with constant expressions computed, decided branches cut and constant texts joined."""
    match node:
        case Apply(name, parts):
            if name[0] == "|" and name[1:] not in filters:
                raise TemplateError(f"unknown filter: {name[1:]}")
            parts = tuple(fold(x, filters) for x in parts)
            if all(isinstance(x, Value) for x in parts):
                return Value((filters[name[1:]] if name[0] == "|" else _OPERATORS[name])(*(x.value for x in parts)))
            return Apply(name, parts)
        case Print(value):
            return Print(fold(value, filters))
        case For(name, over, body):
            return For(name, fold(over, filters), fold_all(body, filters))
        case Generation(body):
            return Generation(fold_all(body, filters))
        case If(test, then, other):
            return If(fold(test, filters), fold_all(then, filters), fold_all(other, filters))
    return node


def fold_all(nodes: tuple, filters: Mapping[str, Callable]) -> tuple:
    out: list[Any] = []
    for node in (fold(x, filters) for x in nodes):
        for x in (node.then if node.test.value else node.other) if isinstance(node, If) and isinstance(node.test, Value) else (node,):
            if isinstance(x, Print) and isinstance(x.value, Value) and out and isinstance(out[-1], Print) and isinstance(out[-1].value, Value):
                out[-1] = Print(Value(shown(out[-1].value.value) + shown(x.value.value)))
            else:
                out.append(x)
    return tuple(out)


# Closures --------------------------------------------------------------------


@dataclass
class Output:
    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _value(node: Any, filters: Mapping[str, Callable]) -> Callable[[dict], Any]:
    match node:
        case Value(value):
            return lambda names: value
        case Name(name):
            return lambda names: names.get(name)
        case Field(of, name):
            holder = _value(of, filters)

            def field_of(names: dict) -> Any:
                held = holder(names)
                return held.get(name) if isinstance(held, dict) else None

            return field_of
        case Apply("and", (a, b)):
            first, second = _value(a, filters), _value(b, filters)
            return lambda names: first(names) and second(names)
        case Apply("or", (a, b)):
            first, second = _value(a, filters), _value(b, filters)
            return lambda names: first(names) or second(names)
        case Apply(name, parts):
            act = filters[name[1:]] if name[0] == "|" else _OPERATORS[name]
            made = [_value(x, filters) for x in parts]
            if len(made) == 1:
                return lambda names: act(made[0](names))
            return lambda names: act(made[0](names), made[1](names))
    raise TypeError(node)


def _writer(nodes: tuple, filters: Mapping[str, Callable]) -> Callable[[dict, Output], None]:
    steps = [_step(node, filters) for node in nodes]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return run


def _step(node: Any, filters: Mapping[str, Callable]) -> Callable[[dict, Output], None]:
    match node:
        case Print(Value(value)):
            text = shown(value)
            return lambda names, out: out.write(text)
        case Print(value):
            made = _value(value, filters)
            return lambda names, out: out.write(shown(made(names)))
        case If(test, then, other):
            decide, yes, no = _value(test, filters), _writer(then, filters), _writer(other, filters)
            return lambda names, out: (yes if decide(names) else no)(names, out)
        case Generation(body):
            inner = _writer(body, filters)

            def marked(names: dict, out: Output) -> None:
                start = out.length
                inner(names, out)
                out.spans.append((start, out.length))

            return marked
        case For(name, over, body):
            items, inner = _value(over, filters), _writer(body, filters)

            def loop(names: dict, out: Output) -> None:
                held = items(names) or ()
                for i, item in enumerate(held):
                    around = {"index": i, "first": i == 0, "last": i == len(held) - 1}
                    inner({**names, name: item, "loop": around}, out)

            return loop
    raise TypeError(node)


def compile_template(template: str, filters: Mapping[str, Callable[[Any], Any]]) -> Callable[[Sequence[dict]], Output]:
    """A function from messages to their output; ``filters`` are the functions a template may name after ``|``."""
    run = _writer(fold_all(parse(template), filters), filters)

    def render(messages: Sequence[dict]) -> Output:
        out = Output()
        run({"messages": messages}, out)
        return out

    return render
