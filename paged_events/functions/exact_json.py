"""Lossless JSON handling at any depth, size and precision, for rare inputs that Spark's parser rejects or alters.

These functions run on executors, one document at a time. None of them is recursive.
"""

import json
import re
from collections.abc import Callable, Iterator
from decimal import MAX_EMAX, MAX_PREC, Context, Decimal

# Truncation limits used by `tamed`. All are well within the limits of Spark's parser.
_TAME_DEPTH = 64
_TAME_NUMBER_CHARS = 500
_TAME_KEY_CHARS = 40_000
_TAME_STRING_CHARS = 9_000_000

_SPACE = re.compile(r"[ \t\n\r]*")
_SURROGATE = re.compile("[\ud800-\udfff]")
_NUMBER_PARTS = re.compile(r"(-?)([0-9]+)\.?([0-9]*)[eE]?(.*)")


class Number(str):
    """A JSON number stored as its source text."""


class _Literal(str):
    """An already serialized fragment that is emitted verbatim."""


def parse(text: str):
    """Parse ``text``, keeping the last of any duplicate keys. Raise ValueError unless it is exactly one JSON value."""
    # NaN and Infinity aren't valid JSON; parse_constant=int rejects them.
    decoder = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=int)
    try:
        return decoder.decode(text)
    except RecursionError:
        return _parse_iteratively(text, decoder)


def is_json(text: str | None) -> bool:
    try:
        parse(text or "")
    except ValueError:
        return False
    return True


def type_name(value) -> str:
    return {
        dict: "object",
        list: "array",
        str: "string",
        Number: "number",
        bool: "boolean",
    }.get(type(value), "null")


def string(value) -> str | None:
    """Return a JSON string's value, or None for other types and strings with lone surrogates (invalid Unicode)."""
    return value if type(value) is str and not _SURROGATE.search(value) else None


def escape_surrogates(text: str) -> str:
    """Escape lone surrogates so that they stay distinct in UTF-8."""
    return text.encode(errors="backslashreplace").decode()


def dump(value) -> str:
    """Serialize ``value`` losslessly as compact JSON."""
    return "".join(_write(value, _dump_scalar))


def canonicalize(value) -> str:
    """Serialize ``value`` to a canonical form that matches if and only if the values are equal."""
    return "".join(
        _write(
            value,
            lambda scalar: (
                _normalize_number(scalar)
                if type(scalar) is Number
                else _dump_scalar(scalar)
            ),
        )
    )


def tamed(text: str) -> str:
    """Truncate JSON to fit Spark's parser limits, preserving types and normal-sized values at shallow depths."""

    def truncate_scalar(scalar) -> str:
        if type(scalar) is Number and len(scalar) > _TAME_NUMBER_CHARS:
            return f"{float(scalar):.17e}".replace("inf", "1e999")
        return _dump_scalar(
            scalar[:_TAME_STRING_CHARS] if type(scalar) is str else scalar
        )

    return "".join(_write(parse(text), truncate_scalar, _TAME_DEPTH, _TAME_KEY_CHARS))


def _dump_scalar(value) -> str:
    return (
        value
        if type(value) is Number
        else escape_surrogates(json.dumps(value, ensure_ascii=False))
    )


def _normalize_number(number: str) -> str:
    sign, integer_part, fraction, exponent = _NUMBER_PARTS.fullmatch(number).groups()
    digits = (integer_part + fraction).rstrip("0")
    adjusted_exponent = Context(MAX_PREC, Emax=MAX_EMAX).add(
        Decimal(exponent or 0), len(integer_part) - len(digits)
    )
    return f"{sign}{digits.lstrip('0')}e{adjusted_exponent}" if digits else "0"


def _write(
    value,
    serialize: Callable,
    max_depth: int | None = None,
    max_key_chars: int | None = None,
) -> Iterator[str]:
    stack = [(value, 0)]
    while stack:
        value, depth = stack.pop()
        if isinstance(value, dict | list):
            is_object = isinstance(value, dict)
            yield "{" if is_object else "["
            stack.append((_Literal("}" if is_object else "]"), depth))
            keys = (
                ()
                if depth == max_depth
                else sorted(value) if is_object else range(len(value))
            )
            for index, key in reversed(list(enumerate(keys))):
                prefix = f"{_dump_scalar(key[:max_key_chars])}:" if is_object else ""
                stack += [
                    (value[key], depth + 1),
                    (_Literal(f",{prefix}" if index else prefix), depth),
                ]
        else:
            yield value if type(value) is _Literal else serialize(value)


def _parse_iteratively(text: str, decoder: json.JSONDecoder):
    """Parse JSON with an explicit stack of open containers, using the decoder only for scalars."""
    position, root = 0, []
    containers = [root]

    def consume(delimiters: str) -> str:
        nonlocal position
        position = _SPACE.match(text, position).end()
        token = (
            text[position : position + 1]
            if text.startswith(tuple(delimiters), position)
            else ""
        )
        position = _SPACE.match(text, position + len(token)).end()
        return token

    def parse_scalar():
        nonlocal position
        value, position = decoder.raw_decode(text, position)
        return value

    while True:
        parent, key = containers[-1], None
        if isinstance(parent, dict):
            key = parse_scalar() if text.startswith('"', position) else None
            if key is None or not consume(":"):
                raise ValueError(f"expected a key at {position}")
        open_bracket = consume("[{")
        value = [] if open_bracket == "[" else {} if open_bracket else parse_scalar()
        if key is None:
            parent.append(value)
        else:
            parent[key] = value
        if open_bracket and not consume("]" if open_bracket == "[" else "}"):
            containers.append(value)
            continue
        while len(containers) > 1 and consume(
            "}" if isinstance(containers[-1], dict) else "]"
        ):
            containers.pop()
        if len(containers) == 1 and _SPACE.fullmatch(text, position):
            return root[0]
        if len(containers) == 1 or not consume(","):
            raise ValueError(f"unexpected text at {position}")
