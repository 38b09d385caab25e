"""Parse standard JSON in Python tasks with exact numeric precision and no size or depth limits."""

import hashlib
import json
import re
import sys
from decimal import Decimal
from typing import Any, NamedTuple, NoReturn

from wicketlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_WHITESPACE_RE = re.compile(r"[ \t\r\n]*")
_NUMBER_RE = re.compile(r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE](.+))?")
_CONTAINER_TYPES = {"[": list, "{": dict}
_CLOSING_BRACKETS = {list: "]", dict: "}"}
# Python's digit limit for int-to-string conversion.
_MAX_INTEGER_DIGITS = sys.int_info.default_max_str_digits


class Number(NamedTuple):
    """Canonical representation of a fractional number or a very large integer."""

    tag: float
    """Always NaN, which is invalid in JSON, so a serialized number never collides with an array."""
    digits: str
    exponent: str


def load_json(text: str) -> Any:
    """Parse ``text``, raising ``ValueError`` if it is not exactly one JSON value."""
    value, end = read_value(text, skip_whitespace(text, 0))
    if skip_whitespace(text, end) < len(text):
        raise json.JSONDecodeError("Extra data", text, end)
    return value


def read_value(text: str, start: int) -> tuple[Any, int]:
    """Parse the JSON value at ``start`` and return it with its end offset."""
    try:
        return _make_decoder(parse_int=None).raw_decode(text, start)
    except json.JSONDecodeError:
        raise
    except (RecursionError, ValueError):
        return _parse_iteratively(text, start)


def skip_whitespace(text: str, start: int) -> int:
    return _WHITESPACE_RE.match(text, start).end()


def digest(value: Any) -> bytes:
    """Return the SHA-256 digest of a value from ``load_json``, independent of key order."""
    try:
        serialized = json.dumps(value, sort_keys=True, check_circular=False)
    except RecursionError:
        serialized = _serialize_iteratively(value)
    return hashlib.sha256(serialized.encode()).digest()


def _make_decoder(parse_int: Any) -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_float=_parse_exact_number,
        parse_int=parse_int,
        parse_constant=_reject_constant,
    )


def _reject_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _parse_exact_number(numeral: str) -> int | Number:
    sign, integer_part, fraction_part, exponent_part = _NUMBER_RE.fullmatch(
        numeral
    ).groups("")
    mantissa = (integer_part + fraction_part).rstrip("0")
    digits = mantissa.lstrip("0")
    exponent = int(Decimal(exponent_part or 0)) + len(integer_part) - len(mantissa)
    if not digits:
        return 0
    if 0 <= exponent <= _MAX_INTEGER_DIGITS - len(digits):
        return int(sign + digits) * 10**exponent
    return Number(float("nan"), sign + digits, hex(exponent))


def _parse_iteratively(text: str, pos: int) -> tuple[Any, int]:
    """Slower fallback parser for input that exceeds the nesting or integer limits of ``json``."""

    def expect(token: str, start: int) -> int:
        if not text.startswith(token, start):
            raise json.JSONDecodeError(f"Expecting {token}", text, start)
        return skip_whitespace(text, start + 1)

    decode_scalar = _make_decoder(parse_int=_parse_exact_number).raw_decode
    stack = [[]]
    while True:
        parent = stack[-1]
        if type(parent) is dict:
            expect('"', pos)
            key, pos = decode_scalar(text, pos)
            pos = expect(":", skip_whitespace(text, pos))
        container_type = _CONTAINER_TYPES.get(text[pos : pos + 1])
        value, pos = (
            (container_type(), pos + 1) if container_type else decode_scalar(text, pos)
        )
        if type(parent) is dict:
            parent[key] = value
        else:
            parent.append(value)
        if container_type:
            stack.append(value)
        while stack[1:2] and text.startswith(
            _CLOSING_BRACKETS[type(stack[-1])], skip_whitespace(text, pos)
        ):
            stack.pop()
            pos = skip_whitespace(text, pos) + 1
        if len(stack) == 1:
            return stack[0][0], pos
        pos = (
            expect(",", skip_whitespace(text, pos))
            if stack[-1]
            else skip_whitespace(text, pos)
        )


def _serialize_iteratively(value: Any) -> str:
    """Non-recursive ``json.dumps`` with sorted keys. Bytes on the stack are emitted verbatim."""
    parts, stack = [], [value]
    while stack:
        item = stack.pop()
        if type(item) is bytes:
            parts.append(item.decode())
        elif type(item) in _CLOSING_BRACKETS:
            is_object = type(item) is dict
            parts.append("{" if is_object else "[")
            stack.append(_CLOSING_BRACKETS[type(item)].encode())
            keys = sorted(item) if is_object else range(len(item))
            for index, key in reversed(list(enumerate(keys))):
                key_prefix = f"{json.dumps(key)}: " if is_object else ""
                stack += [item[key], f"{', ' if index else ''}{key_prefix}".encode()]
        else:
            parts.append(json.dumps(item))
    return "".join(parts)
