"""Strict JSON whose numbers stay as they were written."""

from __future__ import annotations

import json
import re


class Number(str):
    """A JSON number as it stands in the text."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


DECODER = json.JSONDecoder(parse_float=Number, parse_int=Number, parse_constant=_refuse)
#: Escapes for half a character; alone they stand for no text.
HALF_CHARACTER = re.compile(r"\\u[dD][89a-fA-F]")


def json_text(value) -> str:
    """JSON without blanks between tokens, members in their order."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def cell_text(value) -> str | None:
    """A value on its own: strings without quotes, null as None, all others as JSON."""
    if value is None or isinstance(value, str):
        return value if value is None else str(value)
    return json_text(value)


def decoded(text: str):
    """The value of ``text``, which must be one JSON value and nothing else.

    Raises ValueError otherwise, also for values nested too deeply to be read.
    """
    try:
        value = DECODER.decode(text)
        if HALF_CHARACTER.search(text):
            json_text(value).encode()
        return value
    except RecursionError:
        raise ValueError("nested too deeply") from None
