"""Complete records of landed JSON files that were cut off.

Plain Python for one text at a time; Spark decides which texts come here.
"""

from __future__ import annotations

import json
import re


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


# NaN and Infinity, which Python would take, aren't JSON.
_DECODER = json.JSONDecoder(parse_constant=_no_constant)
_SPACE = re.compile(r"[ \t\r\n]*")
_TOKENS = re.compile(r'"(?:[^"\\]|\\.)*("?)|[\[\]{}]', re.DOTALL)

# What may end the last string of a text: its quote, after the rest of an escape.
_STRING_ENDS = ('"', 'n"', '0"', '00"', '000"', '0000"')
# What may complete a key or a value, the end of a number and the rest of a word included.
_VALUE_ENDS = ("", "0", ":0", '"":0', "ull", "ll", "l", "rue", "ue", "e", "alse", "lse", "se")


def _decode(text: str, at: int) -> tuple[object, int] | None:
    """The JSON value that starts at a position, and where it ends; None if there is no complete one."""
    try:
        return _DECODER.raw_decode(text, at)
    except (ValueError, RecursionError):
        return None


def is_cut_off(text: str) -> bool:
    """Whether some text appended would make one JSON value: tries what may be missing, and closes all brackets."""
    closing, in_string = [], False
    for token in _TOKENS.finditer(text):
        t = token.group()
        if t in "[{":
            closing.append("]" if t == "[" else "}")
        elif t in "]}":
            if not closing or closing.pop() != t:
                return False
        else:
            in_string = token.group(1) == ""
    ends = [s + v for s in _STRING_ENDS for v in ("", ":0")] if in_string else _VALUE_ENDS
    end = "".join(reversed(closing))
    for e in ends:
        whole = text + e + end
        found = _decode(whole, 0)
        if found and found[1] == len(whole):
            return True
    return False


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _array_records(text: str, at: int) -> tuple[list[str], int] | None:
    """Complete records of an array whose first element may start at a position, and where it ends, -1 if it doesn't.

    None if the array can't hold records only, whatever follows.
    """
    records: list[str] = []
    at = _skip(text, at)
    if text[at : at + 1] == "]":
        return records, at + 1
    while at < len(text):
        if text[at] != "{":
            return None
        found = _decode(text, at)
        if not found:
            return (records, -1) if is_cut_off(text[at:]) else None
        records.append(text[at : found[1]])
        at = _skip(text, found[1])
        if text[at : at + 1] == "]":
            return records, at + 1
        if at < len(text) and text[at] != ",":
            return None
        at = _skip(text, at + 1)
    return records, -1


def _object_records(text: str, at: int) -> list[str] | None:
    """Complete records in the ``array`` field of an object that was cut off."""
    start, at = at, _skip(text, at + 1)
    while at < len(text):
        key = _decode(text, at)
        colon = _skip(text, key[1]) if key else len(text)
        value = _skip(text, colon + 1)
        if value >= len(text):
            break
        if key[0] == "array" and text[value] == "[":
            found = _array_records(text, value + 1)
            if found is None or found[1] < 0:
                return found and found[0]
            return found[0] if is_cut_off(text[start:value] + "[]" + text[found[1] :]) else None
        found = _decode(text, value)
        if not found or text[colon] != ":":
            break
        at = _skip(text, _skip(text, found[1]) + 1)
    return [] if is_cut_off(text[start:]) else None


def recovered_records(body: str) -> list[str] | None:
    """The text of each complete record in a body that was cut off; None for other bodies.

    The body is the beginning of an array of records, of an object with such an
    array in its field ``array``, or of one record on each line.
    """
    at = _skip(body, 0)
    if body[at : at + 1] == "[":
        found = _array_records(body, at + 1)
        return found[0] if found and found[1] < 0 else None
    if body[at : at + 1] != "{":
        return None
    if not _decode(body, at):
        return _object_records(body, at)
    lines = [line for line in (part.strip() for part in body.split("\n")) if line]
    for line in lines[:-1]:
        found = _decode(line, 0)
        if line[0] != "{" or not found or found[1] != len(line):
            return None
    last = lines[-1]
    return lines[:-1] if last[0] == "{" and not _decode(last, 0) and is_cut_off(last) else None
