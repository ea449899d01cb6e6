"""Plain-Python statements of results that SQL cannot express directly."""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse_object(text):
    """The decoded JSON object, or None when ``text`` is not a single object."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def double_text(x: float) -> str:
    """A double as shortest round-trip text with a fraction digit.

    Plain notation for 0.001 <= |x| < 1e7, otherwise mantissa 'E' exponent.
    """
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    d = Decimal(repr(x))
    sign, digits, exp = d.as_tuple()
    prefix = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        text = format(abs(d), "f")
        if "." not in text:
            text += ".0"
        return prefix + text
    e = len(digits) + exp - 1
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    return f"{prefix}{ds[0]}.{ds[1:] or '0'}E{e}"


def _json_text(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return double_text(v)
    if isinstance(v, str):
        return _json_string(v)
    if isinstance(v, list):
        return "[" + ",".join(_json_text(x) for x in v) + "]"
    return "{" + ",".join(_json_string(k) + ":" + _json_text(x) for k, x in v.items()) + "}"


def _json_string(s: str) -> str:
    # Control characters escape as \u00XX with upper-case hex, as the JVM writes them.
    return re.sub(r"\\u00([0-9a-f]{2})", lambda m: "\\u00" + m.group(1).upper(), json.dumps(s, ensure_ascii=False))


def member_text(obj: dict, name: str):
    """A member of a decoded object rendered as text (None when missing or null)."""
    v = obj.get(name)
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return _json_text(v)


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def java_split(text: str, sep: str) -> list[str]:
    """Split on a literal separator, dropping trailing empty fields."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts
