"""Plain-Python readings of message bodies, used as brute-force checks in tests."""

from __future__ import annotations

import json
import math

FEATURES = [f"V{i}" for i in range(1, 29)] + ["Amount"]
NUMERIC = ["Time"] + FEATURES
FIELDS = NUMERIC + ["Class"]


def decode(value):
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None


def parse(value):
    """The object, or None unless the body is exactly one JSON object."""
    text = decode(value)
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def is_json_value(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def number(obj, key):
    v = obj.get(key) if obj is not None else None
    return float(v) if is_number(v) else None


def label(obj):
    """(class_label, status) as the archive derives it."""
    if "Class" not in obj:
        return 0, "default"
    v = obj["Class"]
    if is_number(v) and math.isfinite(float(v)) and -2147483649 < float(v) < 2147483648:
        return int(float(v)), "value"
    return None, "reject"


def reject_reason(value):
    if value is None:
        return "null_value"
    text = decode(value)
    if text is None:
        return "bad_utf8"
    obj = parse(value)
    if obj is None:
        return "not_object" if is_json_value(text) else "not_json"
    for f in NUMERIC:
        v = obj.get(f)
        if v is not None and not is_number(v):
            return "bad_field"
    if label(obj)[0] is None:
        return "bad_label"
    return None


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b
