"""A row-at-a-time JSON reference, used only to check the Spark document functions."""

from __future__ import annotations

import decimal
import json
import re

_BLANK = re.compile(r"[ \t\n\x0b\f\r]*")
_DIGITS = re.compile(r"-?[0-9]+")


class _Duplicate(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate("duplicate key")
    return dict(pairs)


def _reject(token):
    raise ValueError(token)


def load(text):
    return json.loads(text, object_pairs_hook=_no_dups, parse_constant=_reject, parse_float=decimal.Decimal)


def reason(text):
    if text is None:
        return "missing"
    if _BLANK.fullmatch(text):
        return "empty"
    try:
        load(text)
        return None
    except _Duplicate:
        try:
            json.loads(text, parse_constant=_reject)
            return "duplicate_key"
        except ValueError:
            return "malformed"
    except ValueError:
        return "malformed"


_ABSENT = object()


def at(doc, path):
    cur = doc
    for part in re.findall(r"\.([^.\[]+)|\[(\d+)\]", path):
        name, index = part
        if name:
            if not isinstance(cur, dict) or name not in cur:
                return _ABSENT
            cur = cur[name]
        else:
            i = int(index)
            if not isinstance(cur, list) or i >= len(cur):
                return _ABSENT
            cur = cur[i]
    return cur


def text_at(doc, path):
    v = at(doc, path)
    if v is _ABSENT or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def string_at(doc, path):
    v = at(doc, path)
    return v if isinstance(v, str) else None


def int_at(doc, path):
    v = at(doc, path)
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and _DIGITS.fullmatch(v):
        n = int(v)
    else:
        return None
    return n if -(2**31) <= n < 2**31 else None


def strings_in(doc, path):
    v = at(doc, path)
    return [e for e in v if isinstance(e, str)] if isinstance(v, list) else []
