"""Plain-Python versions of the decode rules, used to check the Spark jobs
record by record.  Slow and single-threaded on purpose: each rule is written
the obvious way so that it can be trusted as a yardstick."""

from __future__ import annotations

import json

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


class _Reject(Exception):
    pass


def _no_constants(name):
    raise _Reject(name)


def _load_object(value):
    if value is None:
        return None
    text = value.lstrip(" \t\r\n")
    if not text.startswith("{"):
        return None
    try:
        obj, _ = json.JSONDecoder(parse_constant=_no_constants).raw_decode(text)
    except (ValueError, _Reject):
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return True, v
    return False, None


def _whole(v, bounds):
    if v is None:
        return True, 0
    if isinstance(v, bool) or not isinstance(v, int):
        return False, None
    return bounds[0] <= v <= bounds[1], v


def _number(v):
    if v is None:
        return True, 0.0
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return False, None
    return True, float(v)


def decode_cart(value):
    """(decodable, cart dict or None) for one message value."""
    obj = _load_object(value)
    if obj is None:
        return False, None
    orders = obj.get("orders")
    if not isinstance(orders, list):
        return False, None
    out = {}
    for f in ("cardId", "userId"):
        ok, out[f] = _text(obj.get(f))
        if not ok:
            return False, None
    for f in ("issuedTimestamp", "deliveredOn"):
        ok, out[f] = _whole(obj.get(f), INT64)
        if not ok:
            return False, None
    lines = []
    for o in orders:
        if not isinstance(o, dict):
            return False, None
        line = {}
        for f in ("orderId", "productId", "productCategory"):
            ok, line[f] = _text(o.get(f))
            if not ok:
                return False, None
        ok, line["price"] = _number(o.get("price"))
        if not ok:
            return False, None
        ok, line["amount"] = _whole(o.get("amount"), INT32)
        if not ok:
            return False, None
        lines.append(line)
    out["orders"] = lines
    return True, out


def decode_shipping(value):
    obj = _load_object(value)
    if obj is None:
        return False, None
    out = {}
    for f in ("cartId", "address", "city", "state"):
        ok, out[f] = _text(obj.get(f))
        if not ok:
            return False, None
    z = obj.get("zipCode")
    if z is None or isinstance(z, str):
        out["zipCode"] = z
    elif isinstance(z, int) and not isinstance(z, bool):
        out["zipCode"] = str(z)
    else:
        return False, None
    return True, out
