"""Plain-Python restatement of the payload rules, for brute-force checks.

Each function walks the landed payloads one by one with the json module and
applies the loader's rules directly; the Spark jobs must agree with it.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

SIDES = ("broker-akum-stalker", "broker-dist-stalker")
MEASURES = ("netval", "bval", "sval", "bavg", "savg")
NUMBER = re.compile(r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$")
LINK = re.compile(r"^\[([A-Z0-9-]+)\]")


def _strict_json(text):
    def reject(token):
        raise ValueError(token)

    try:
        return True, json.loads(text, parse_constant=reject)
    except (ValueError, TypeError):
        return False, None


def _first_table(response, side):
    part = response.get(side)
    if not isinstance(part, dict):
        return None
    children = part.get("children")
    if not isinstance(children, list):
        return None
    for c in children:
        if isinstance(c, dict) and c.get("type") == "DataTable":
            return c
    return None


def _items(table):
    if table is None:
        return []
    props = table.get("props")
    data = props.get("data") if isinstance(props, dict) else None
    if not isinstance(data, list):
        return []
    return [i for i in data if isinstance(i, dict)]


def body_status(body):
    ok, doc = _strict_json(body)
    if not ok:
        return "malformed", 0, 0
    if not isinstance(doc, dict) or not isinstance(doc.get("response"), dict):
        return "no_response", 0, 0
    buy, sell = (_first_table(doc["response"], s) for s in SIDES)
    if buy is None and sell is None:
        return "no_table", 0, 0
    return "ok", len(_items(buy)), len(_items(sell))


def _measure(item, key):
    if key not in item:
        return True, 0.0
    v = item[key]
    if isinstance(v, bool) or v is None:
        return False, None
    if isinstance(v, (int, float)):
        return True, float(v)
    if isinstance(v, str) and NUMBER.match(v):
        return True, float(v.strip())
    return False, None


def parse_rows(payload):
    """Parsed rows of one payload dict (envelope + body)."""
    ok, doc = _strict_json(payload["body"])
    if not ok or not isinstance(doc, dict) or not isinstance(doc.get("response"), dict):
        return []
    items = []
    for side in SIDES:
        items += _items(_first_table(doc["response"], side))
    out = []
    for pos, item in enumerate(items):
        values = [_measure(item, m) for m in MEASURES]
        if not all(ok for ok, _ in values):
            continue
        if "symbol" not in item:
            symbol = ""
        elif item["symbol"] is None:
            symbol = None
        else:
            text = item["symbol"] if isinstance(item["symbol"], str) else json.dumps(item["symbol"])
            m = LINK.match(text)
            symbol = m.group(1) if m else text
        out.append(
            (
                payload["payload_id"],
                pos,
                payload["broker_code"],
                payload["broker_name"],
                payload["crawl_date"],
                payload["crawl_timestamp"],
                symbol,
                *[v for _, v in values],
            )
        )
    return out


def _round4(x):
    return Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def reject_reason(row):
    code, symbol, date = row[2], row[6], row[4]
    measures = dict(zip(MEASURES, row[7:12]))
    if not code or not symbol or not date:
        return "missing_field"
    if not (2 <= len(code) <= 4 and code.isalpha()):
        return "bad_broker_code"
    if not (1 <= len(symbol) <= 10) or not (symbol.isalnum() or "-" in symbol):
        return "bad_symbol"
    if measures["bval"] < 0 or measures["sval"] < 0:
        return "negative_value"
    for v in measures.values():
        if math.isnan(v) or math.isinf(v) or abs(_round4(v)) >= Decimal(10) ** 11:
            return "bad_value"
    return None


def conform(rows):
    """Valid rows in fact layout, one per key (latest ts, payload, position)."""
    best = {}
    for r in rows:
        if reject_reason(r) is not None:
            continue
        try:
            ts = dt.datetime.fromisoformat(r[5])
        except ValueError:
            ts = None
        day = dt.date.fromisoformat(r[4])
        key = (r[2], r[6], day)
        order = (ts is not None, ts or dt.datetime.min, r[0], r[1])
        if key not in best or order > best[key][0]:
            best[key] = (order, (*key, *[_round4(v) for v in r[7:12]], ts))
    return [v for _, v in best.values()]
