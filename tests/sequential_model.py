"""Row-by-row model of the catalog service, used as the test oracle for the set-based replay.

It applies each request in seq order to an in-memory table, exactly as the service would.
"""

from __future__ import annotations

import math
import re

import numpy as np

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def f32(x):
    return None if x is None else float(np.float32(x))


def parse_number(text):
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    if not NUMBER.fullmatch(t):
        return None
    return float(t)


def name_of(r):
    if r["op"] == "upsert":
        return r["path_name"]
    if r["op"] in ("update", "insert_list", "get_by_name"):
        return r["item_name"]
    return None


def reject_reason(r):
    op, name = r["op"], name_of(r)
    if op in ("upsert", "update", "insert_list"):
        if name is None or (op == "upsert" and r["item_name"] is None):
            return "name_missing"
        if len(name) > 50:
            return "name_too_long"
        if r["description"] is not None and len(r["description"]) > 250:
            return "description_too_long"
        if parse_number(r["price"]) is None:
            return "price_invalid"
        if r["tax"] is None:
            return "tax_missing"
        if parse_number(r["tax"]) is None:
            return "tax_invalid"
        return None
    if op in ("delete", "get_by_id"):
        return "id_missing" if r["item_id"] is None else None
    if op == "get_by_name":
        return "name_missing" if name is None else None
    return None


def values_of(r):
    p, t = parse_number(r["price"]), parse_number(r["tax"])
    return (r["description"], f32(p), f32(t), f32(p + t))


def replay(catalog_rows, request_rows, high_water=None):
    """Return (table dict id -> row tuple, outcomes dict seq -> (op, outcome, item_id), hwm)."""
    table = {r["item_id"]: (r["item_name"], r["description"], r["price"], r["tax"], r["tax_with_price"]) for r in catalog_rows}
    hwm = high_water if high_water is not None else max(table, default=0)
    outcomes = {}
    seen = set()
    for r in sorted(request_rows, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        op = r["op"]
        if reject_reason(r) is not None:
            outcomes[r["seq"]] = (op, "rejected", None)
            continue
        name = name_of(r)
        ids = sorted(i for i, row in table.items() if row[0] == name) if name is not None else []
        if op in ("update", "upsert"):
            if ids:
                vals = values_of(r)
                for i in ids:
                    table[i] = (table[i][0],) + vals
                outcomes[r["seq"]] = (op, "updated", ids[0])
            elif op == "update":
                outcomes[r["seq"]] = (op, "not_found", None)
            else:
                hwm += 1
                table[hwm] = (name,) + values_of(r)
                outcomes[r["seq"]] = (op, "inserted", hwm)
        elif op == "insert_list":
            if ids:
                outcomes[r["seq"]] = (op, "skipped", ids[0])
            else:
                hwm += 1
                table[hwm] = (name,) + values_of(r)
                outcomes[r["seq"]] = (op, "inserted", hwm)
        elif op == "delete":
            if r["item_id"] in table:
                del table[r["item_id"]]
                outcomes[r["seq"]] = (op, "deleted", r["item_id"])
            else:
                outcomes[r["seq"]] = (op, "not_found", None)
        elif op == "get_by_id":
            found = r["item_id"] in table
            outcomes[r["seq"]] = (op, "found" if found else "not_found", r["item_id"] if found else None)
        elif op == "get_by_name":
            outcomes[r["seq"]] = (op, "found" if ids else "not_found", ids[0] if ids else None)
    return table, outcomes, hwm


def same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b
