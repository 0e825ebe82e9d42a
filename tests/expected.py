"""Plain-Python statements of the cleaning rules, used as brute-force
expectations for the Spark expressions."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_EVEN, Decimal

def trim(s):
    return None if s is None else s.strip()


_DATE = re.compile(r"(?:(\d{1,2})/(\d{1,2})/(\d{4})|(\d{4})-(\d{1,2})-(\d{1,2}))"
                   r"(?: \d{1,2}:\d{2}(?::\d{2})?)?", re.ASCII)


def parse_date(text):
    if text is None:
        return None
    m = _DATE.fullmatch(text.strip())
    if not m:
        return None
    if m.group(1):
        d, mo, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
    else:
        y, mo, d = int(m.group(4)), int(m.group(5)), int(m.group(6))
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def money(x):
    if x is None or x != x:
        return None
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def blank_null(s):
    t = trim(s)
    return None if t is None or t in ("", "nan") else t


def unspecified(s):
    t = trim(s)
    return "NO ESPECIFICADO" if t is None or t == "" else t


def beneficiaries(x):
    if x is None or x != x:
        return 0
    return int(x)


def staged_rows(rows):
    """rows: list of dicts of project_rows -> list of staged dicts, without the two class columns."""
    out = []
    for r in rows:
        if r["project_code"] is None:
            continue
        out.append({
            "src_file": r["src_file"], "src_row": r["src_row"],
            "project_code": r["project_code"],
            "project_name": trim(r["project_name"]), "sector": trim(r["sector"]),
            "entity": trim(r["entity"]), "status": trim(r["status"]),
            "executing_unit": blank_null(r["executing_unit"]),
            "department": unspecified(r["department"]),
            "province": unspecified(r["province"]),
            "district": unspecified(r["district"]),
            "geo_code": r["geo_code"],
            "approved_amount": money(r["approved_amount"]),
            "updated_cost": money(r["updated_cost"]),
            "beneficiaries": beneficiaries(r["beneficiaries"]),
            "registered_on": parse_date(r["registered_on"]),
            "approved_on": parse_date(r["approved_on"]),
        })
    return out
