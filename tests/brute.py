"""Plain-Python versions of the answer-parsing queries, used as test oracles.

They parse each answer with ``xml.etree`` row by row: slow, but independent of the
Spark plans they check.
"""

from __future__ import annotations

import math
import re
import xml.etree.ElementTree as ET

import pandas as pd

FLOW_TAGS = {"statsYm": "date", "mvinCtpvNm": "from_province", "mvinSggNm": "from_district",
             "mvtCtpvNm": "to_province", "mvtSggNm": "to_district", "totNmprCnt": "total_people",
             "maleNmprCnt": "male", "femlNmprCnt": "female"}
TRADE_TAGS = {"aptNm": "apt_name", "buildYear": "build_year", "dealAmount": "deal_amount",
              "dealYear": "deal_year", "dealMonth": "deal_month", "floor": "floor", "sggCd": "district_code"}
INT_RE = re.compile(r"-?[0-9]+")


def _nan(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def parse(body):
    if _nan(body):
        return None
    try:
        return ET.fromstring(body)
    except ET.ParseError:
        return None


def clean(text):
    if text is None:
        return None
    s = text.strip()
    return s or None


def plain_int(s, bits=32):
    if s is None or not INT_RE.fullmatch(s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _last(el, tag):
    found = el.findall(tag)
    return found[-1] if found else None


def flow_parts(root):
    if root is None:
        return None, None
    if root.tag == "response":
        body = _last(root, "body")
        if body is None:
            return None, None
        return _last(body, "items"), _last(body, "totalCount")
    if root.tag == "body":
        return _last(root, "items"), _last(root, "totalCount")
    return None, None


def flow_audit(df: pd.DataFrame) -> list[tuple]:
    out = []
    for r in df.itertuples():
        root = parse(r.body)
        items_el, count_el = flow_parts(root)
        if _nan(r.http_status):
            st = "no_answer"
        elif r.http_status != 200:
            st = "http_error"
        elif root is None:
            st = "malformed"
        elif items_el is None and count_el is None:
            st = "error_envelope"
        else:
            st = "ok"
        items = declared = None
        if st == "ok":
            items = len(items_el.findall("item")) if items_el is not None else 0
            declared = plain_int((count_el.text or "").strip()) if count_el is not None else None
        out.append((r.response_id, r.origin_code, r.dest_code, r.from_ym, r.to_ym, st, items, declared))
    return out


def _items(el, tags, keep):
    rows = []
    if el is None:
        return rows
    for i, item in enumerate(el.findall("item"), start=1):
        vals = {}
        for tag, name in tags.items():
            child = _last(item, tag)
            vals[name] = clean(child.text) if child is not None else None
        rows.append({**keep, "item_no": i, **vals})
    return rows


def flow_items(df: pd.DataFrame) -> list[dict]:
    rows = []
    for r in df.itertuples():
        if _nan(r.http_status) or r.http_status != 200:
            continue
        items_el, _ = flow_parts(parse(r.body))
        rows += _items(items_el, FLOW_TAGS, {"response_id": r.response_id, "fetched_at": r.fetched_at})
    return rows


def flow_conform(item: dict) -> tuple:
    names = ["from_province", "to_province", "from_district", "to_district"]
    nums = ["date", "total_people", "male", "female"]
    if any(item[c] is None for c in ["date"] + names):
        reason = "null_key"
    elif any(len(item[c]) > 50 for c in names):
        reason = "long_name"
    elif any(item[c] is not None and plain_int(item[c]) is None for c in nums):
        reason = "bad_number"
    else:
        reason = None
    typed = {c: plain_int(item[c]) for c in nums}
    for c in names:
        typed[c] = item[c] if item[c] is not None and len(item[c]) <= 50 else None
    return (item["response_id"], item["item_no"], typed["date"], typed["from_province"],
            typed["to_province"], typed["from_district"], typed["to_district"],
            typed["total_people"], typed["male"], typed["female"], reason)


def trade_status(r):
    root = parse(r.body)
    if _nan(r.http_status):
        return "no_answer", None, None, root
    if r.http_status != 200:
        return "http_error", None, None, root
    if root is None:
        return "malformed", None, None, root
    body = _last(root, "body") if root.tag == "response" else None
    if body is None:
        return "error_envelope", None, None, root
    count_el = _last(body, "totalCount")
    if count_el is None:
        declared = 0
    else:
        declared = plain_int((count_el.text or "").strip())
        if declared is None:
            return "malformed", None, None, root
    items_el = _last(body, "items")
    parsed = len(items_el.findall("item")) if items_el is not None else 0
    return "ok", declared, parsed, root


def trade_audit(df: pd.DataFrame) -> list[tuple]:
    out = []
    for r in df.itertuples():
        st, declared, parsed, _ = trade_status(r)
        trunc = None if st != "ok" else parsed < declared
        out.append((r.response_id, r.lawd_cd, r.deal_ymd, r.num_of_rows, st, declared, parsed, trunc))
    return out


def trade_items(df: pd.DataFrame) -> list[dict]:
    rows = []
    for r in df.itertuples():
        if _nan(r.http_status) or r.http_status != 200:
            continue
        root = parse(r.body)
        if root is None or root.tag != "response":
            continue
        body = _last(root, "body")
        items_el = _last(body, "items") if body is not None else None
        rows += _items(items_el, TRADE_TAGS, {"response_id": r.response_id})
    return rows


def trade_conform(item: dict) -> tuple:
    y, m = item["deal_year"], item["deal_month"]
    mi = plain_int(m)
    good = y is not None and re.fullmatch(r"[0-9]{4}", y) is not None and mi is not None and 1 <= mi <= 12
    widths = {"apt_name": 50, "build_year": 4, "floor": 3, "district_code": 5}
    long_value = any(item[c] is not None and len(item[c]) > n for c, n in widths.items())
    reason = "bad_month" if not good else ("long_value" if long_value else None)
    deal_date = f"{y}{mi:02d}" if good else None
    return (item["response_id"], item["item_no"], item["apt_name"], item["build_year"], deal_date,
            item["floor"], item["district_code"], reason)


FLOW_KEY = ["date", "from_province", "to_province", "from_district", "to_district"]


def flow_ingest(flows: pd.DataFrame, answers: pd.DataFrame) -> list[tuple]:
    """population_flow plus, per absent key, the first accepted item (fetched_at, response_id, item_no)."""
    best = {}
    for item in flow_items(answers):
        row = flow_conform(item)
        if row[-1] is not None:
            continue
        key = row[2:7]
        rank = (item["fetched_at"], item["response_id"], item["item_no"])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, row[7:10])
    stored = [tuple(None if _nan(v) else v for v in r) for r in flows.itertuples(index=False)]
    keys = {r[:5] for r in stored}
    added = [k + v for k, (_, v) in best.items() if k not in keys]
    return stored + added


def trade_ingest(trades: pd.DataFrame, answers: pd.DataFrame) -> list[tuple]:
    """Multiset of (apt_name, build_year, deal_date, floor, district_code) after one sales load."""
    chosen = {}
    for r in answers.itertuples():
        st, declared, parsed, _ = trade_status(r)
        if st != "ok" or parsed < declared:
            continue
        unit = (r.lawd_cd, r.deal_ymd)
        rank = (r.fetched_at, r.response_id)
        if unit not in chosen or rank > chosen[unit]:
            chosen[unit] = rank
    keep_ids = {rid for _, rid in chosen.values()}
    rows = []
    for t in trades.itertuples():
        if (t.district_code, t.deal_date) in chosen:
            continue
        rows.append((t.apt_name, t.build_year, t.deal_date, t.floor, t.district_code))
    for item in trade_items(answers[answers.response_id.isin(keep_ids)]):
        c = trade_conform(item)
        if c[-1] is None:
            rows.append((c[2], c[3], c[4], c[5], c[6]))
    return [tuple(None if _nan(v) else v for v in r) for r in rows]


def csv_rows(lines: pd.DataFrame):
    """(file_name, line_no, fields) of every distinct report line, parsed with the csv module."""
    import csv
    for r in lines.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"]).itertuples():
        text = r.line[1:] if r.line.startswith("\ufeff") else r.line
        yield r.file_name, r.line_no, next(csv.reader([text]))


def unit_unpivot(lines: pd.DataFrame) -> list[tuple]:
    headers, out = {}, []
    for f, n, fields in csv_rows(lines):
        if n == 1:
            headers[f] = fields
    for f, n, fields in csv_rows(lines):
        h = headers.get(f)
        if n == 1 or h is None:
            continue
        second = fields[1].strip() if len(fields) > 1 else None
        if second in ("소계", h[1].strip()):
            continue
        for i, label in enumerate(h[2:], start=2):
            m = re.fullmatch(r"\s*([0-9]{4})\.\s*([0-9]{1,2})\s*", label)
            month = int(m.group(1)) * 100 + int(m.group(2)) if m else None
            cell = fields[i].strip() if i < len(fields) else None
            units = None if cell in (None, "", "-") else plain_int(cell)
            out.append((f, n, second, month, cell, units))
    return out


def monthly_units(lines: pd.DataFrame) -> list[tuple]:
    best = {}
    for f, n, district, month, cell, units in unit_unpivot(lines):
        if month is None:
            continue
        if cell not in (None, "", "-") and units is None:
            continue
        key = (month, district)
        if key not in best or (f, n) < best[key][0]:
            best[key] = ((f, n), units)
    return [(k[0], k[1], v[1]) for k, v in best.items()]


def chosen_trade_prices(answers: pd.DataFrame, with_name: bool = False) -> list[tuple]:
    """(district_code, deal_date, price) of the accepted, priced items of each unit's chosen answer.

    With ``with_name`` the tuples are (district_code, apt_name, deal_date, price).
    """
    chosen = {}
    for r in answers.itertuples():
        st, declared, parsed, _ = trade_status(r)
        if st != "ok" or parsed < declared:
            continue
        unit = (r.lawd_cd, r.deal_ymd)
        rank = (r.fetched_at, r.response_id)
        if unit not in chosen or rank > chosen[unit]:
            chosen[unit] = rank
    keep_ids = {rid for _, rid in chosen.values()}
    out = []
    for item in trade_items(answers[answers.response_id.isin(keep_ids)]):
        c = trade_conform(item)
        if c[-1] is not None or item["deal_amount"] is None:
            continue
        price = plain_int(re.sub(r"[,\s]", "", item["deal_amount"]), bits=64)
        if price is not None:
            out.append((c[6], c[2], c[4], price) if with_name else (c[6], c[4], price))
    return out
