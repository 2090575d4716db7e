"""Plain-Python versions of the request and feed rules, row by row.

They follow the rules literally (one request, one change at a time) and
serve as the brute-force reference for the Spark jobs on small tables.
"""

from __future__ import annotations

import json
import re
import urllib.parse

import duckdb

JS_WS = re.compile("[\t\n\x0b\f\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]")
PHONE = re.compile(r"(\+855|0)[1-9][0-9]{7,8}")
DIGITS = re.compile(r"[0-9]+")


def table(data_dir: str, name: str, order: str | None = None) -> list[dict]:
    sql = f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
    if order:
        sql += f" ORDER BY {order}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _no_constants(token):
    raise ValueError(token)


def _json_object(body: str):
    if body.startswith("\ufeff"):
        body = body[1:]
    try:
        v = json.loads(body, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def _is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _int64(x):
    return x if -(1 << 63) <= x < (1 << 63) else None


def parse_location(content_type, body):
    """(parse_ok, lat, lng, campus_id) of one location-check call."""
    if content_type is None or not content_type.lower().startswith("application/json"):
        return (False, None, None, None)
    v = _json_object(body)
    if v is None:
        return (False, None, None, None)
    lat = float(v["lat"]) if _is_number(v.get("lat")) else None
    lng = float(v["lng"]) if _is_number(v.get("lng")) else None
    c = v.get("campusId")
    if c is None or c is False or c == "" or c == "0" or (_is_number(c) and c == 0):
        cid = None
    elif _is_number(c):
        cid = _int64(int(c)) if float(c).is_integer() else None
        cid = -1 if cid is None else cid
    elif isinstance(c, str) and DIGITS.fullmatch(c):
        cid = _int64(int(c))
        cid = -1 if cid is None else cid
    else:
        cid = -1
    return (True, lat, lng, cid)


def _media(content_type):
    if content_type is None:
        return None
    return content_type.split(";")[0].strip().lower()


def parse_registration(content_type, body):
    """(parse_ok, full_name, position, campus_id, phone, password) of one sign-up."""
    media = _media(content_type)
    fields = ("fullName", "position", "phone", "password")
    if media == "application/json":
        v = _json_object(body)
        if v is None:
            return (False, None, None, None, None, None)

        def text(k):
            x = v.get(k)
            if isinstance(x, str):
                return x
            if _is_number(x):
                return str(x)
            return None
        c = v.get("campus_id")
        if _is_number(c) and float(c).is_integer():
            cid = _int64(int(c))
        elif isinstance(c, str) and DIGITS.fullmatch(c):
            cid = _int64(int(c))
        else:
            cid = None
        name, pos, phone, pw = (text(k) for k in fields)
        return (True, name, pos, cid, phone, pw)
    if media == "application/x-www-form-urlencoded":
        first = {}
        for k, val in urllib.parse.parse_qsl(body, keep_blank_values=True):
            first.setdefault(k, val)
        c = first.get("campus_id")
        cid = _int64(int(c)) if c is not None and DIGITS.fullmatch(c) else None
        name, pos, phone, pw = (first.get(k) for k in fields)
        return (True, name, pos, cid, phone, pw)
    return (False, None, None, None, None, None)


def strip_ws(s):
    return None if s is None else JS_WS.sub("", s)


def onboard(requests: list[dict], teachers: list[dict], campus_ids: set[int]):
    """Outcome and new id per seq, handling requests one at a time in seq order."""
    taken = {strip_ws(t["phone"]) for t in teachers if t["phone"] is not None}
    next_id = max([t["id"] for t in teachers] or [0])
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        ok, name, pos, cid, phone, pw = parse_registration(r["content_type"], r["body"])
        key = strip_ws(phone)
        if not ok:
            out[r["seq"]] = ("malformed_body", None)
        elif key is not None and key in taken:
            out[r["seq"]] = ("duplicate_phone", None)
        elif (cid is None or cid not in campus_ids or name is None or pos is None
              or phone is None or pw is None or len(name) > 255 or len(pos) > 100
              or len(phone) > 20):
            out[r["seq"]] = ("constraint_violation", None)
        else:
            next_id += 1
            taken.add(key)
            out[r["seq"]] = ("created", next_id)
    return out


STAFF_FIELDS = ("full_name", "position", "campus_id", "phone")


def staff_history(teachers: list[dict], changes: list[dict]):
    """Versions per teacher, applying the admin feed one change at a time."""
    seen, feed = set(), []
    for c in changes:
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        feed.append(c)
    feed.sort(key=lambda c: (c["changed_at"], c["change_id"]))
    state = {t["id"]: {**{f: t[f] for f in STAFF_FIELDS}, "is_active": t["is_active"]}
             for t in teachers}
    versions = {t["id"]: [(t["created_at"], dict(state[t["id"]]))] for t in teachers}
    for c in feed:
        tid = c["teacher_id"]
        if tid not in state:
            continue
        action = JS_WS.sub(" ", c["action"]).strip().lower()
        new = dict(state[tid])
        if action == "approve":
            new["is_active"] = True
        elif action == "deactivate":
            new["is_active"] = False
        elif action == "edit":
            for f in STAFF_FIELDS:
                if c[f] is not None:
                    new[f] = c[f]
        if new != state[tid]:
            versions[tid].append((c["changed_at"], dict(new)))
            state[tid] = new
    rows = []
    for tid, vs in versions.items():
        for i, (start, values) in enumerate(vs):
            end = vs[i + 1][0] if i + 1 < len(vs) else None
            rows.append((tid, i + 1, start, end, values["full_name"], values["position"],
                         values["campus_id"], values["phone"], values["is_active"]))
    return rows


def js_trim(s):
    return None if s is None else re.sub(f"^{JS_WS.pattern}+|{JS_WS.pattern}+$", "", s)


def utf16_units(s: str) -> int:
    return len(s.encode("utf-16-be")) // 2


def validate_registration(parsed):
    """(full_name, position, campus_id, phone, errors, valid) as the form judges it."""
    ok, name, pos, cid, phone, pw = parsed
    errors = []
    if not ok or name is None or js_trim(name) == "":
        errors.append("full_name")
    if not ok or pos is None or js_trim(pos) == "":
        errors.append("position")
    if not ok or cid is None:
        errors.append("campus_id")
    if not ok or phone is None or not PHONE.fullmatch(strip_ws(phone)):
        errors.append("phone")
    if not ok or pw is None or utf16_units(pw) < 8:
        errors.append("password")
    return (js_trim(name), js_trim(pos), cid, strip_ws(phone), errors, not errors)
