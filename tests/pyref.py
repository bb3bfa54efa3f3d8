"""Plain-Python statements of the line-parsing and ranking rules, for brute-force checks."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from datetime import datetime, timezone

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"
STOP = {"a", "and", "as", "at", "i", "in", "is", "of", "on", "the", "this", "to", "who", "who's"}
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def tokens(text):
    return text.split()


def keywords(text):
    return [t for t in text.split() if t.lower() not in STOP]


def _in64(v):
    return v if INT64[0] <= v <= INT64[1] else None


def count(v, present=True):
    if v is None:
        return 0
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return _in64(v)
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        return _in64(int(v))
    if isinstance(v, str):
        m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*", v)
        return _in64(int(m.group(1))) if m else None
    return None


def parse_time(s):
    if not isinstance(s, str):
        return None
    for fmt in ("%b %d %H:%M:%S +0000 %Y",):
        try:
            return datetime.strptime(s[4:], fmt)
        except ValueError:
            pass
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,6})?\+00:00", s)
    if m:
        base = datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
        frac = m.group(2)
        if frac:
            base = base.replace(microsecond=int((frac[1:] + "000000")[:6]))
        return base
    return None


def decode(value):
    """The parsed object, or None when the line is dropped."""
    if value.startswith("﻿"):
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _str(v):
    return v if isinstance(v, str) else None


def post(obj):
    user = obj.get("user")
    user = user if isinstance(user, dict) else {}
    return {
        "post_id": _str(obj.get("id_str")),
        "created_at": parse_time(_str(obj.get("created_at"))),
        "text": _str(obj.get("text")),
        "lang": _str(obj.get("lang")),
        "screen_name": _str(user.get("screen_name")),
        "location": _str(user.get("location")),
        "favorite_count": count(obj.get("favorite_count")),
        "retweet_count": count(obj.get("retweet_count")),
    }


def reason(value):
    if re.fullmatch(r"[ \t\r\n]*", value):
        return "empty"
    if value.startswith("﻿"):
        return "not_json"
    try:
        json.loads(value)
    except ValueError:
        return "not_json"
    return "not_object"


def top(counter_items, k):
    return sorted(counter_items, key=lambda kv: (-kv[1], kv[0]))[:k]


def file_rankings(rows, k=6, changelog=False):
    """Sections of the file rankings over ``(path, line_no, value)`` rows."""
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    kw, loc = Counter(), Counter()
    kw_log, loc_log, best_log = [], [], []
    best = {}
    for path, line_no, value in rows:
        obj = decode(value)
        if obj is None:
            continue
        p = post(obj)
        if p["text"]:
            for t in keywords(p["text"]):
                kw[t] += 1
                kw_log.append((t, kw[t]))
        if p["location"]:
            loc[p["location"]] += 1
            loc_log.append((p["location"], loc[p["location"]]))
        if p["text"] and p["favorite_count"] is not None and p["retweet_count"] is not None:
            cur = best.get(p["text"])
            if cur is None or p["favorite_count"] > cur[0]:
                best[p["text"]] = (p["favorite_count"], p["screen_name"], p["retweet_count"])
            b = best[p["text"]]
            best_log.append((p["text"], b))
    out = []
    if changelog:
        kws = sorted(kw_log, key=lambda kv: (-kv[1], kv[0]))[:k]
        locs = sorted(loc_log, key=lambda kv: (-kv[1], kv[0]))[:k]
        posts = sorted(best_log, key=lambda tb: (-tb[1][0], tb[0]))[:k]
    else:
        kws = top(kw.items(), k)
        locs = top(loc.items(), k)
        posts = sorted(best.items(), key=lambda tb: (-tb[1][0], tb[0]))[:k]
    for i, (w, n) in enumerate(kws, 1):
        out.append(("keywords", i, w, n, None, None))
    for i, (w, n) in enumerate(locs, 1):
        out.append(("locations", i, w, n, None, None))
    for i, (t, b) in enumerate(posts, 1):
        out.append(("posts", i, t, b[0], b[1], b[2]))
    return out
