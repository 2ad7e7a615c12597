"""A plain-Python reading of exported pages, used to check the Spark discovery jobs."""

from __future__ import annotations

import json
import re

PREFIX = "exports/dev/"


class Duplicate(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def entity(path: str):
    m = re.match(r"^exports/dev/([^/]+)/", path)
    return m.group(1) if m else None


def check(path: str, body):
    """(table_name, reason or None, records dict or None) for a page of an entity folder."""
    name = entity(path)
    if not body:
        return name, "bad_json", None
    try:
        doc = json.loads(body, object_pairs_hook=_pairs)
    except Duplicate:
        return name, "duplicate_key", None
    except ValueError:
        return name, "bad_json", None
    if not isinstance(doc, dict):
        return name, "bad_json", None
    member = doc.get(name.lower())
    if not isinstance(member, dict):
        return name, "missing_member", None
    if any(not isinstance(r, dict) for r in member.values()):
        return name, "record_not_object", None
    return name, None, member


def text(value):
    """A field value as landing text: strings as is, null as None, JSON text for the rest."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False, sort_keys=True)
    return str(value)


def records(pages):
    """[(table_name, source_file, record_id, {field: text})] over valid pages."""
    out = []
    for path, body in pages:
        if entity(path) is None:
            continue
        name, reason, member = check(path, body)
        if reason is None:
            for rid, rec in member.items():
                out.append((name, path[len(PREFIX):], rid, {k: text(v) for k, v in rec.items()}))
    return out


def catalog(pages):
    names = {entity(p) for p, _ in pages if entity(p) is not None}
    fields = {}
    for name, _, _, rec in records(pages):
        fields.setdefault(name, set()).update(k for k in rec if k != "id")
    out = []
    for name in names:
        out += [(name, 1, "ID"), (name, 2, "source_file")]
        for i, f in enumerate(sorted(fields.get(name, ()), key=lambda c: (c.lower(), c))):
            out.append((name, i + 3, f))
    return out
