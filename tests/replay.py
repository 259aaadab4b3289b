"""Brute-force replay of keyed writes, one statement at a time, in plain Python."""

from __future__ import annotations


def floor_second_micros(ms):
    if ms is None:
        return None
    return (ms // 1000) * 1_000_000


def micros(ts):
    if ts is None:
        return None
    import datetime as dt

    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def replay(base_rows, write_rows):
    """base_rows: dicts of the keyed table; write_rows: dicts of table_writes.

    Returns (events, table) with times as epoch microseconds.
    """
    table = {}
    for r in base_rows:
        table[r["event_id"]] = {
            "origin_id": r["origin_id"],
            "message": r["message"],
            "created_at": micros(r["created_at"]),
            "inserted_at": micros(r["inserted_at"]),
            "updated_at": micros(r["updated_at"]),
        }
    events = []
    for w in sorted((w for w in write_rows if w["committed"]), key=lambda w: w["seq"]):
        key, now = w["event_id"], micros(w["written_at"])
        cols = set(w["columns"] or [])
        old = table.get(key)
        if w["op"] == "delete":
            if old is not None:
                del table[key]
                events.append((w["seq"], key, "delete", old, None))
            continue
        supplied = {
            "origin_id": w["origin_id"],
            "message": w["message"],
            "created_at": floor_second_micros(w["created_at"]),
            "updated_at": micros(w["updated_at"]),
        }
        if old is None:
            new = {c: (supplied[c] if c in cols else None) for c in ("origin_id", "message", "created_at")}
            new["inserted_at"] = now
            new["updated_at"] = supplied["updated_at"] if "updated_at" in cols else now
            table[key] = new
            events.append((w["seq"], key, "insert", None, new))
        else:
            new = dict(old)
            for c in ("origin_id", "message", "created_at", "updated_at"):
                if c in cols:
                    new[c] = supplied[c]
            if new["updated_at"] is not None and old["updated_at"] is not None and new["updated_at"] == old["updated_at"]:
                new["updated_at"] = now
            table[key] = new
            events.append((w["seq"], key, "update", old, new))
    return events, table
