"""A one-request-at-a-time model of the registry, written plainly for tests."""

from __future__ import annotations

import re

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
BREAKS = re.compile("[\n\r\x0b\x0c\x1c-\x1e\x85\u2028\u2029]")
INTEGER = re.compile(r"[+-]?[0-9]+")


def strip(s):
    return s.strip(WS)


def entries(lines):
    out = []
    for line_no, line in sorted(lines):
        s = strip(line)
        if not s or s.startswith("#"):
            continue
        parts = s.split("|")
        if len(parts) >= 4:
            mid, name, key, suffix = (strip(p) for p in parts[:4])
            legacy = False
        elif len(parts) == 3:
            name, key, suffix = (strip(p) for p in parts)
            mid, legacy = "unknown", True
        else:
            continue
        n = int(suffix) if INTEGER.fullmatch(suffix) else None
        out.append(dict(line_no=line_no, machine_id=mid, name=name, public_key=key, ip="10.0.0." + suffix,
                        ip_suffix=n, is_legacy=legacy))
    return out


def validate(seq, machine_id, public_key, client_name):
    mid, key = strip(machine_id), strip(public_key)
    name = client_name if client_name not in (None, "") else "client-" + mid[:8]
    if len(key) < 20:
        error = "invalid_public_key"
    elif mid == "":
        error = "missing_machine_id"
    elif mid.startswith("#") or any("|" in x or BREAKS.search(x) for x in (mid, key, name)):
        error = "invalid_character"
    else:
        error = None
    return dict(seq=seq, machine_id=mid, public_key=key, client_name=name, error=error)


def apply(registry, requests):
    registry = [dict(e) for e in registry]
    outcomes = []
    for r in sorted((validate(*q) for q in requests), key=lambda x: x["seq"]):
        out = dict(seq=r["seq"], machine_id=r["machine_id"], client_name=r["client_name"],
                   assigned_ip=None, is_new=None, error=r["error"])
        if r["error"] is None:
            matches = [e for e in registry if not e["is_legacy"] and e["machine_id"] == r["machine_id"]]
            if any(e["ip_suffix"] is None for e in matches):
                out["error"] = "invalid_suffix"
            elif matches:
                for e in matches:
                    e["name"], e["public_key"], e["ip"] = r["client_name"], r["public_key"], f"10.0.0.{e['ip_suffix']}"
                out["assigned_ip"], out["is_new"] = matches[-1]["ip"], False
            else:
                top = max([e["ip_suffix"] for e in registry if e["ip_suffix"] is not None] + [1])
                suffix = max(top, 1) + 1
                line_no = max([e["line_no"] for e in registry] + [0]) + 1
                registry.append(dict(line_no=line_no, machine_id=r["machine_id"], name=r["client_name"],
                                     public_key=r["public_key"], ip=f"10.0.0.{suffix}", ip_suffix=suffix,
                                     is_legacy=False))
                out["assigned_ip"], out["is_new"] = f"10.0.0.{suffix}", True
        outcomes.append(out)
    return registry, outcomes
