"""Brute-force single-process versions of the landing scans, for tests.

They read objects one at a time with the standard library's csv, json and
xml modules, so that the distributed scans can be checked against an
independent implementation on small tables.
"""

from __future__ import annotations

import csv
import io
import json
import re
import xml.etree.ElementTree as ET

FIELDS = ("name", "height_in", "weight_lb", "home_city", "member_code", "recorded_at")
TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def norm(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def fmt_of(key: str):
    name = key.rsplit("/", 1)[-1]
    for ext in ("csv", "json", "xml"):
        if name.endswith("." + ext):
            return ext
    return None


def line_selected(key: str, body: str, prefix="intake-lines/raw/") -> bool:
    return (key.startswith(prefix) and fmt_of(key) is not None and body != ""
            and not any(seg.startswith(("_", ".")) for seg in key.split("/")))


def doc_selected(key: str, body: str, prefix="intake-docs/raw/") -> bool:
    if not key.startswith(prefix):
        return False
    rest = key[len(prefix):]
    return "/" not in rest and fmt_of(key) is not None and body != "" and not rest.startswith(("_", "."))


def _csv_rows(body: str):
    text = body[1:] if body.startswith("﻿") else body
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    if not rows:
        return []
    header = rows[0]
    return [list(zip(header, r + [None] * (len(header) - len(r)))) for r in rows[1:]]


def _json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    return json.dumps(v, separators=(",", ":"))


def _xml_rows(body: str, row_tag, prefix):
    root = ET.fromstring(body.encode("utf-8"))
    out = []
    for child in root:
        if row_tag is not None and child.tag != row_tag:
            continue
        pairs = [(prefix + k, v if v != "" else None) for k, v in child.attrib.items()]
        for f in child:
            t = "".join(f.itertext())
            pairs.append((f.tag, t if t != "" else None))
        out.append(pairs)
    return out


def _pick(pairs, field):
    for k, v in pairs:
        if norm(k) == field:
            return v
    return None


def _num(v):
    if v is None:
        return None
    t = v.strip()
    return float(t) if DECIMAL.match(t) else None


def scan_lines(objects, formats=("csv", "json", "xml")):
    """Typed records of the line convention: dicts with file_key, row_no and the fields."""
    out = []
    for key, body in objects:
        if not line_selected(key, body) or fmt_of(key) not in formats:
            continue
        fmt = fmt_of(key)
        if fmt == "csv":
            recs = [[(k, None if (v is None or v in TOKENS) else v) for k, v in r] for r in _csv_rows(body)]
        elif fmt == "json":
            lines = [ln.rstrip("\r") for ln in body.lstrip("﻿").split("\n")]
            recs = [[(k, _json_text(v)) for k, v in json.loads(ln).items()] for ln in lines if ln.strip()]
        else:
            recs = _xml_rows(body, None, "")
        for i, pairs in enumerate(recs, start=1):
            row = {"file_key": key, "row_no": i}
            for f in FIELDS + (("code",) if "xml" in formats else ()):
                v = _pick(pairs, f)
                row[f] = _num(v) if f in ("height_in", "weight_lb") else v
            out.append(row)
    return out


def scan_docs(objects, formats=("csv", "json", "xml")):
    """All-text records of the document convention."""
    out = []
    for key, body in objects:
        if not doc_selected(key, body) or fmt_of(key) not in formats:
            continue
        fmt = fmt_of(key)
        if fmt == "csv":
            recs = [[(k, None if v == "" else v) for k, v in r] for r in _csv_rows(body)]
        elif fmt == "json":
            doc = json.loads(body.lstrip("﻿"))
            docs = doc if isinstance(doc, list) else [doc]
            recs = [[(k, _json_text(v)) for k, v in d.items()] for d in docs]
        else:
            recs = _xml_rows(body, "record", "_")
        for i, pairs in enumerate(recs, start=1):
            row = {"file_key": key, "row_no": i}
            for f in FIELDS + (("_code",) if "xml" in formats else ()):
                row[f] = _pick(pairs, f)
            out.append(row)
    return out


def _hidden_after_bucket(key: str) -> bool:
    return any(seg.startswith(("_", ".")) for seg in key.split("/")[1:])


def audit(objects_with_bucket):
    """(file_key, bucket, format, records, reason) for every object."""
    out = []
    for key, bucket, body in objects_with_bucket:
        fmt = fmt_of(key)
        if bucket == "intake-lines" and line_selected(key, body):
            out.append((key, bucket, fmt, sum(1 for r in scan_lines([(key, body)])), None))
            continue
        if bucket == "intake-docs" and doc_selected(key, body):
            out.append((key, bucket, fmt, sum(1 for r in scan_docs([(key, body)])), None))
            continue
        if fmt is None:
            reason = "suffix"
        elif _hidden_after_bucket(key):
            reason = "hidden"
        elif body == "":
            reason = "empty"
        else:
            reason = "subfolder"
        out.append((key, bucket, None, None, reason))
    return out


def header_names(objects_with_bucket):
    """(raw_name, name, files) over headers of listed CSV objects."""
    files = {}
    for key, _bucket, body in objects_with_bucket:
        if body == "" or _hidden_after_bucket(key) or not key.rsplit("/", 1)[-1].endswith(".csv"):
            continue
        text = body[1:] if body.startswith("﻿") else body
        first = next(csv.reader(io.StringIO(text, newline="")), [])
        for cell in set(first):
            files[cell] = files.get(cell, 0) + 1
    return [(raw, norm(raw), n) for raw, n in files.items()]


def _json_kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "other"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "num"
    return "other"


def schemas(objects_with_bucket):
    """(file_key, format, column_name, data_type) for every read object."""
    out = set()
    for key, bucket, body in objects_with_bucket:
        lines = bucket == "intake-lines" and line_selected(key, body)
        docs = bucket == "intake-docs" and doc_selected(key, body)
        if not (lines or docs):
            continue
        fmt = fmt_of(key)
        if fmt == "csv":
            text = body[1:] if body.startswith("﻿") else body
            for cell in next(csv.reader(io.StringIO(text, newline="")), []):
                out.add((key, "csv", cell, "string"))
        elif fmt == "xml":
            for pairs in _xml_rows(body, None if lines else "record", "" if lines else "_"):
                for k, _v in pairs:
                    out.add((key, "xml", k, "string"))
        else:
            if lines:
                objs = [json.loads(ln) for ln in body.lstrip("﻿").split("\n") if ln.strip()]
            else:
                doc = json.loads(body.lstrip("﻿"))
                objs = doc if isinstance(doc, list) else [doc]
            kinds = {}
            for o in objs:
                for k, v in o.items():
                    kinds.setdefault(k, []).append(_json_kind(v))
            for k, ks in kinds.items():
                present = [x for x in ks if x is not None]
                if not present:
                    t = "null"
                elif all(x == "int" for x in present):
                    t = "bigint"
                elif all(x in ("int", "num") for x in present):
                    t = "double"
                else:
                    t = "string"
                out.add((key, "json", k, t))
    return list(out)
