"""The harmonised cohort against a plain-Python version of the same rules, over the small tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq

from riskloom import spec
from riskloom.plans import cohort_jobs
from riskloom.sources import intake

WHOLE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
FIRST = re.compile(r"[-+]?[0-9]*\.?[0-9]+")
SPACE = " \t\n\r\f\v"


def number(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    if WHOLE.fullmatch(t) and math.isfinite(float(t)):
        return float(t)
    m = FIRST.search(text)
    return float(m.group()) if m and math.isfinite(float(m.group())) else None


def bit(text):
    if text is None:
        return None
    t = text.strip(SPACE).lower()
    return 1.0 if t in spec.TRUE_TOKENS else 0.0 if t in spec.FALSE_TOKENS else None


def side(text):
    if text is None:
        return None
    t = text.strip(SPACE).lower()
    return spec.SIDE_SYNONYMS.get(t, t)


def normalised(header):
    return " ".join(header.lower().replace("-", " ").replace("_", " ").split())


def python_cohort(tables: str) -> Counter:
    sites = {r["site_id"]: r for r in pq.read_table(os.path.join(tables, "sites.parquet")).to_pylist()}
    uploads = pq.read_table(os.path.join(tables, "uploads.parquet")).to_pylist()
    aliases = spec.alias_keys()
    rows = set()
    for up in uploads:
        parts = up["path"].split("/")
        name = parts[-1]
        fmt = name.rsplit(".", 1)[-1].lower() if "." in name else ""
        if len(parts) != 3 or parts[0] != "intake" or fmt not in spec.DATA_FORMATS or up["length"] == 0:
            continue
        try:
            header, data = intake.decode_table(fmt, bytes(up["content"]))
        except intake.UnreadableFile:
            continue
        site = sites[up["site_id"]]
        label = site["label_header"]
        canon = []
        for h in header:
            key = normalised(h).replace(" ", "")
            c = aliases.get(key)
            if c is None and label is not None and normalised(h) == normalised(label):
                c = spec.LABEL_COLUMN
            canon.append(c)
        pos = [t.lower() for t in (site["positive_tokens"] or [])]
        neg = [t.lower() for t in (site["negative_tokens"] or [])]
        for raw in data:
            cells = [None if (j >= len(raw) or raw[j] is None or raw[j] in spec.MISSING_TOKENS) else raw[j]
                     for j in range(len(header))]
            first = {}
            for c, v in zip(canon, cells):
                if c is not None and v is not None and c not in first:
                    first[c] = v
            out = {}
            for f in spec.FEATURES:
                out[f] = number(first.get(f)) if f in spec.NUMERIC_FEATURES else bit(first.get(f))
            if out["menopause"] is not None and site["menopause_one_means"] == "no":
                out["menopause"] = 1.0 - out["menopause"]
            out[spec.SIDE_COLUMN] = side(first.get(spec.SIDE_COLUMN))
            lab = first.get(spec.LABEL_COLUMN)
            t = None if lab is None else lab.strip(SPACE).lower()
            out[spec.LABEL_COLUMN] = 1 if t in pos else 0 if t in neg else None
            if all(out[f] is None for f in spec.FEATURES):
                continue
            rows.add(tuple(out[c] for c in spec.COHORT_COLUMNS))
    return Counter(rows)


def test_cohort_equals_python_rules(spark, tables_small, workspace_root):
    got = Counter(tuple(r) for r in cohort_jobs.harmonise_cohort(spark, tables_small).collect())
    assert got == python_cohort(tables_small)
