"""A plain-Python reading of landed feed members, used as the expected answer.

It walks every body with ElementTree on one machine, which is only viable
for the small test tables, and recomputes the snapshot rules row by row.
"""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq


def local(tag):
    return tag.rsplit("}", 1)[-1]


def text_at(entry, path):
    node = entry
    for name in path.split("/"):
        nxt = None
        for child in node:
            if local(child.tag) == name:
                nxt = child
                break
        if nxt is None:
            return None
        node = nxt
    t = node.text
    return t if t is not None and t.strip() else None


def first_text(entry, path):
    """First non-blank text at path in document order (any branch)."""
    names = path.split("/")

    def walk(node, depth):
        for child in node:
            if local(child.tag) != names[depth]:
                continue
            if depth == len(names) - 1:
                t = child.text
                if t is not None and t.strip():
                    return t
            else:
                found = walk(child, depth + 1)
                if found is not None:
                    return found
        return None

    return walk(entry, 0)


def utc(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def money(text):
    if text is None:
        return None
    try:
        return Decimal(text.strip()).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None


def load(data_dir):
    """Parsed entries and tombstones of every well-formed member."""
    table = pq.read_table(f"{data_dir}/feed_members.parquet").to_pylist()
    entries, tombs, bad = [], [], []
    for row in table:
        try:
            root = ET.fromstring(row["body"])
        except ET.ParseError:
            bad.append(row)
            continue
        e_no = t_no = 0
        for child in root:
            name = local(child.tag)
            if name == "entry":
                entries.append({"archive": row["archive"], "member": row["member"], "entry_no": e_no,
                                "node": child, "id": first_text(child, "id"),
                                "updated": utc(first_text(child, "updated")),
                                "status": first_text(child, "ContractFolderStatus/ContractFolderStatusCode")})
                e_no += 1
            elif name == "deleted-entry":
                tombs.append({"archive": row["archive"], "member": row["member"], "tomb_no": t_no,
                              "id": child.attrib.get("ref"), "deleted_on": utc(child.attrib.get("when"))})
                t_no += 1
    return table, entries, tombs, bad


def order_key(e):
    return (e["updated"] is not None, e["updated"] or dt.datetime.min, e["archive"], e["member"], e["entry_no"])


def latest(entries):
    best = {}
    counts = defaultdict(int)
    for e in entries:
        if e["id"] is None:
            continue
        counts[e["id"]] += 1
        if e["id"] not in best or order_key(e) > order_key(best[e["id"]]):
            best[e["id"]] = e
    return best, counts


def earliest(tombs):
    out = {}
    for t in tombs:
        if t["id"] is None or t["deleted_on"] is None:
            continue
        cur = out.get(t["id"])
        if cur is None or (t["deleted_on"], t["archive"], t["member"]) < cur:
            out[t["id"]] = (t["deleted_on"], t["archive"], t["member"])
    return out


def pairs_of(entry):
    """(path, pos, value) of every non-blank element, plus link href and ID scheme names."""
    out = []

    def walk(node, prefix, pos):
        seen = {}
        for child in node:
            if not isinstance(child.tag, str):
                continue
            name = local(child.tag)
            seen[name] = seen.get(name, 0) + 1
            path = f"{prefix}/{name}" if prefix else name
            p = pos + (seen[name],)
            if child.text is not None and child.text.strip():
                out.append((path, p, child.text))
            if name == "link" and "href" in child.attrib:
                out.append((path + "/href", p, child.attrib["href"]))
            if name == "ID" and "schemeName" in child.attrib:
                out.append((path + "/IDschemeName", p, child.attrib["schemeName"]))
            walk(child, path, p)

    walk(entry, "", ())
    return out
