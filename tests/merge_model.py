"""A plain-Python, batch-by-batch model of the change merge, used as the
brute-force oracle for the Spark operators."""

from collections import defaultdict


class Conflict(Exception):
    pass


def _greatest(changes, values):
    """The change of greatest values, compared in order; None is least."""
    return max(changes, key=lambda c: [(c[v] is not None, c[v] if c[v] is not None else 0) for v in values])


def merge_batch(table, batch, keys, values, clashes_fail=True):
    """table: list of dicts; batch: list of change dicts (already cleaned)."""
    present = {tuple(r[k] for k in keys) for r in table}
    deletes, updates = set(), defaultdict(list)
    for c in batch:
        key = tuple(c[k] for k in keys)
        if key not in present:
            continue
        if c["_action"] == "DELETE" and not c["_is_update"]:
            deletes.add(key)
        elif c["_action"] == "INSERT" and c["_is_update"]:
            updates[key].append(c)
    for key, ups in updates.items():
        if clashes_fail and (len(ups) > 1 or key in deletes):
            raise Conflict(key)
    out = []
    for r in table:
        key = tuple(r[k] for k in keys)
        if key in deletes:
            continue
        if key in updates:
            r = {**r, **{v: _greatest(updates[key], values)[v] for v in values}}
        out.append(r)
    for c in batch:
        key = tuple(c[k] for k in keys)
        if c["_action"] == "INSERT" and key not in present:
            out.append({k: c[k] for k in keys + values})
    return out


def replay(changes, keys, values, upto=None, clashes_fail=True):
    table = []
    versions = sorted({c["_version"] for c in changes if upto is None or c["_version"] <= upto})
    for v in versions:
        table = merge_batch(table, [c for c in changes if c["_version"] == v], keys, values, clashes_fail)
    return table
