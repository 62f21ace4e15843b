"""Brute-force model of the cache rules, used by the tests.

It follows the rule definitions literally, request by request, with Python
sets; it is quadratic and only meant for small inputs.
"""

from __future__ import annotations


def model_timeline(rows, ttl_us=600_000_000, capacity=10):
    """rows: (seq, ts_us, key, code) tuples. Returns dict seq -> facts."""
    rows = sorted(rows)
    out = {}
    n = len(rows)
    for i, (seq, ts, key, code) in enumerate(rows):
        prev = None
        for j in range(i - 1, -1, -1):
            if rows[j][2] == key:
                prev = j
                break
        facts = {"prev_seq": None, "age_us": None, "dist": None}
        if prev is not None:
            age = ts - rows[prev][1]
            between = {rows[j][2] for j in range(prev + 1, i)} - {key}
            facts.update(prev_seq=rows[prev][0], age_us=age, dist=len(between))
        facts["hit"] = bool(
            code and prev is not None and facts["age_us"] < ttl_us and facts["dist"] < capacity
        )
        nxt = next((j for j in range(i + 1, n) if rows[j][2] == key), None)
        evict = None
        seen = set()
        for x in range(i + 1, n):
            if rows[x][2] != key:
                seen.add(rows[x][2])
            if len(seen) >= capacity:
                evict = x
                break
        facts["evicted_at"] = None
        facts["expires_at"] = None
        if evict is not None and rows[evict][1] < ts + ttl_us and (nxt is None or evict < nxt):
            facts["evicted_at"] = rows[evict][1]
        elif nxt is None or rows[nxt][1] >= ts + ttl_us:
            facts["expires_at"] = ts + ttl_us
        out[seq] = facts
    return out
