"""Vectorised per-chunk kernels of the cache timeline (numpy and pandas only).

Positions are indexes into one chunk sorted by ``seq``. ``prev``/``nxt`` are
the neighbouring positions of the same key (-1 when none); all counts are
exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


class PrefixCounter:
    """Answers ``#{j <= x : values[j] < t}`` for many (x, t) pairs at once.

    Level ``L`` holds the values sorted inside blocks of ``2**L`` positions;
    a prefix ``[0, x]`` is the union of at most one block per level, and each
    block is counted with one vectorised ``searchsorted``.
    """

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        self.n = n
        size = 1 << max(0, int(n - 1).bit_length()) if n > 0 else 1
        # Values must be non-negative. Thresholds are clamped to top, which
        # already counts every value, so each block's values and thresholds
        # stay below the stride between blocks.
        self.top = (int(values.max()) + 1) if n > 0 else 1
        self.stride = self.top + 1
        base = np.full(size, self.top, dtype=np.int64)
        base[:n] = values
        self.levels = []
        bs = 1
        while bs <= size:
            lvl = base if bs == 1 else np.sort(base.reshape(-1, bs), axis=1).ravel()
            offsets = (np.arange(size, dtype=np.int64) // bs) * self.stride
            self.levels.append(lvl + offsets)
            bs <<= 1

    def count(self, x: np.ndarray, t: np.ndarray) -> np.ndarray:
        end = np.asarray(x, dtype=np.int64) + 1
        t = np.clip(np.asarray(t, dtype=np.int64), 0, self.top)
        out = np.zeros(len(end), dtype=np.int64)
        for level, arr in enumerate(self.levels):
            sel = ((end >> level) & 1).astype(bool)
            if not sel.any():
                continue
            blk = (end[sel] >> level) - 1
            pos = np.searchsorted(arr, blk * self.stride + t[sel], side="left")
            out[sel] += pos - blk * (1 << level)
        return out


def _neighbours(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Previous and next position of the same key (-1 when none)."""
    m = len(codes)
    order = np.lexsort((np.arange(m), codes))
    same = codes[order[1:]] == codes[order[:-1]]
    prev = np.full(m, -1, dtype=np.int64)
    nxt = np.full(m, -1, dtype=np.int64)
    prev[order[1:][same]] = order[:-1][same]
    nxt[order[:-1][same]] = order[1:][same]
    return prev, nxt


def _evictions(
    idx: np.ndarray, ts: np.ndarray, nxt: np.ndarray, counter: PrefixCounter, ttl_us: int, capacity: int
) -> np.ndarray:
    """Eviction position for each stored entry at ``idx`` (-1 when not evicted).

    The entry stored at ``r`` is pushed out at the first ``e > r`` where
    ``capacity`` distinct other keys have been used since ``r``, if that comes
    before the key's next use and before the entry expires. The number of new
    keys in ``(r, x]`` is ``F(x, r) - (r + 1)``, monotone in ``x``, so ``e`` is
    found by a vectorised binary search.
    """
    out = np.full(len(idx), -1, dtype=np.int64)
    if len(idx) == 0:
        return out
    # Last position still inside the entry's lifetime, and before its next use.
    ub = np.searchsorted(ts, ts[idx] + ttl_us, side="left") - 1
    n = nxt[idx]
    ub = np.where(n >= 0, np.minimum(ub, n - 1), ub)
    thr = idx + 1

    def new_keys(x: np.ndarray, sel: np.ndarray) -> np.ndarray:
        return counter.count(x, thr[sel]) - thr[sel]

    cand = ub > idx
    sel = np.nonzero(cand)[0]
    if len(sel) == 0:
        return out
    reach = new_keys(ub[sel], sel) >= capacity
    sel = sel[reach]
    lo = idx[sel].copy()  # new_keys(lo) = 0 < capacity
    hi = ub[sel].copy()  # new_keys(hi) >= capacity
    while len(sel):
        open_ = hi - lo > 1
        if not open_.any():
            break
        s = sel[open_]
        mid = (lo[open_] + hi[open_]) // 2
        ok = new_keys(mid, s) >= capacity
        lo_o, hi_o = lo[open_], hi[open_]
        hi_o[ok] = mid[ok]
        lo_o[~ok] = mid[~ok]
        lo[open_] = lo_o
        hi[open_] = hi_o
    out[sel] = hi
    return out


def solve_chunk(pdf: pd.DataFrame, ttl_us: int, capacity: int, all_repeats: bool, evictions: bool) -> pd.DataFrame:
    """Cache timeline of one chunk: its own (core) rows and the uses of keys nearest to it on either side."""
    pdf = pdf.sort_values("seq", kind="stable").reset_index(drop=True)
    m = len(pdf)
    seq = pdf["seq"].to_numpy(dtype=np.int64)
    ts = pdf["ts_us"].to_numpy(dtype=np.int64)
    core = pdf["_core"].to_numpy(dtype=bool)
    codes, _ = pd.factorize(pdf["cache_key"], use_na_sentinel=False)
    codes = codes.astype(np.int64)
    prev, nxt = _neighbours(codes)

    has_prev = prev >= 0
    age = np.where(has_prev, ts - ts[np.maximum(prev, 0)], -1)
    repeat = core & has_prev & (age < ttl_us)

    counter = PrefixCounter(prev + 1)
    dist = np.full(m, -1, dtype=np.int64)
    q = np.nonzero(repeat)[0]
    if len(q):
        p = prev[q]
        dist[q] = counter.count(q - 1, p + 1) - (p + 1)

    if not all_repeats:
        repeat &= dist < capacity
    non_empty = pdf["country_code"].fillna("").str.len().to_numpy() > 0
    hit = repeat & non_empty & (dist < capacity)

    evicted_at = np.full(m, -1, dtype=np.int64)
    expires_at = np.full(m, -1, dtype=np.int64)
    if evictions:
        cidx = np.nonzero(core)[0]
        e = _evictions(cidx, ts, nxt, counter, ttl_us, capacity)
        gone = e >= 0
        evicted_at[cidx[gone]] = ts[e[gone]]
        n = nxt[cidx]
        renewed = (n >= 0) & (ts[np.maximum(n, 0)] < ts[cidx] + ttl_us)
        expire = ~gone & ~renewed
        expires_at[cidx[expire]] = ts[cidx[expire]] + ttl_us

    local_requests = np.cumsum(core)
    local_hits = np.cumsum(hit)
    keep = core
    prev_seq = np.where(has_prev, seq[np.maximum(prev, 0)], -1)
    out = pd.DataFrame(
        {
            "chunk": pdf["chunk"].to_numpy(dtype=np.int64)[keep],
            "seq": seq[keep],
            "ts_us": ts[keep],
            "city": pdf["city"].to_numpy()[keep],
            "cache_key": pdf["cache_key"].to_numpy()[keep],
            "country_code": pdf["country_code"].to_numpy()[keep],
            "latency_ms": pdf["latency_ms"].to_numpy(dtype=np.float64)[keep],
            "prev_seq": pd.array(np.where(repeat, prev_seq, 0)[keep], dtype="Int64"),
            "age_us": pd.array(np.where(repeat, age, 0)[keep], dtype="Int64"),
            "distinct_between": pd.array(np.where(repeat, dist, 0)[keep], dtype="Int64"),
            "hit": hit[keep],
            "evicted_at_us": pd.array(evicted_at[keep], dtype="Int64"),
            "expires_at_us": pd.array(expires_at[keep], dtype="Int64"),
            "local_requests": local_requests[keep],
            "local_hits": local_hits[keep],
        }
    )
    r = repeat[keep]
    for c in ("prev_seq", "age_us", "distinct_between"):
        out.loc[~r, c] = pd.NA
    out.loc[out["evicted_at_us"] < 0, "evicted_at_us"] = pd.NA
    out.loc[out["expires_at_us"] < 0, "expires_at_us"] = pd.NA
    return out
