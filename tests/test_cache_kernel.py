"""Property test: the vectorised chunk kernel equals the literal rule model."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.operators.cache_kernel import PrefixCounter, solve_chunk
from tests.cache_model import model_timeline

steps = st.sampled_from([0, 0, 1, 2, 5, 30, 90, 250, 700])
logs = st.lists(st.tuples(steps, st.integers(0, 7), st.booleans()), min_size=1, max_size=80)


@settings(max_examples=60, deadline=None)
@given(logs, st.sampled_from([(100, 1), (300, 2), (600, 3), (600, 10)]))
def test_kernel_matches_model(log, policy):
    ttl_s, cap = policy
    ttl = ttl_s * 1_000_000
    rows, ts = [], 0
    for i, (step, key, empty) in enumerate(log):
        ts += step * 1_000_000
        rows.append((10 * i + 3, ts, f"k{key}", "" if empty and key % 2 else "C"))
    pdf = pd.DataFrame(rows, columns=["seq", "ts_us", "cache_key", "country_code"])
    pdf["city"] = pdf["cache_key"]
    pdf["latency_ms"] = 1.0
    pdf["chunk"] = 0
    pdf["_core"] = True
    out = solve_chunk(pdf.iloc[::-1], ttl, cap, True, True).set_index("seq")
    model = model_timeline(rows, ttl, cap)
    for seq, f in model.items():
        got = out.loc[seq]
        assert bool(got.hit) == f["hit"]
        if f["age_us"] is not None and f["age_us"] < ttl:
            assert (got.prev_seq, got.age_us, got.distinct_between) == (f["prev_seq"], f["age_us"], f["dist"])
        ev = None if pd.isna(got.evicted_at_us) else int(got.evicted_at_us)
        ex = None if pd.isna(got.expires_at_us) else int(got.expires_at_us)
        assert (ev, ex) == (f["evicted_at"], f["expires_at"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=200), st.data())
def test_prefix_counter(values, data):
    counter = PrefixCounter(pd.Series(values).to_numpy())
    xs = data.draw(st.lists(st.integers(-1, len(values) - 1), min_size=1, max_size=20))
    ts = data.draw(st.lists(st.integers(0, 52), min_size=len(xs), max_size=len(xs)))
    got = counter.count(pd.Series(xs).to_numpy(), pd.Series(ts).to_numpy())
    want = [sum(1 for v in values[: x + 1] if v < t) for x, t in zip(xs, ts)]
    assert list(got) == want
