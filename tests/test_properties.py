"""Property: checked set-based promotion equals applying deliveries one by one."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.merge import promote_drops
from strata.operators.quality import RowRule

rows = st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 3))
deliveries = st.lists(st.lists(rows, min_size=0, max_size=6), min_size=1, max_size=5)


def sequential_model(batches, bad_value):
    """Apply deliveries oldest first, refusing any with a conflict or a rule violation."""
    state: dict[int, tuple] = {}
    nulls: list[tuple] = []
    for i, batch in enumerate(batches):
        distinct = set(batch)
        keyed: dict[int, set] = {}
        for k, v in distinct:
            if k is not None:
                keyed.setdefault(k, set()).add(v)
        if any(len(vs) > 1 for vs in keyed.values()) or any(v == bad_value for _, v in batch):
            continue
        for k, v in distinct:
            if k is None:
                nulls.append((None, v, i))
            else:
                state[k] = (k, v, i)
    return sorted([*state.values(), *nulls], key=str)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=deliveries, bad_value=st.integers(0, 4))
def test_promotion_equals_sequential_upserts(spark, batches, bad_value):
    start = dt.date(2026, 1, 4)
    data = [
        (k, v, start + dt.timedelta(days=7 * i), f"drop_{i:02d}.csv")
        for i, batch in enumerate(batches)
        for k, v in batch
    ]
    df = spark.createDataFrame(data, "k int, v int, date_part date, input_file_name string")
    rules = [RowRule("bad_value", df["v"] == bad_value)]
    table = promote_drops(df, ["k"], rules, data_columns=["k", "v"]).table
    got = sorted(
        ((r["k"], r["v"], int(r["input_file_name"][5:7])) for r in table.collect()), key=str
    )
    assert got == sequential_model(batches, bad_value)
