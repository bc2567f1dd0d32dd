"""Approximate lap-time quantiles meet their stated rank bound against exact ranks."""

from __future__ import annotations

import math

import duckdb

from strata.plans.analytics import lap_time_quantiles_approx
from strata.plans.reference_sql import reference_sql


def test_quantiles_within_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r["driverId"]: r for r in lap_time_quantiles_approx(spark, root).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW laptimes AS SELECT * FROM read_parquet('{root}/laptimes.parquet')")
    pace = reference_sql()["driver_race_pace"]
    current = pace[pace.index("WITH ") + 5 : pace.index("SELECT raceId, driverId, count")].strip()
    values: dict[int, list[int]] = {}
    for driver, ms in con.sql(
        f"WITH {current} SELECT driverId, milliseconds FROM cur_laps WHERE milliseconds IS NOT NULL"
    ).fetchall():
        values.setdefault(driver, []).append(ms)
    assert set(got) == set(values)
    for driver, ms in values.items():
        ms.sort()
        n = len(ms)
        row = got[driver]
        assert row["laps"] == n
        for q, v in ((0.5, row["p50_ms"]), (0.9, row["p90_ms"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ms) if x == v]
            assert ranks, f"driver {driver}: {v} is not one of its lap times"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (driver, q, v)
