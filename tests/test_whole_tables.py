"""Jobs over the stored tables against plain loops that share no code with them."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.plans import accounts, analytics, forecast, profiles, strategy
from tests.helpers import assert_same_rows

SCALES = ["sf0.001", "odd"]


def file_date(name: str) -> tuple[int, ...]:
    return tuple(map(int, re.search(r"(\d{4})[_-](\d+)[_-](\d+)", name).groups()))


class Tables:
    """The tables as lists of dicts, without NaN for what is missing."""

    def __init__(self, root: str):
        self.root = root
        self.seen: dict[str, list[dict]] = {}

    def __getitem__(self, name: str) -> list[dict]:
        if name not in self.seen:
            frame = pd.read_parquet(f"{self.root}/{name}.parquet", dtype_backend="pyarrow").astype(object)
            self.seen[name] = frame.where(frame.notna(), None).to_dict("records")
        return self.seen[name]

    def current(self, name: str, *key: str, earliest: bool = False) -> list[dict]:
        """Per key the row of the latest file, or earliest, and of its rows the greatest, missing values being least."""
        kept: dict[tuple, tuple] = {}
        for row in self[name]:
            k = tuple(row[c] for c in key)
            if None in k:
                continue
            rank = [file_date(row["src_file"]), row["src_file"]]
            values = [(v is not None, v if v is not None else 0) for c, v in row.items() if c not in ("src_file", "landed_at")]
            old = kept.get(k)
            if old is None or (rank < old[0] if earliest else rank > old[0]) or (rank == old[0] and values > old[1]):
                kept[k] = (rank, values, row)
        return [row for *_, row in kept.values()]


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_dir) -> Tables:
    root = f"{data_dir}/{request.param}"
    if not os.path.isdir(root):
        pytest.skip(f"{root} not present")
    return Tables(root)


def laps_and_stops(tables: Tables) -> tuple[dict, dict]:
    laps = defaultdict(dict)
    for r in tables.current("laptimes", "raceId", "driverId", "lap"):
        laps[r["raceId"], r["driverId"]][r["lap"]] = r["position"]
    stops = defaultdict(set)
    for r in tables.current("pitstop", "raceId", "driverId", "stop"):
        if r["lap"] is not None:
            stops[r["raceId"], r["driverId"]].add(r["lap"])
    return laps, stops


def test_overtakes(spark, tables):
    laps, stops = laps_and_stops(tables)
    fields = defaultdict(list)
    for (race, driver), own in laps.items():
        for lap, place in own.items():
            if place is not None and own.get(lap - 1) is not None and not {lap - 1, lap} & stops[race, driver]:
                fields[race, lap].append((driver, own[lap - 1], place))
    won, lost = Counter(), Counter()
    for (race, _), field in fields.items():
        for a, before_a, now_a in field:
            for b, before_b, now_b in field:
                if before_a > before_b and now_a < now_b:
                    won[race, a] += 1
                    lost[race, b] += 1
    expected = [(*k, won[k], lost[k]) for k in laps]
    assert_same_rows(map(tuple, strategy.race_overtakes(spark, tables.root).collect()), expected)


def test_undercuts(spark, tables):
    laps, stops = laps_and_stops(tables)
    drivers = defaultdict(list)
    for race, driver in laps:
        drivers[race].append(driver)
    expected = []
    for (race, driver), own in stops.items():
        for s in own:
            place = laps[race, driver].get(s - 1) if (race, driver) in laps else None
            for rival in drivers[race] if place is not None else []:
                later = [t for t in stops.get((race, rival), ()) if t >= s]
                if laps[race, rival].get(s - 1) != place - 1 or not later or min(later) == s:
                    continue
                t = min(later)
                if not any(s < x <= t + 1 for x in own):
                    a, b = laps[race, driver].get(t + 1), laps[race, rival].get(t + 1)
                    expected.append((race, driver, s, rival, t, None if None in (a, b) or a == b else a < b))
    assert_same_rows(map(tuple, strategy.pit_undercut_outcomes(spark, tables.root).collect()), expected)


def standings(results: list[dict], years: dict) -> dict:
    points = defaultdict(lambda: defaultdict(int))
    for r in results:
        if r["driverId"] is not None and years.get(r["raceId"]) is not None:
            points[years[r["raceId"]]][r["driverId"]] += round((r["points"] or 0) * 10**6)
    return {
        (year, d): (p / 10**6, 1 + sum(other > p for other in season.values()))
        for year, season in points.items()
        for d, p in season.items()
    }


def test_revisions_of_standings(spark, tables):
    years = {r["raceId"]: r["year"] for r in tables.current("race", "raceId")}
    first = standings(tables.current("results", "resultId", earliest=True), years)
    today = standings(tables.current("results", "resultId"), years)
    expected = []
    for key in {*first, *today}:
        old, new = first.get(key, (None, None)), today.get(key, (None, None))
        if old != new:
            expected.append((*key, *old, *new, (old[1] == 1) != (new[1] == 1)))
    assert_same_rows(map(tuple, analytics.standings_revisions(spark, tables.root).collect()), expected)


def test_decided_titles(spark, tables):
    races = {r["raceId"]: r for r in tables.current("race", "raceId") if r["year"] is not None and r["date"] is not None}
    scored = defaultdict(lambda: defaultdict(Counter))
    for r in tables.current("results", "resultId"):
        if r["driverId"] is not None and r["raceId"] in races:
            scored[races[r["raceId"]]["year"]][r["raceId"]][r["driverId"]] += round((r["points"] or 0) * 10**6)
    expected = []
    for row in tables["scoring"]:
        scale = [p for p in (row["points_by_position"] if row["points_by_position"] is not None else []) if p is not None]
        season = scored.get(row["season"])
        if not season or not scale:
            continue
        worth = round((max(scale) + (row["fastest_lap_points"] or 0)) * 10**6)
        totals = Counter({d: 0 for found in season.values() for d in found})
        order = sorted(season, key=lambda race: (races[race]["date"], race))
        outcome = (None,) * 4
        for nth, race in enumerate(order, 1):
            for d, p in season[race].items():
                totals[d] += p
            best, *others = sorted(totals.items(), key=lambda item: -item[1])
            left = len(order) - nth
            if not others or best[1] - others[0][1] > worth * left:
                outcome = (race, best[0], left, (best[1] - others[0][1]) / 10**6 if others else None)
                break
        expected.append((row["season"], len(order), *outcome))
    assert len(expected) > 5
    assert_same_rows(map(tuple, strategy.title_decided_race(spark, tables.root).collect()), expected)


def test_standard_names(spark, tables):
    expected = []
    for table, columns in {"race": ["name"], "circuits": ["name", "location", "country"], "constructor": ["name", "nationality"]}.items():
        for column in columns:
            cells = Counter(r[column] for r in tables[table] if r[column] is not None)
            forms = defaultdict(Counter)
            for text, n in cells.items():
                tidy = " ".join(text.split())
                forms[tidy.lower()][tidy] += n
            for text, n in cells.items():
                tidy = " ".join(text.split())
                best = max(forms[tidy.lower()].items(), key=lambda item: (item[1], item[0]))[0]
                expected.append((table, column, text, n, best if tidy and text != "\\N" else None))
    assert_same_rows(map(tuple, profiles.standard_names(spark, tables.root).collect()), expected)


def faulty_results(tables: Tables) -> list[tuple[tuple, dict, tuple[str, ...]]]:
    """Distinct results rows in order of delivery, with the rules that each breaks."""
    known = {t: {r[k] for r in tables[t]} for t, k in (("race", "raceId"), ("drivers", "driverId"), ("constructor", "constructorId"))}
    rows = {tuple(r.values()): r for r in tables["results"]}.values()
    times = Counter((r["src_file"], r["resultId"]) for r in rows)
    out = []
    for r in rows:
        broken = [f"fk_{t}" for t, k in (("race", "raceId"), ("drivers", "driverId"), ("constructor", "constructorId")) if r[k] is None or r[k] not in known[t]]
        broken += ["points"] * (r["points"] is not None and not 0 <= r["points"] <= 26)
        broken += ["grid"] * (r["grid"] is not None and r["grid"] < 0)
        broken += ["position_agreement"] * (None not in (r["position"], r["positionOrder"]) and r["position"] != r["positionOrder"])
        broken += ["repeated_key"] * (r["resultId"] is not None and times[r["src_file"], r["resultId"]] > 1)
        out.append(((file_date(r["src_file"]), r["src_file"]), r, tuple(sorted(broken))))
    return sorted(out, key=lambda item: item[0])


def test_quarantined_results(spark, tables, workdir):
    silver, loose, refused = {}, [], []
    for _, r, broken in faulty_results(tables):
        if broken:
            refused.append((True, broken, r))
        elif r["resultId"] is None:
            loose.append((False, (), r))
        else:
            silver[r["resultId"]] = (False, (), r)
    columns = [c for c in tables["results"][0] if c != "src_file"]
    expected = [(q, b, *(r[c] for c in columns), r["src_file"], "%04d-%02d-%02d" % file_date(r["src_file"])) for q, b, r in [*silver.values(), *loose, *refused]]
    for _ in range(2):
        found = accounts.silver_results_quarantine(spark, tables.root, workdir).collect()
        assert_same_rows([(*r[:-1], str(r[-1])) for r in found], expected)


def test_every_row_is_accounted_for(spark, tables):
    found = {(r["table_name"], r["src_file"]): r for r in accounts.delivery_reconciliation(spark, tables.root).collect()}
    for name in accounts.CHECKED_OR_PLAIN:
        files = defaultdict(list)
        for r in tables[name]:
            files[r["src_file"]].append(tuple(v for c, v in r.items() if c not in ("src_file", "landed_at", "sheet")))
        assert {f for t, f in found if t == name} == set(files)
        for file, rows in files.items():
            r = found[name, file]
            assert (r["delivered"], r["repeated"]) == (len(rows), len(rows) - len(set(rows)))
            assert r["delivered"] == r["repeated"] + r["refused"] + r["replaced"] + r["in_silver"]
            assert r["refused"] == 0 or r["replaced"] == r["in_silver"] == 0
    # Drivers have no data rules: the last delivery of a driver stays, unless it contradicts itself.
    silver = Counter()
    for r in tables["drivers"]:
        silver[r["src_file"], r["driverId"]] = 1
    last = {}
    for file, driver in sorted(silver, key=lambda k: (file_date(k[0]), k[0])):
        if not found["drivers", file]["refused"] and driver is not None:
            last[driver] = file
    loose = {tuple(r.values()) for r in tables["drivers"] if r["driverId"] is None and not found["drivers", r["src_file"]]["refused"]}
    assert sum(r["in_silver"] for (t, _), r in found.items() if t == "drivers") == len(last) + len(loose)


def test_podium_forecast_beats_the_average_and_sees_no_outcomes(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.1"
    chances = {r["resultId"]: r["probability"] for r in forecast.podium_forecast(spark, root).collect()}
    tables = Tables(root)
    dates = {r["raceId"]: r["date"] for r in tables.current("race", "raceId")}
    rows = [r for r in tables.current("results", "resultId") if r["driverId"] is not None and dates.get(r["raceId"])]
    podium = lambda r: r["position"] in (1, 2, 3)
    past, coming = ([r for r in rows if (str(dates[r["raceId"]]) >= "2017-01-01") == late] for late in (False, True))
    assert set(chances) == {r["resultId"] for r in coming} and all(0 <= p <= 1 for p in chances.values())
    share = sum(map(podium, past)) / len(past)
    error = lambda chance: sum((chance(r) - podium(r)) ** 2 for r in coming)
    assert error(lambda r: chances[r["resultId"]]) < 0.85 * error(lambda r: share)

    late = [k for k, d in dates.items() if d and str(d) >= "2017-01-01"]
    results = spark.read.parquet(f"{root}/results.parquet")
    blind = results.withColumn("position", F.when(F.col("raceId").isin(late), F.lit(1)).otherwise(F.col("position")))
    blind.write.parquet(f"{workdir}/results.parquet")
    spark.read.parquet(f"{root}/race.parquet").write.parquet(f"{workdir}/race.parquet")
    again = {r["resultId"]: r["probability"] for r in forecast.podium_forecast(spark, workdir).collect()}
    assert set(again) == set(chances) and all(abs(again[k] - p) < 1e-6 for k, p in chances.items())
