"""Quote factors, expected crashes, drivers' ages and drift against plain Python on whole tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashrisk.functions.text import clean_driver_entry, driver_entries, driver_number
from crashrisk.functions.timestamps import crash_timestamp
from crashrisk.ml.drift import feature_drift
from crashrisk.ml.expected_crashes import expected_crashes
from crashrisk.operators.driver_ages import driver_age_crash_risk
from crashrisk.plans.model_store import prepared_table
from crashrisk.sources.tables import persons_in

ROWS = "SEGMENT_ID bigint, year int, aadt double, LENGTH_KM double, ROAD_CLASS string, vehicle_km double, crashes bigint"


def test_segments_without_any_crash_expect_none(spark):
    rows = spark.createDataFrame([(1, 2020, 100.0, 1.0, None, 36500.0, 0), (2, 2021, 50.0, 2.0, "Local", 36500.0, 0)], ROWS)
    assert [tuple(r)[3:] for r in expected_crashes(rows).collect()] == [(0.0, 0.0)] * 2
    assert expected_crashes(rows.where("false")).count() == 0


def test_age_risk_counts_pairs_of_drivers(spark, small_dir):
    persons = persons_in(spark, small_dir)
    entries = F.transform(driver_entries("DRVR_CNTRB_CIRC_CL"), lambda e: F.struct(driver_number(e), clean_driver_entry(e)))
    texts, ages = {}, defaultdict(list)
    for crash, unit, person, age, text, parts in persons.select("CRASH_NUMB", "VEHC_UNIT_NUMB", "PERS_NUMB", "DRIVER_AGE", "DRVR_CNTRB_CIRC_CL", entries).collect():
        if text is not None:
            texts[crash] = min(texts.get(crash, (text, parts)), (text, parts))
        if age is not None and 10 <= age <= 110:
            ages[crash, unit].append((person, age))
    wanted = Counter()
    for crash, (_, parts) in texts.items():
        faults = [None if f in ("Unknown", "") else f != "No improper driving" for _, f in parts]
        if len(parts) == 2 and parts[0][0] != parts[1][0] and sorted(map(str, faults)) == ["False", "True"] and all(ages.get((crash, n)) for n, _ in parts):
            for (n, _), fault in zip(parts, faults):
                age = min(ages[crash, n])[1]
                band = next((b for b, top in (("<16", 15), ("16-17", 17), ("18-20", 20), ("21-24", 24), ("25-34", 34), ("35-44", 44), ("45-54", 54), ("55-64", 64), ("65-74", 74), ("75-84", 84)) if age <= top), ">84")
                wanted[band, fault] += 1
    assert wanted
    found = driver_age_crash_risk(persons.union(persons)).collect()
    assert {(r["age_band"], f): r["at_fault" if f else "blameless"] for r in found for f in (True, False) if r["at_fault" if f else "blameless"]} == dict(wanted)
    for r in found:
        assert r["crash_risk"] == (r["at_fault"] / r["blameless"] if r["blameless"] else None)


def test_drift_compares_shares_of_neighbouring_years(spark, small_dir):
    features = ["LCLTY_NAME", "DISTRICT_NUM", "CRASH_YEAR"]
    prepared = prepared_table(spark, small_dir, with_datetime=True).withColumn("year", F.year(crash_timestamp("raw_CRASH_DATETIME"))).where("year != 2018")
    rows = prepared.where("year is not null").select("year", *features).collect()
    found = {(r["year"], r["feature"]): r for r in feature_drift(prepared, features).collect()}
    years = sorted({r["year"] for r in rows})
    assert len(found) == (len(years) - 1) * len(features)
    for before, year in zip(years, years[1:]):
        for c in features:
            now, past = (Counter(r[c] for r in rows if r["year"] == y) for y in (year, before))
            known = {r[c] for r in rows if r["year"] < year}
            n, m = now.total(), past.total()
            own = found[year, c]
            assert own["rows"] == n
            assert own["change"] == pytest.approx(sum(abs(now[v] / n - past[v] / m) for v in now.keys() | past.keys()) / 2)
            assert own["unseen_share"] == pytest.approx(sum(k for v, k in now.items() if v not in known) / n)
    assert feature_drift(prepared.where("year = 2019"), features).count() == 0
