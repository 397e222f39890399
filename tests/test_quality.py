"""Quality jobs, samples, sketches and hotspots, checked against direct computation."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crashrisk.operators import hotspots
from crashrisk.operators.exposure import exposure_adjusted_area_risk
from crashrisk.operators.prepare import prepare_records
from crashrisk.operators.quality import duplicate_report
from crashrisk.operators.sampling import stratified_sample
from crashrisk.plans import jobs
from crashrisk.sources.tables import persons_in


@pytest.fixture(scope="module")
def raw(spark, odd_dir) -> pd.DataFrame:
    return persons_in(spark, odd_dir).toPandas()


def _parse(text):
    """Independent reading of the accepted crash date-time shapes."""
    import datetime
    import re

    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})", t)
    try:
        if m:
            mo, d, y, h, mi = map(int, m.groups())
            return datetime.datetime(2000 + y, mo, d, h, mi)
        m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}) ([AaPp][Mm])", t)
        if m:
            mo, d, y, h, mi = map(int, m.groups()[:5])
            if not 1 <= h <= 12:
                return None
            return datetime.datetime(y, mo, d, h % 12 + (12 if m.group(6).upper() == "PM" else 0), mi)
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2})", t)
        if m:
            mo, d, y = map(int, m.groups())
            return datetime.datetime(2000 + y, mo, d)
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})", t)
        if m:
            return datetime.datetime(*map(int, m.groups()))
    except ValueError:
        return None
    return None


def test_parsed_timestamps_match_an_independent_reading(spark, odd_dir, raw):
    got = {r["CRASH_DATETIME"]: r["crash_ts"] for r in jobs.parse_crash_timestamp_job(spark, odd_dir).collect()}
    texts = set(raw["CRASH_DATETIME"].dropna())
    assert set(got) == texts
    assert all(got[t] == _parse(t) for t in texts)


def test_quarantine_lists_each_failed_rule(spark, odd_dir, raw):
    got = Counter((r["CRASH_NUMB"], r["PERS_NUMB"], r["rule"]) for r in jobs.quarantine_invalid_records_job(spark, odd_dir).collect())
    expected = Counter()
    for r in raw.itertuples():
        age = None if pd.isna(r.DRIVER_AGE) else int(r.DRIVER_AGE)
        if age is not None and not 10 <= age <= 110:
            expected[(r.CRASH_NUMB, r.PERS_NUMB, "age_range")] += 1
        if r.LAT == 0.0 or r.LON == 0.0:
            expected[(r.CRASH_NUMB, r.PERS_NUMB, "zero_location")] += 1
        if r.CRASH_DATETIME is not None and _parse(r.CRASH_DATETIME) is None:
            expected[(r.CRASH_NUMB, r.PERS_NUMB, "bad_datetime")] += 1
        if pd.isna(r.NUMB_FATAL_INJR):
            expected[(r.CRASH_NUMB, r.PERS_NUMB, "no_label")] += 1
    assert got == expected


def test_late_report_summary_counts(spark, odd_dir, raw):
    got = {r["year"]: tuple(r)[1:] for r in jobs.late_report_summary_job(spark, odd_dir).collect()}
    day = pd.Timedelta(days=1)
    expected = {}
    for r in raw.itertuples():
        ts = _parse(r.CRASH_DATETIME)
        if ts is None:
            continue
        # The session time zone is UTC, so collected instants are UTC wall-clock times.
        delay = pd.Timestamp(r.RPT_RECEIVED_TS) - pd.Timestamp(ts)
        e = expected.setdefault(ts.year, [0, 0, 0, 0])
        e[0] += 1
        e[1] += delay > 30 * day
        e[2] += delay > 365 * day
        e[3] += delay < pd.Timedelta(0)
    assert got == {y: tuple(v) for y, v in expected.items()}


def test_monthly_trend_sums_to_parsable_records(spark, odd_dir):
    trend = jobs.monthly_fatality_trend_job(spark, odd_dir).collect()
    assert all(r["month"].day == 1 for r in trend)
    from crashrisk.operators.prepare import distinct_records

    recs = distinct_records(persons_in(spark, odd_dir)).toPandas()
    parsable = sum(_parse(t) is not None for t in recs["CRASH_DATETIME"])
    assert sum(r["records"] for r in trend) == parsable


def test_stratified_sample_is_about_a_tenth_per_locality_and_repeatable(spark, data_root):
    persons = persons_in(spark, f"{data_root}/sf0.1")
    keyed = prepare_records(persons, keep_record_key=True)
    sample = stratified_sample(keyed, 0.1)
    n = {r["LCLTY_NAME"]: r["n"] for r in keyed.groupBy("LCLTY_NAME").agg(F.count(F.lit(1)).alias("n")).collect()}
    k = {r["LCLTY_NAME"]: r["k"] for r in sample.groupBy("LCLTY_NAME").agg(F.count(F.lit(1)).alias("k")).collect()}
    for loc, size in n.items():
        if size >= 1000:
            assert abs(k.get(loc, 0) - 0.1 * size) <= 4 * math.sqrt(0.09 * size), loc
    again = stratified_sample(prepare_records(persons.repartition(5), keep_record_key=True), 0.1)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0


def test_sketches_stay_within_their_bounds(spark, odd_dir, raw):
    crashes = {r["LCLTY_NAME"]: r["crashes"] for r in jobs.approx_distinct_crashes_by_locality_job(spark, odd_dir).collect()}
    exact = raw.groupby(raw["LCLTY_NAME"].fillna("\0null"))["CRASH_NUMB"].nunique()
    for loc, e in exact.items():
        g = crashes[None if loc == "\0null" else loc]
        assert abs(g - e) <= (2 if e < 40 else 0.05 * e)
    for r in jobs.approx_driver_age_quantiles_job(spark, odd_dir).collect():
        loc = r["LCLTY_NAME"]
        ages = raw[(raw["LCLTY_NAME"] == loc) if loc is not None else raw["LCLTY_NAME"].isna()]["DRIVER_AGE"].dropna()
        n = len(ages)
        assert r["n"] == n
        for p, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert v in set(ages)
            assert (ages < v).sum() <= p * n + 0.01 * n and (ages <= v).sum() >= p * n - 0.01 * n


def test_duplicate_report_and_crash_labels_laws(spark, odd_dir, raw):
    dup = jobs.duplicate_report_job(spark, odd_dir).toPandas()
    pairs = raw.groupby(["CRASH_NUMB", "PERS_NUMB"]).size()
    assert len(dup) == (pairs > 1).sum()
    assert (dup["raw_rows"] >= dup["versions"] + dup["exact_copies"]).all()
    labels = jobs.crash_level_labels_job(spark, odd_dir).toPandas()
    assert labels["CRASH_NUMB"].is_unique and (labels["persons"] <= labels["records"]).all()
    assert labels["CRASH_NUMB"].nunique() == raw["CRASH_NUMB"].nunique()


def test_hotspot_centres_are_stable(spark, small_dir):
    out = jobs.crash_location_hotspots_job(spark, small_dir).orderBy("centre_id").collect()
    assert [r["centre_id"] for r in out] == list(range(20)) and all(r["crashes"] > 0 for r in out)
    centres = [(r["lat"], r["lon"]) for r in out]
    points = hotspots.crash_points(persons_in(spark, small_dir))
    means = points.groupBy(hotspots.nearest_centre(centres)["i"].alias("c")).agg(F.avg("LAT").alias("a"), F.avg("LON").alias("b"))
    for r in means.collect():
        assert abs(r["a"] - centres[r["c"]][0]) <= 1e-6 and abs(r["b"] - centres[r["c"]][1]) <= 1e-6
    assert sum(r["crashes"] for r in out) == points.count()


def test_exposure_rates_are_consistent(spark, odd_dir, raw):
    out = exposure_adjusted_area_risk(persons_in(spark, odd_dir)).toPandas()
    assert out["crashes"].sum() == raw["CRASH_NUMB"].nunique()
    rated = out[out["vehicle_days"] > 0]
    assert ((rated["crashes_per_million_vehicle_days"] - rated["rated_crashes"] / rated["vehicle_days"] * 1e6).abs() < 1e-9).all()
    assert (out["rated_crashes"] <= out["crashes"]).all()
