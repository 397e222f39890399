"""Packed-text extraction: the default rules, traced by hand, and the corrected ones."""

from __future__ import annotations

import pytest

from crashrisk.functions.text import (
    datetime_parts,
    first_driver_factor,
    first_driver_factor_clean,
    first_vehicle_config_clean,
    first_vehicle_parts,
)
from crashrisk.functions.timestamps import crash_timestamp


def _eval(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [tuple(r) for r in df.select(*exprs).collect()]


def test_datetime_parts_keep_raw_pieces(spark):
    p = datetime_parts("s")
    cols = [p[k] for k in ("CRASH_MONTH", "CRASH_DAY", "CRASH_YEAR", "CRASH_HOUR")]
    got = _eval(spark, ["12/10/20 11:05", "01/02/2019 03:15 PM", "3/7/19", "2020-12-10 11:05", None], *cols)
    assert got == [
        ("12", "10", "20", "11"),
        ("01", "02", "2019", "03"),
        ("3", "7", "19", None),
        ("2020-12-10 11:05", None, None, None),
        (None, None, None, None),
    ]


def test_first_driver_factor_default_and_clean(spark):
    cases = {
        None: ("", None),
        "D1:(Inattention)": ("Inattention", "Inattention"),
        "D1: (Inattention) / D2: (Unknown)": (" Inattention ", "Inattention"),
        "D1:(Distracted)/D2:(Unknown)": ("istracted", "Distracted"),
        "D1:(Fatigued/asleep)": ("Fatigued", "Fatigued/asleep"),
        "D1:(Inattention),(Glare)": ("Inattention,Glare", "Inattention,Glare"),
        "D2:(Glare)": ("Glare", "Glare"),
        "D5:(Glare)": ("5Glare", "Glare"),
        "D1:(Other (explain))": ("Other explain", "Other (explain)"),
    }
    got = _eval(spark, list(cases), first_driver_factor("s"), first_driver_factor_clean("s"))
    assert got == list(cases.values())


def test_first_vehicle_config_default_and_clean(spark):
    cases = {
        None: ("V1:(", "", None),
        "V1:(Passenger car) / V2:(Bus)": ("V1:(Passenger car", "Passenger car", "Passenger car"),
        "V1:(Light truck(van, pickup))": ("V1:(Light truck(van, pickup", "Light truck(van, pickup", "Light truck(van, pickup)"),
        "V2:(Bus)": ("V2:(Bus", "V2:(Bus", "Bus"),
        "V1:(Light truck(van, pickup)) / V2:(Bus)": (
            "V1:(Light truck(van, pickup",
            "Light truck(van, pickup",
            "Light truck(van, pickup)",
        ),
    }
    parts = first_vehicle_parts("s")
    got = _eval(spark, list(cases), parts["vehicle_one"], parts["vehicle_config"], first_vehicle_config_clean("s"))
    assert got == list(cases.values())


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12/10/20 11:05", "2020-12-10 11:05:00"),
        ("12/10/2020 11:05 AM", "2020-12-10 11:05:00"),
        ("  12/10/20 11:05 ", "2020-12-10 11:05:00"),
        ("01/02/2019 12:15 am", "2019-01-02 00:15:00"),
        ("01/02/2019 12:15 PM", "2019-01-02 12:15:00"),
        ("01/02/2019 03:15 pm", "2019-01-02 15:15:00"),
        ("3/7/19", "2019-03-07 00:00:00"),
        ("2020-12-10 11:05", "2020-12-10 11:05:00"),
        ("00/00/00 0:00", None),
        ("4/31/20 1:00", None),
        ("2/29/21 1:00", None),
        ("2/29/20 1:00", "2020-02-29 01:00:00"),
        ("1/1/20 24:00", None),
        ("1/1/20 23:60", None),
        ("01/02/2019 13:15 PM", None),
        ("01/02/2019 00:15 AM", None),
        ("UNKNOWN", None),
        ("", None),
        ("12/10/2020 11:05", None),
        (None, None),
    ],
)
def test_crash_timestamp_shapes(spark, text, expected):
    (got,) = _eval(spark, [text], crash_timestamp("s").cast("string"))[0]
    assert got == expected
