"""Models judged on unseen crashes, and road segments found for crashes without one."""

from __future__ import annotations

import numpy as np
import pytest
from crashrisk.operators.missing_sites import missing_crash_sites, nearest_segments


def _measures(score, label):
    order = np.argsort(score)
    places = np.empty(len(score))
    places[order] = np.arange(1, len(score) + 1)
    _, same = np.unique(score, return_inverse=True)
    places = (np.bincount(same, places) / np.bincount(same))[same]  # equal scores share a place
    fatal = label.sum()
    area = (places[label == 1].sum() - fatal * (fatal + 1) / 2) / fatal / (len(label) - fatal)
    return area, np.logaddexp(0, np.where(label == 1, -score, score)).mean()


def test_nearest_segments_equal_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    dense, wide = rng.normal(0, 0.5, (3000, 2)), rng.uniform(-1e5, 1e5, (1000, 2))  # one crowded place in a wide area
    known = np.concatenate([dense, wide, [[7e4, 7e4], [7e4, 7e4 + 0.0016]]])
    searched = np.concatenate([rng.normal(0, 2, (100, 2)), rng.uniform(-2e5, 2e5, (100, 2)), wide[:5], [[7e4, 7e4 + 0.0006], [1e9, -1e9]]])
    segments = rng.permutation(len(known))
    places = spark.createDataFrame([(*map(float, p), int(s)) for p, s in zip(known, segments)], "x double, y double, SEGMENT_ID bigint")
    found = nearest_segments(spark.createDataFrame(searched.tolist(), "px double, py double"), places).collect()
    assert len(found) == len(searched)
    by_place = {(r["px"], r["py"]): r for r in found}
    for p in searched:
        distances = np.sqrt(((known - p) ** 2).sum(axis=1))
        own = by_place[tuple(p)]
        assert own["distance_m"] == pytest.approx(distances.min(), abs=1e-9)
        assert own["SEGMENT_ID"] == segments[distances <= distances.min() + 0.001].min()


def test_crashes_without_a_known_neighbour_have_no_segment(spark):
    persons = spark.createDataFrame([(1, 5.0, 5.0), (1, 5.0, 4.0), (2, None, 1.0), (3, float("nan"), 1.0), (4, 8.0, 8.0)], "CRASH_NUMB bigint, X double, Y double")
    segments = spark.createDataFrame([(10,)], "SEGMENT_ID bigint")
    sites = spark.createDataFrame([(4, 11), (2, 10), (1, None)], "CRASH_NUMB bigint, SEGMENT_ID bigint")
    assert sorted(map(tuple, missing_crash_sites(persons, sites, segments).collect())) == [(1, None, None), (4, None, None)]
    sites = sites.union(spark.createDataFrame([(4, 10)], sites.schema))
    assert [tuple(r) for r in missing_crash_sites(persons, sites, segments).collect()] == [(1, 10, 5.0)]
    assert missing_crash_sites(persons.where("false"), sites, segments).count() == 0
