"""Looking back along time lines and places, against plain statements of the rules."""

from __future__ import annotations

import datetime as dt
import math
import random
import unicodedata
from collections import defaultdict

import brute
import pytest
from pyspark.sql import functions as F
from test_topics import raw_rows

from sensorium.operators.places import nearest_labels
from sensorium.schemas import LOCATION

FOLDERS = ["odd", "sf0.01"]
START = dt.datetime(2024, 3, 1)


def accepted(spark, folder, modality):
    return list(brute.decode(raw_rows(spark, folder, modality), modality.name)[0].values())


def naive(t):
    return t.replace(tzinfo=None)


def fold(label):
    return unicodedata.normalize("NFC", label).strip().lower()


def placed(spark, folder):
    """Each user's location events with a usable label."""
    found = defaultdict(list)
    for e in accepted(spark, folder, LOCATION):
        if e["place_label"] is not None and e["place_label"].strip():
            found[e["user_id"]].append((naive(e["event_time"]), e["msg_id"], e["place_label"]))
    return {user: sorted(events) for user, events in found.items()}


def on_sphere(a, b):
    """Great-circle distance in metres through the angle between the two directions."""
    (la, lo), (ma, mo) = [tuple(map(math.radians, p)) for p in (a, b)]
    u = (math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la))
    v = (math.cos(ma) * math.cos(mo), math.cos(ma) * math.sin(mo), math.sin(ma))
    cross = (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0])
    return 6_371_000 * math.atan2(math.sqrt(sum(c * c for c in cross)), sum(x * y for x, y in zip(u, v)))


def nearest_by_hand(asked, labelled):
    want = {}
    for fix, user, *spot in asked:
        found = min(((round(on_sphere(spot, other), 6), k, label) for k, owner, *other, label in labelled if owner == user), default=None)
        want[fix] = (found[2], found[0]) if found and found[0] <= 250 else (None, None)
    return want


def assert_nearest(rows, want):
    assert len(rows) == len(want)
    for r in rows:
        label, distance = want[r.fix_id]
        assert r.place_label == label and (r.distance_m is None if distance is None else abs(r.distance_m - distance) < 1e-3), r


def test_nearest_labels_hold_at_the_poles_and_the_date_line(spark):
    rng = random.Random(1)
    corners = [(89.9995, 0.0), (-89.9995, 10.0), (0.0, 179.9995), (0.0, -179.9995), (60.0, 180.0), (52.5, 13.4), (90.0, 45.0)]

    def near(corner):
        latitude = max(-90.0, min(90.0, corner[0] + rng.uniform(-1, 1) * 0.002))
        wide = 360 if abs(latitude) > 89.99 else 0.004
        return latitude, (corner[1] + rng.uniform(-1, 1) * wide + 180) % 360 - 180

    asked = [(k, rng.choice("ab"), *near(rng.choice(corners))) for k in range(300)] + [(900, None, 0.0, 0.0), (901, "c", 1.0, 1.0)]
    labelled = [(1000 + k, rng.choice("ab"), *near(rng.choice(corners)), f"p{k}") for k in range(300)]
    labelled += [(5000 - k, "c", 1.001, 1.0, f"same spot {k}") for k in range(3)]
    fixes = spark.createDataFrame(asked, "fix_id long, user_id string, latitude double, longitude double")
    known = spark.createDataFrame(labelled, "fix_id long, user_id string, latitude double, longitude double, place_label string")
    assert_nearest(nearest_labels(fixes, known).collect(), nearest_by_hand(asked, labelled))
    assert nearest_labels(fixes.limit(0), known).count() == 0
    assert_nearest(nearest_labels(fixes, known.limit(0)).collect(), {a[0]: (None, None) for a in asked})
