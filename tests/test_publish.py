"""Produced events survive the wire: serialised as broker messages and decoded by
the consumer's decoder, they come back unchanged."""

from __future__ import annotations

import datetime as dt

import pytest
from table_folders import data_dir
from pyspark.sql import functions as F

from sensorium.operators.decode import accepted_events, decode_topic
from sensorium.plans import media
from sensorium.schemas import AUDIO, LOCATION, VISION
from sensorium.sources.topics import event_json

CASES = [
    (VISION, media.vision_event_production, "response_id"),
    (AUDIO, media.audio_event_production, "response_id"),
    (LOCATION, media.location_event_production, "fix_id"),
]


@pytest.mark.parametrize("modality,job,id_col", CASES, ids=[c[0].name for c in CASES])
def test_events_round_trip_through_topic_messages(spark, modality, job, id_col):
    events = job(spark, data_dir("sf0.01"))
    messages = event_json(events, modality, keep=(id_col,)).select(
        F.col(id_col).alias("msg_id"),
        F.col("key").alias("msg_key"),
        F.lit(0).alias("partition"),
        F.col(id_col).alias("offset"),
        F.lit(dt.datetime(2024, 4, 1)).alias("broker_ts"),
        "value",
    )
    decoded = accepted_events(decode_topic(messages, modality), modality)
    fields = [f.name for f in modality.fields]
    back = {r.msg_id: tuple(r[c] for c in ["user_id", *fields]) for r in decoded.collect()}
    sent = {r[id_col]: tuple(r[c] for c in ["user_id", *fields]) for r in events.collect()}
    assert back == sent
