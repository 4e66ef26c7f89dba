"""Record types, enumerations and the description of each modality.

A modality is described as data (its topic, table, source tag and five payload
fields), so that decoding, alignment, fusion and nesting are generated from it
rather than written out three times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
LABELS = ArrayType(StringType())

# Wire format of event times: UTC, whole seconds, no offset.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# Width of a context bucket and the user that unkeyed producers stand for.
BUCKET_SECONDS = 15
DEFAULT_USER = "user_001"
WATERMARK_DELAY = "30 seconds"


@dataclass(frozen=True)
class Field:
    """One payload field: its name in the event, its column once aligned, and how JSON maps to it.

    ``kind`` is ``text`` (a JSON string), ``labels`` (a JSON array of labels) or
    ``number`` (a JSON number read as a double).
    """

    name: str
    aligned: str
    kind: str

    @property
    def dtype(self) -> DataType:
        return {"text": STRING, "labels": LABELS, "number": DOUBLE}[self.kind]


@dataclass(frozen=True)
class Modality:
    name: str
    topic: str
    table: str
    source_tag: str
    fields: tuple[Field, ...]

    @property
    def payload(self) -> tuple[Field, ...]:
        """The four fields after ``timestamp``."""
        return self.fields[1:]

    def struct_type(self) -> StructType:
        return StructType([StructField(f.name, f.dtype) for f in self.fields])

    def event_type(self) -> StructType:
        """The wire event: ``source`` then the five fields."""
        return StructType([StructField("source", STRING)] + list(self.struct_type().fields))


VISION = Modality(
    "vision",
    "video_stream",
    "vision_msgs",
    "vlm",
    (
        Field("timestamp", "vision_timestamp", "text"),
        Field("objects", "vision_objects", "labels"),
        Field("scene_description", "vision_scene_description", "text"),
        Field("confidence", "vision_confidence", "number"),
        Field("media_ref", "vision_media_ref", "text"),
    ),
)
AUDIO = Modality(
    "audio",
    "audio_stream",
    "audio_msgs",
    "speech_to_text",
    (
        Field("timestamp", "audio_timestamp", "text"),
        Field("transcript", "audio_transcript", "text"),
        Field("keywords", "audio_keywords", "labels"),
        Field("confidence", "audio_confidence", "number"),
        Field("audio_ref", "audio_ref", "text"),
    ),
)
LOCATION = Modality(
    "location",
    "location_stream",
    "location_msgs",
    "gps",
    (
        Field("timestamp", "location_timestamp", "text"),
        Field("latitude", "location_latitude", "number"),
        Field("longitude", "location_longitude", "number"),
        Field("place_label", "location_place_label", "text"),
        Field("zone_type", "location_zone_type", "text"),
    ),
)
MODALITIES: tuple[Modality, ...] = (VISION, AUDIO, LOCATION)
BY_NAME = {m.name: m for m in MODALITIES}

# Raw topic records as dumped from the broker.
TOPIC_RECORD = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("msg_key", STRING),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("broker_ts", TimestampType()),
        StructField("value", STRING),
    ]
)

CONTEXT = StructType(
    [
        StructField("user_id", STRING),
        StructField("context_id", STRING),
        StructField("bucket_start", TimestampType()),
        StructField("created_at", STRING),
    ]
    + [StructField(m.name, m.struct_type()) for m in MODALITIES]
)

# The 14 decision features and the JSON path each one is read from.
FEATURES: tuple[tuple[str, tuple[str, ...], str], ...] = (
    ("location", ("state", "location", "value"), "text"),
    ("activity", ("state", "activity", "value"), "text"),
    ("activity_confidence", ("state", "activity", "confidence"), "number"),
    ("keys_present", ("objects", "keys", "present"), "flag"),
    ("keys_confidence", ("objects", "keys", "confidence"), "number"),
    ("bag_present", ("objects", "bag", "present"), "flag"),
    ("bag_confidence", ("objects", "bag", "confidence"), "number"),
    ("intent", ("intent", "type"), "text"),
    ("intent_confidence", ("intent", "confidence"), "number"),
    ("calendar_event", ("constraints", "calendar_event"), "text"),
    ("time_to_event_min", ("constraints", "time_to_event_min"), "minutes"),
    ("urgency", ("constraints", "urgency"), "text"),
    ("video_summary", ("signals", "video_summary"), "text"),
    ("audio_summary", ("signals", "audio_summary"), "text"),
)
FEATURE_TYPES = {"text": STRING, "number": DOUBLE, "flag": BooleanType(), "minutes": LongType()}
FEATURE_NAMES = tuple(f[0] for f in FEATURES)

# Decision rules: field order and their JSON types, then the enumerations.
DECISION_FIELDS: tuple[tuple[str, str], ...] = (
    ("should_act", "boolean"),
    ("decision", "string"),
    ("action_type", "string"),
    ("priority", "string"),
    ("confidence", "number"),
    ("reason", "string"),
    ("message", "string"),
)
DECISIONS = ("ignore", "notify", "notify_urgent")
ACTION_TYPES = ("missing_item_alert", "late_risk_alert", "context_warning", "none")
PRIORITIES = ("low", "medium", "high")
# Urgency levels of a child-safety alert.
ALERT_URGENCIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
# The instruction sent with every decision request.
DECISION_INSTRUCTION = "Decide whether the system should act now. Return JSON only."

# Media suffixes the producers accept, and the MIME type of each image suffix.
IMAGE_SUFFIXES = ("jpg", "jpeg", "png", "webp")
AUDIO_SUFFIXES = ("mp3", "wav", "m4a", "flac", "ogg")
IMAGE_MIME = {"jpg": "image/jpeg", "jpeg": "image/jpeg", "png": "image/png", "webp": "image/webp"}
