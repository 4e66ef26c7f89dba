from __future__ import annotations

import base64
import hashlib
import os

import brute
import pytest
from table_folders import data_dir

from sensorium.plans import media
from sensorium.sources.media import scan_media

IMAGE = {"jpg", "jpeg", "png", "webp"}
AUDIO = {"mp3", "wav", "m4a", "flac", "ogg"}


def files(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir(folder)}/media_files.parquet").collect()]


def kind_of(path):
    name = path.rsplit("/", 1)[-1]
    if "." not in name:
        return None
    s = name.rsplit(".", 1)[-1].lower()
    return "image" if s in IMAGE else "audio" if s in AUDIO else None


def test_manifest_order_and_kinds(spark):
    rows = media.media_manifest(spark, data_dir("sf0.01")).collect()
    paths = [r.path for r in rows]
    assert paths == sorted(paths)
    want = sorted(f["path"] for f in files(spark, "sf0.01") if kind_of(f["path"]))
    assert paths == want
    for r in rows:
        parts = r.path.split("/")
        assert r.user_id == parts[-3] and str(r.day) == parts[-2] and r.name == parts[-1]


def test_data_urls_are_standard_base64(spark):
    got = {r.path: r for r in media.encode_image_data_urls(spark, data_dir("sf0.01")).collect()}
    for f in files(spark, "sf0.01"):
        if kind_of(f["path"]) != "image":
            continue
        r = got[f["path"]]
        assert r.data_url == f"data:{r.mime};base64," + base64.b64encode(bytes(f["content"])).decode()
        assert "\n" not in r.data_url and "\r" not in r.data_url


def test_duplicate_media_groups(spark):
    got = {r.first_path: r for r in media.duplicate_media(spark, data_dir("sf0.01")).collect()}
    groups = {}
    for f in files(spark, "sf0.01"):
        if kind_of(f["path"]) and f["length"] > 0:
            groups.setdefault(hashlib.sha256(bytes(f["content"])).hexdigest(), []).append(f["path"])
    want = {min(p): sorted(p) for p in groups.values() if len(p) >= 2}
    assert {k: list(v.paths) for k, v in got.items()} == want


def test_location_events(spark):
    rows = {r.fix_id: r for r in media.location_event_production(spark, data_dir("odd")).collect()}
    want = {}
    for f in spark.read.parquet(f"{data_dir('odd')}/gps_fixes.parquet").collect():
        lat, lon = f.latitude, f.longitude
        if lat is None or lon is None or not (-90 <= lat <= 90) or not (-180 <= lon <= 180):
            continue
        want[f.fix_id] = brute.fmt(brute.next_tick(f.captured_at.replace(tzinfo=brute.UTC)))
    assert {k: r.timestamp for k, r in rows.items()} == want


def test_unprocessed_media_is_manifest_minus_events(spark):
    folder = data_dir("sf0.01")
    manifest = {r.path for r in media.media_manifest(spark, folder).collect()}
    done = {r.media_path for r in media.vision_answer_verdicts(spark, folder).where("reason is null").collect()}
    done |= {r.media_path for r in media.audio_answer_verdicts(spark, folder).where("reason is null").collect()}
    got = {r.path for r in media.unprocessed_media(spark, folder).collect()}
    assert got == manifest - done


def test_scan_media_folder(spark, scratch):
    # Made-up capture folder: any bytes stand in for images and clips.
    folder = os.path.join(scratch, "images")
    os.makedirs(folder)
    files = {"a.JPG": b"x" * 100, "b.png": b"p", "c.webp": b"w", "d.txt": b"t", "e.wav": b"a",
             "_f.jpg": b"f", ".g.jpg": b"g", "h.jpg": b""}
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    images = {r.path.rsplit("/", 1)[-1]: r for r in scan_media(spark, folder, "image").collect()}
    assert set(images) == {"a.JPG", "b.png", "c.webp"}
    assert bytes(images["a.JPG"].content) == b"x" * 100 and images["a.JPG"].length == 100
    assert {r.path.rsplit("/", 1)[-1] for r in scan_media(spark, folder, "audio").collect()} == {"e.wav"}
    assert scan_media(spark, os.path.join(scratch, "missing"), "audio").count() == 0
    with pytest.raises(FileNotFoundError):
        scan_media(spark, os.path.join(scratch, "missing"), "image")


def test_rejected_fixes_complete_the_events(spark):
    folder = data_dir("odd")
    good = {r.fix_id for r in media.location_event_production(spark, folder).collect()}
    bad = {r.fix_id for r in media.rejected_fixes(spark, folder).collect()}
    everything = {r.fix_id for r in spark.read.parquet(f"{folder}/gps_fixes.parquet").collect()}
    assert bad and not good & bad and good | bad == everything


def test_media_run_publishes_quarantines_and_fuses(spark, scratch):
    folder = data_dir("odd")
    out = os.path.join(scratch, "run")
    contexts = media.run_media_to_contexts(spark, folder, out)
    direct = media.media_to_contexts(spark, folder)
    cols = [c for c in direct.columns if c != "created_at"]
    assert sorted(map(str, contexts.select(*cols).collect())) == sorted(map(str, direct.select(*cols).collect()))
    published = spark.read.json(f"{out}/topics/video_stream").count()
    assert published == media.vision_event_production(spark, folder).count()
    assert spark.read.parquet(f"{out}/quarantine/fixes").count() == media.rejected_fixes(spark, folder).count()
