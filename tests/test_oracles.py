"""Jobs whose result plain SQL states exactly, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from table_folders import data_dir

from sensorium.plans import media, topics

CASES = [
    ("duplicate_delivery_report", topics.duplicate_delivery_report, topics.DUPLICATE_DELIVERY_REPORT_SQL),
    ("topic_volume_per_minute", topics.topic_volume_per_minute, topics.TOPIC_VOLUME_PER_MINUTE_SQL),
    ("media_inventory_stats", media.media_inventory_stats, media.MEDIA_INVENTORY_STATS_SQL),
]
TABLES = ["vision_msgs", "audio_msgs", "location_msgs", "media_files"]


def norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc) if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = sorted(tuple(norm(v) for v in row) for row in cur.fetchall())
    got = sorted(tuple(norm(r[c]) for c in cols) for r in job(spark, data_dir(folder)).collect())
    assert got == want
