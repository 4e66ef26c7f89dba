"""Erasing a user: every table is written anew without the user's rows, and nothing else changes."""

from __future__ import annotations

from collections import Counter

import pytest
from table_folders import data_dir

from sensorium.plans import privacy


def belongs(table, row, user, situations):
    above_day = lambda path: (path or "").split("/")[-3] if (path or "").count("/") >= 2 else None
    if table.endswith("_msgs"):
        return ("user_001" if row.msg_key is None else row.msg_key) == user
    if table == "model_responses":
        return above_day(row.media_path) == user or row.situation_id in situations
    if table == "media_files":
        return above_day(row.path) == user
    return (row.device_id if table == "gps_fixes" else row.user_id) == user


@pytest.mark.parametrize("user", ["user_001", "nobody"])
def test_only_the_rows_of_the_user_go(spark, scratch, user):
    folder = data_dir("odd")
    read = lambda place, table: spark.read.parquet(f"{place}/{table}.parquet").collect()
    situations = {r.situation_id for r in read(folder, "situations") if r.user_id == user}
    counts = {r.table_name: tuple(r)[1:] for r in privacy.erase_user(spark, folder, f"{scratch}/once", user).collect()}
    assert set(counts) == set(privacy.OWNERS)
    for table in privacy.OWNERS:
        rows = read(folder, table)
        kept = [r for r in rows if not belongs(table, r, user, situations)]
        assert counts[table] == (len(rows), len(rows) - len(kept), len(kept))
        assert Counter(map(repr, read(f"{scratch}/once", table))) == Counter(map(repr, kept))
    again = privacy.erase_user(spark, f"{scratch}/once", f"{scratch}/twice", user).collect()
    assert all(r.erased == 0 and r.rows_before == r.kept == counts[r.table_name][2] for r in again)
