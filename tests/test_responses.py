"""Landed response files against the same bodies in a table."""

import os
import tempfile
from linecast.sources.responses import read_responses
from linecast.sources.tables import read_table


def land(rows):
    folder = tempfile.mkdtemp(prefix="responses-")
    for r in rows:
        place = os.path.join(folder, r.feed, f"season={r.season}")
        os.makedirs(place, exist_ok=True)
        with open(os.path.join(place, f"{r.body_id}.json"), "w", newline="") as file:
            file.write(r.body)
    return folder


def test_a_range_opens_only_its_own_folders(spark, mid_root):
    folder = land(read_table(spark, mid_root, "feed_bodies").collect())
    some = read_responses(spark, folder, "games", 2018, 2020)
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan and "2018" in plan.split("PartitionFilters")[1].split("]")[0]
    assert {r.season for r in some.collect()} <= {2018, 2019, 2020}
