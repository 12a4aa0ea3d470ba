"""No task may have to hold a whole input split or all visits of one patient."""

import re
import tempfile

from fixtures import write_star
from starcube.operators.versions import latest_versions
from starcube.plans import aggregates
from starcube.plans.hospital import open_star
from starcube.plans.warehouse import load_warehouse


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_versions_sorts_nothing_before_the_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "1000")  # Spark's default
    rows = session.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (None, 3, "d"), (2, 1, "c")],
                                   "id long, at long, name string")
    latest = latest_versions(rows, "id", "at")
    above, below = plan_of(latest).split("Exchange hashpartitioning", 1)
    assert "Sort" in above and "Sort" not in below
    assert sorted(r["name"] for r in latest.collect()) == ["b", "c", "d"]


def test_profile_counts_values_in_parts_of_bounded_size(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="starcube-profile-")
    wh = load_warehouse(spark, open_star(spark, write_star(spark, folder)), f"{folder}/warehouse", None, required={})
    whole = aggregates.profile_warehouse(wh).collect()
    monkeypatch.setattr(aggregates, "PART_ROWS", 2)
    parts = aggregates.profile_warehouse(wh)
    # Seven visits, for the fact and for the view.
    assert len(re.findall(r"hashpartitioning\(encounter_id#\d+L, 4\)", plan_of(parts))) >= 2
    assert sorted(parts.collect()) == sorted(whole)
