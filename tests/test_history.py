"""Versions of made-up rows over successive exports."""

from __future__ import annotations

from datetime import date

import pytest

from churnlens.operators.history import state_at
from churnlens.plans.history import merge_exports
from churnlens.sources.sinks import read_published

EXPORTS = {
    "2024-01-31": {"a": ("x", None), "b": ("x", 1), "c": (None, None)},
    "2024-02-29": {"a": ("x", None), "b": ("y", 1), "d": ("x", 2)},
    "2024-03-31": {"a": ("x", None), "b": ("y", 1), "d": ("x", 2)},
    "2024-04-30": {"a": ("x", 3), "b": ("x", 1), "c": (None, None)},
}


def write(spark, folder, exports):
    paths = {}
    for day, rows in exports.items():
        paths[day] = f"{folder}/{day}"
        spark.createDataFrame([(k, *v) for k, v in rows.items()], "id string, plan string, seats int").write.parquet(paths[day])
    return paths


def test_versions_over_several_runs(spark, tmp_path):
    def plain():
        versions, last = [], {}
        for day, rows in EXPORTS.items():
            for v in versions:
                if v["to"] is None and rows.get(v["key"]) != v["row"]:
                    v["to"] = date.fromisoformat(day)
            versions += [{"key": k, "row": r, "from": date.fromisoformat(day), "to": None} for k, r in rows.items() if k not in last or last[k] != r]
            last = rows
        return sorted([(v["key"], *v["row"], v["from"], v["to"]) for v in versions], key=repr)

    paths = write(spark, tmp_path, EXPORTS)
    days = list(paths)
    merge_exports(spark, {d: paths[d] for d in days[:2]}, "id", "plan_history", start_anew=True)
    merge_exports(spark, paths, "id", "plan_history")  # the first two again, then the others
    found = read_published(spark.newSession(), "plan_history")
    assert sorted([tuple(r) for r in found.collect()], key=repr) == plain()
    for day, rows in EXPORTS.items():
        assert {r.id: (r.plan, r.seats) for r in state_at(found, day).collect()} == rows


def test_a_bad_export_changes_nothing(spark, tmp_path):
    paths = write(spark, tmp_path, EXPORTS)
    before = sorted(merge_exports(spark, paths, "id", "kept_history", start_anew=True).collect(), key=repr)
    spark.createDataFrame([("a", "x", 1), ("a", "y", 1)], "id string, plan string, seats int").write.parquet(f"{tmp_path}/twice")
    for late in ({"2024-05-31": paths["2024-01-31"], "2024-06-30": f"{tmp_path}/twice"}, {"2024-02-15": paths["2024-04-30"]}):
        with pytest.raises(ValueError):
            merge_exports(spark, late, "id", "kept_history")
    assert sorted(read_published(spark, "kept_history").collect(), key=repr) == before
