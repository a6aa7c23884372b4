"""Batch audits, event times, text dedup, tag counts and cluster names."""

import datetime as dt

import pytest

from postlens.operators import batches


def _cases(module):
    out = []
    for name in sorted(dir(module)):
        if name.endswith("_SQL"):
            out.append(pytest.param(getattr(module, name[:-4].lower()), getattr(module, name), id=name[:-4].lower()))
    return out


def test_running_volume_drops_first_batch(spark):
    t = [dt.datetime(2020, 1, 1, h) for h in range(3)]
    pivot = spark.createDataFrame([(t[0], 3, 0, 0, 0), (t[1], 0, 0, 0, 0), (t[2], 2, 0, 0, 0)],
                                  "batch_ts timestamp, reddit bigint, twitter bigint, imgur bigint, memedroid bigint")
    got = sorted((r["batch_ts"], r["cumulative"]) for r in batches.running_volume(pivot).collect()
                 if r["source"] == "reddit")
    assert [c for _, c in got] == [3, 5]
