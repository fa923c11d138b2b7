"""Arrival notices: key decoding, dispatch and reconciliation."""

import datetime as dt
from starmart.schemas import ARRIVAL_NOTICES_SCHEMA

T1 = dt.datetime(2025, 1, 2, 0, 1)
T2 = dt.datetime(2025, 1, 3, 0, 1)
K1 = "year%3D2025/month%3D01/day%3D01/sales_2025-01-01.json"
K2 = "year%3D2025/month%3D01/day%3D02/sales_2025-01-02+fix.json"


def ev(name, key, t, size=10):
    return (name, t, "bucket-a", key, size)


def notices(spark):
    # Made-up notices for the test: a redelivery, a removal, a probe object and an empty notice.
    rows = [
        (1, T1, [ev("ObjectCreated:Put", K1, T1), ev("ObjectCreated:Put", "dimensions/dim_store.json", T1)]),
        (1, T1, [ev("ObjectCreated:Put", K1, T1), ev("ObjectCreated:Put", "dimensions/dim_store.json", T1)]),
        (2, T2, [ev("ObjectCreated:Put", K2, T2)]),
        (3, T2, [ev("ObjectRemoved:Delete", K1, T2, None), ev("ObjectCreated:Put", "tmp/probe.json", T2)]),
        (4, T2, []),
        (5, T2, [ev("ObjectCreated:Put", K1, T1)]),
    ]
    return spark.createDataFrame(rows, ARRIVAL_NOTICES_SCHEMA)


def test_announced_bodies_are_spread_before_they_are_parsed(spark, odd_dir, monkeypatch):
    from starmart.plans import curation
    from starmart.sources import tables

    plans = []
    monkeypatch.setattr(curation, "write_fact", lambda rows, *_: plans.append(rows._jdf.queryExecution().analyzed().toString()))
    curation.curate_announced(tables.landed_files(spark, odd_dir), tables.arrival_notices(spark, odd_dir), "unused", "append")
    assert len(plans) == 1 and "RepartitionByExpression [file_id" in plans[0]
