"""Stream jobs over small landed files written by the test (all rows invented here)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tessera.streaming import jobs as S

DELAYED = "2008,3,4,2,935,900,1150,1110,UA,17,N100,135,100,110,40,35,AAP,SAP,800,10,15,0,,0,10,0,0,0,0"
PLAIN = "2008,3,5,3,NA,900,NA,1110,UA,17,N100,NA,100,NA,NA,NA,AAP,SAP,800,NA,NA,1,B,0,NA,NA,NA,NA,NA"
OTHER_MONTH = "2008,4,5,3,900,900,1000,1000,UA,17,N100,60,60,50,0,0,AAP,SAP,800,5,5,0,,0,NA,NA,NA,NA,NA"


def land(folder, name, rows, schema, stamp):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    os.utime(path, (stamp, stamp))


FLIGHT_ARROW = pa.schema([("file_name", pa.string()), ("line_no", pa.int32()), ("line", pa.string()),
                          ("received_at", pa.timestamp("us"))])


def flight_rows(name, lines):
    t0 = dt.datetime(2010, 3, 1, 8, 0, 0)
    return [{"file_name": name, "line_no": i + 1, "line": s, "received_at": t0 + dt.timedelta(seconds=i)}
            for i, s in enumerate(lines)]


def test_revived_clusters_share_the_weight():
    start = [(0, 0.0, 0.0, 1e-12), (1, 5.0, 5.0, 8.0), (2, 9.0, 9.0, 8.0)]
    assert S.revive_dying(start) == [(0, 4.99, 4.99, pytest.approx(4)), (1, 5.01, 5.01, pytest.approx(4)), (2, 9.0, 9.0, 8.0)]


def trip_rows(name, trips):
    """Lines of invented trips, given as (trip, bike, end station, end time)."""
    lines = [f"{trip},6/1/2013 8:00,{end},{bike},60,1,A,{to},B,Subscriber,Male,1980" for trip, bike, to, end in trips]
    return [{"file_name": name, "line_no": i + 1, "line": line} for i, line in enumerate(lines)]


POINT_ARROW = pa.schema([("file_name", pa.string()), ("line_no", pa.int32()), ("line", pa.string())])


def counted_calls(monkeypatch, name):
    calls, usual = [], getattr(S, name)
    monkeypatch.setattr(S, name, lambda *args, **kwargs: calls.append(1) or usual(*args, **kwargs))
    return calls
