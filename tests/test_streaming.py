"""The live report on small feeds made up for the test: stops, restarts and
deliveries whose files land in different micro-batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cellshare.sources.sinks import work_dir


def _at(hour, minute=0):
    return dt.datetime(2024, 3, 4, hour, minute)


def _position(name, user, arrival, cell):
    return ("positions", f"cp_20240304_{name}.csv", arrival, cell, None, None, None, user, None)


def _flow(name, flow, user, start, end):
    return ("flows", f"flow_20240304_{name}.csv", None, None, start, end, flow, user, 600)


# One file each. The second and third are parts of one delivery time: the flow f1
# in the third ends long before the latest event of the second.
FILES = [
    [_position("0900_n1", "u1", _at(8), "a"), _flow("0900_n1", "f0", "u1", _at(8, 10), _at(8, 20))],
    [_position("1500_n1", "u1", _at(14), "b"), _flow("1500_n1", "f2", "u1", _at(14, 10), _at(14, 20))],
    [_flow("1500_n2", "f1", "u1", _at(9), _at(9, 10)), _flow("1500_n3", "f3", "u1", _at(14, 40), _at(14, 50))],
]


def _flows(report):
    return sorted((r.flow_id, r.cell_id, r.interval_bytes) for r in report.collect())


ALL = [("f0", "a", 600), ("f1", "a", 600), ("f2", "b", 600), ("f3", "b", 600)]


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return {}

        def getCheckpointDir(self):
            return None

    class Session:
        conf: dict = {}
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(Session())
