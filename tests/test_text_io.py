"""Text round trips: edge files, follower counts, paths and centre files."""

from __future__ import annotations

import os

import pytest

# Lines as a raw edge file might hold them; made up for the test.
RAW = "1,2\n3,2,9\n7\n4,\n\n,2\n5,02\n6, 2\na,b\n"


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_recommended_conf_sizes_partitions():
    from flockgraph.config import recommended_conf

    conf = recommended_conf(input_bytes=100 * 2 ** 40, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert int(recommended_conf(input_bytes=10, cores=8)["spark.sql.shuffle.partitions"]) == 16
