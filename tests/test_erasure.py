"""Erased devices: gone from lake and database, all else unchanged, jobs go on."""

import json

import pytest
from roadlake.sources import fs
from roadlake.sources.object_store import ObjectStore
from tests import brute
from tests.compare import frame_rows

DEVICE = "VX00-00000"


def expected(base):
    recs = brute.records(base)
    recs["feed"] = recs["topic"].str.removesuffix("_data")
    other = recs["deviceID"].map(lambda d: not isinstance(d, str) or d.strip().upper() != DEVICE)
    assert not other.all()
    return frame_rows(recs[other], ["feed", "id", "deviceID", "timestamp"])


def test_connections_are_encrypted_unless_the_endpoint_says_http():
    for endpoint, secure in (("s3.example.com", "true"), ("https://s3.example.com", "true"), ("http://localhost:9000", "false")):
        assert ObjectStore("b", endpoint).hadoop_options()["fs.s3a.connection.ssl.enabled"] == secure
    assert ObjectStore("b", "s3.example.com", ssl=False).hadoop_options()["fs.s3a.connection.ssl.enabled"] == "false"
