"""Encoded messages and profile documents over whole tables: decoding gives
back the events, and every document holds exactly its profile's values."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest

from cartwheel import schemas
from cartwheel.plans import processing


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _iso(value):
    if value is None:
        return None
    return value.replace(tzinfo=timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def test_documents_hold_the_profiles(spark, tables):
    profiles = {r["user_id"]: r for r in processing.customer_profiles(spark, tables).collect()}
    docs = processing.profile_documents(spark, tables).collect()
    assert len(docs) == len(profiles)
    for doc in docs:
        assert doc["index"] == "customer_profiles"
        body = json.loads(doc["source"])
        assert list(body) == schemas.PROFILE_FIELDS
        row = profiles[doc["doc_id"]]
        for name in schemas.PROFILE_FIELDS:
            expected = row[name]
            if isinstance(expected, datetime):
                expected = _iso(expected)
            assert body[name] == expected, name
