"""Fixtures that lower thresholds so small inputs exercise the code paths for large, skewed data."""

from __future__ import annotations

import pytest

from chargelens.llm import skew


@pytest.fixture
def salted_joins(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "MAX_BROADCAST_ITEMS", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("salted_joins")
