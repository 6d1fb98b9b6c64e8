"""Command-line parameter parsing and job lookup (no Spark needed)."""

from __future__ import annotations

import pytest

from tripmart.__main__ import parse_params


def test_parse_params_types():
    assert parse_params(["fraction=0.05", "seed=7", "namespace=trip_star", "n-rows=3"]) == {
        "fraction": 0.05, "seed": 7, "namespace": "trip_star", "n_rows": 3}
