"""Each library query against its DuckDB statement over the same tables.

The sweep runs on the smallest scale and on the odd copy of the tables, which
holds nulls, repeated rows and repeated keys.
"""

import importlib

import pytest

from tests.oracle import data_dir
from tidemark.plans import build_jobs
from tidemark.plans.backfill import DependencyGap


def test_preview_fails_as_a_whole_when_a_needed_day_has_no_price(spark):
    with pytest.raises(DependencyGap):
        build_jobs.preview_build(spark, data_dir("sf0.001"))
