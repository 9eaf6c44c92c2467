"""Fixtures for running large-input query plans on small datasets."""

from __future__ import annotations

import pytest

from pitlake.session import changed_settings
from pitlake.sources.archive import Archive
from tests.archives import result, write_archive
from tests.large.support import LARGE_INPUT_CONF


@pytest.fixture
def large(spark):
    with changed_settings(spark, LARGE_INPUT_CONF):
        yield spark


@pytest.fixture(scope="session")
def archive(spark, tmp_path_factory):
    """Archive of 500 results plus one duplicate, and a second batch with an update, a new key and a null key."""
    rows = [result(f"d{i}", "b1", laps=1, points=1) for i in (0, *range(500))]
    rows += [result(driver, "b2", laps=2, points=2) for driver in ("d1", "new", None)]
    return Archive(
        spark,
        write_archive(
            tmp_path_factory.mktemp("large"), raw_results=rows, raw_sprints=rows
        ),
    )
