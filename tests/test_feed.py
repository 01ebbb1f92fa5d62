"""The paged feed source over file-backed pages in a fresh folder."""

import json
import os
import tempfile

import pytest

from sanitas.sources import feed
from sanitas.sources.tables import storage_inventory


def _pages(n_records, page_size):
    root = tempfile.mkdtemp(prefix="sanitas-feed-")
    for offset in range(0, n_records + page_size, page_size):
        recs = [{"inspection_id": str(1000000 + i), "dba_name": f"NAME {i}"}
                for i in range(offset, min(offset + page_size, n_records))]
        with open(os.path.join(root, f"page_{offset}.json"), "w") as fh:
            json.dump(recs, fh)
    return root


def test_bounded_read_rounds_up_to_pages(spark):
    root = _pages(25, 10)
    df = feed.read_paged(spark, f"file://{root}/page_{{offset}}.json", max_rows=15, page_size=10)
    assert df.count() == 20
    typed = feed.parse_records(df)
    assert typed.filter("dba_name = 'NAME 19'").count() == 1


def test_unbounded_read_stops_at_short_page(spark):
    root = _pages(25, 10)
    df = feed.read_paged(spark, f"file://{root}/page_{{offset}}.json", page_size=10)
    assert df.count() == 25


def test_failed_page_raises(spark):
    root = _pages(5, 10)
    df = feed.read_paged(spark, f"file://{root}/missing_{{offset}}.json", max_rows=10, page_size=10, attempts=2,
                         backoff=0.01)
    with pytest.raises(Exception):
        df.count()


def test_storage_inventory_lists_files(spark):
    root = _pages(25, 10)
    inv = storage_inventory(spark, {"feed": root}).collect()
    assert inv[0]["file_count"] == 4 and inv[0]["bytes"] > 0
