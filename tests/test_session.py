"""Shared-folder helpers."""

from __future__ import annotations

from staylens.session import fresh_location, path_exists, shared_dir


def test_fresh_locations_live_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = fresh_location(spark, "x"), fresh_location(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)
    assert not path_exists(spark, a)


def test_path_exists(spark, tmp_path):
    (tmp_path / "d").mkdir()
    assert path_exists(spark, str(tmp_path / "d"))
    assert not path_exists(spark, str(tmp_path / "missing"))
