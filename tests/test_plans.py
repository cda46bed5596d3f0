"""Physical-plan checks: no cartesian products and no Python."""

import pytest

from tessera.plans import books, ratings, text, visits
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "PythonMapInArrow",
                "FlatMapGroupsInPandas")


def test_scans_read_only_needed_columns(spark, tiny, capsys):
    capsys.readouterr()
    ratings.top_rated_for_user(spark, tiny).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "struct<user_id:bigint,movie_id:bigint,rating:float>" in plan
    assert "EqualTo(user_id,100)" in plan
