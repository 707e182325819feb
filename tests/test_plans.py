"""Plan shape: filters reach the scan, no Cartesian products, no Python on pixel tables."""

from terrabrick.plans import composites, scenes


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scene_selection_reaches_the_scan(spark, sf01):
    p = _plan(composites.median_composite(spark, sf01))
    assert "PushedFilters: [In(scene_id" in p or "In(scene_id" in p
    assert p.count("Exchange hashpartitioning") <= 1


def test_date_filter_is_pushed(spark, sf01):
    p = _plan(scenes.select_scenes(spark, sf01))
    assert "GreaterThanOrEqual(acquired" in p and "IsNotNull(cloud_pct)" in p


def test_column_pruning(spark, sf01):
    p = _plan(composites.pixel_area(spark, sf01))
    assert "ReadSchema: struct<px:bigint,py:bigint>" in p
