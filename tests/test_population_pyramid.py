"""Age bands by level-1 unit agree with the age groups by zone."""

import pytest
from pyspark.sql import functions as F

from terrabrick.plans import population, scenes


def test_youngest_bands_add_up_to_the_children_of_the_zones(spark, sf001):
    young = population.population_pyramid(spark, sf001, pattern="[FM]_[01]")
    assert {(r.sex, r.age) for r in young.collect()} == {("F", 0), ("F", 1), ("M", 0), ("M", 1)}
    children = population.population_by_zone(spark, sf001).agg(F.sum("children_under_5")).first()[0]
    assert young.agg(F.sum("people")).first()[0] == pytest.approx(children, rel=1e-6)
    assert population.population_pyramid(spark, sf001, pattern="none").count() == 0


def test_set_properties_replace_tags(spark, sf001):
    once = scenes.scene_properties(spark, sf001, {"year": "1999", "kept_by": "team"})
    assert {r.value for r in once.where("key = 'year'").collect()} == {"1999"}
    assert once.groupBy("scene_id", "key").count().where("count > 1").count() == 0
