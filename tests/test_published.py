"""Tables opened by name, as a later session does that knows only the place of publication."""

from __future__ import annotations

import pytest
from regiostat.plans import census
from regiostat.plans.published import TableRecord, open_table, publish_names, published_names, row_counts
from regiostat.plans.refresh import publish_marts
from regiostat.session import new_table_path, store_root


def stored(spark, rows, name):
    path = new_table_path(spark, name)
    rows.write.parquet(path)
    return TableRecord(name, path, rows.schema.json())


def test_the_last_publication_of_a_name_counts(spark):
    place = new_table_path(spark, "names")
    with pytest.raises(LookupError, match="other"):
        open_table(spark, place, "other")
    publish_names(spark, place, [stored(spark, spark.range(5), "some"), stored(spark, spark.range(0), "none")])
    publish_names(spark, place, [stored(spark, spark.range(7, 9), "some")])
    later = spark.newSession()
    assert published_names(later, place) == ["none", "some"]
    assert [r.id for r in open_table(later, place, "some").orderBy("id").collect()] == [7, 8]
    assert open_table(later, place, "none").dtypes == spark.range(0).dtypes
    assert {tuple(r) for r in row_counts(later, place).collect()} == {("none", 0), ("some", 2)}


def test_census_tables_have_their_own_labels(spark, sf0001):
    rows = census.census_marts_build(spark, sf0001)
    age = open_table(spark.newSession(), store_root(spark), "census_small_area_age")
    assert {"age_class", "secrecy", "sex"} < set(age.columns) and "topic" not in age.columns
    assert age.count() == rows.filter("topic = 'age'").count() == age.filter("sex <=> secrecy").count()
