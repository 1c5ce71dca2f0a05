"""Plan shape: filters reach the Parquet scans and only the needed columns are read."""

from __future__ import annotations

import re

from regiostat.plans import census, indicators


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_indicator_filters_reach_the_scan_below_the_merge(spark, sf001, capsys):
    plan = _plan(indicators.latest_year_ranking(spark, sf001), capsys)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("EqualTo(table_name,a_pref_population)" in p and "EqualTo(cat01,A1101)" in p
               for p in pushed), pushed


def test_census_scan_reads_only_needed_columns(spark, sf001, capsys):
    plan = _plan(census.suppression_summary(spark, sf001), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("unit" not in s for s in schemas), schemas
    assert any("EqualTo(topic,age)" in p for p in re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
