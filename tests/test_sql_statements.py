"""Check that each exact job returns the same rows as its independent DuckDB reference query."""

import pytest
from maltmatch.sources.tables import OutputDirectory
from tests.helpers import check_write_plans


def test_plan_check_detects_cross_join_in_published_table(spark):
    cross_joined_df = spark.range(3).crossJoin(spark.range(3).toDF("other"))
    with check_write_plans(), pytest.raises(AssertionError, match="NestedLoopJoin"):
        OutputDirectory(spark).publish("planted", cross_joined_df)
