"""Tests for block-partitioned pairs, which match a regular join without shuffling the pairs."""

import pytest
from pyspark.sql import DataFrame
from halfstar.sources.scratch import materialize_in_buckets
from tests.comparing import collect_sorted_rows

BLOCK_PAIRS = 256
N_PAIRS = 6000

parametrize_join_keys = pytest.mark.parametrize(
    ("joined_on", "summed_by"), [("user", "movie"), ("movie", "user")]
)


def test_materialize_in_buckets_leaves_catalog_unchanged(spark):
    tables_before = spark.catalog.listTables()
    assert collect_sorted_rows(materialize_in_buckets(spark.range(3), "id")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert spark.catalog.listTables() == tables_before
