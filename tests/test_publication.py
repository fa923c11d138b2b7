"""The published star schema: one version at a time, and no line lost to a join."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, duck, rows_of
from starmart.plans import star
from starmart.sinks.publication import publish, published


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fact_matches_sql_and_joins_its_dimensions(spark, scratch, request, which):
    data = request.getfixturevalue(which)
    root = os.path.join(scratch, "star")
    fact = star.publish_star_schema(spark, data, root)
    assert_matches_sql(fact, duck(data), star.PUBLISH_STAR_SCHEMA_SQL)
    folder = published(spark, root)
    joined = fact
    for name in ("date", "product", "store", "customer"):
        dimension = spark.read.parquet(f"{folder}/dim_{name}")
        assert dimension.where(F.col(f"{name}_id") == -1).count() == 1
        joined = joined.join(dimension.select(f"{name}_id"), f"{name}_id")
    assert rows_of(joined.select("sale_id")) == rows_of(fact.select("sale_id"))
    # A rerun publishes the same rows as a new version.
    again = star.publish_star_schema(spark, data, root)
    assert published(spark, root) != folder and rows_of(again) == rows_of(fact)


def test_a_failed_publication_leaves_the_earlier_version(spark, scratch):
    root = os.path.join(scratch, "tables")
    with pytest.raises(FileNotFoundError):
        published(spark, root)

    def write(n):
        def tables(folder):
            spark.range(n).write.parquet(f"{folder}/a")
            if n == 2:
                raise OSError("made up: the second table can't be written")
            spark.range(n).write.parquet(f"{folder}/b")

        return tables

    publish(spark, root, write(1))
    with pytest.raises(OSError):
        publish(spark, root, write(2))
    assert [spark.read.parquet(f"{published(spark, root)}/{t}").count() for t in "ab"] == [1, 1]
    for n in range(3, 14):
        publish(spark, root, write(n))
    assert [spark.read.parquet(f"{published(spark, root)}/{t}").count() for t in "ab"] == [13, 13]
