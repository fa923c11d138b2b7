"""Broken files and answers are neither taken for data nor for a day without sales."""

import json
import os

import pytest
from starmart.schemas import FACT_COLUMNS
from starmart.sources.fetch import fetch_sales


@pytest.mark.parametrize("answer", ["<html>busy</html>", '[{"sale_id": 1}, {"sale', '{"error": "busy"}'])
def test_fetch_raises_on_an_answer_that_is_no_array(spark, scratch, answer):
    # Made-up answers of a service in trouble.
    with open(os.path.join(scratch, "20250101.json"), "w") as f:
        f.write(answer)
    with pytest.raises(Exception):
        fetch_sales(spark, f"file://{scratch}/{{date}}.json", "2025-01-01", "2025-01-01").collect()


def test_merging_equal_rows_again_writes_nothing(spark, small_dir, scratch):
    from starmart.plans.curation import upsert_fact_by_sale

    path = os.path.join(scratch, "fact")
    files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(path) for f in names)
    before = upsert_fact_by_sale(spark, small_dir, path).count()
    written = files()
    assert upsert_fact_by_sale(spark, small_dir, path).count() == before > 0
    assert files() == written
