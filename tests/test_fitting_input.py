"""Fitting reads its customers once and uses every core."""

import numpy as np
import pytest
from churnforge.plans import datasets, modeling


@pytest.mark.parametrize("job", [datasets.features_and_target_sets, modeling.prepare_model_datasets])
def test_customers_are_split_once(spark, small_dir, monkeypatch, job):
    rows = datasets.split_customers(spark, small_dir).localCheckpoint()
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    counted = rows.mapInArrow(count, rows.schema)
    for module in (datasets, modeling):
        monkeypatch.setattr(module, "split_customers", lambda *_: counted)
    assert job(spark, small_dir).count() == rows.count() == seen.value
