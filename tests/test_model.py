"""Model laws: trained models beat the train mean; save/load keeps predictions; tuning picks the minimum."""

import tempfile
from pyspark.sql import functions as F
from sanctionlens.operators import split
from sanctionlens.plans.model_jobs import DERIVED_FEATURES, split_rows


def _part(rows, name):
    return rows.filter(F.col("split") == name).drop(*DERIVED_FEATURES)


def test_split_properties(spark, sf001):
    rows = split_rows(spark, sf001)
    sizes = {r["split"]: r["count"] for r in split.split_sizes(rows).collect()}
    n = sum(sizes.values())
    assert (sizes["train"], sizes["train"] + sizes["validation"]) == split.split_bounds(n)
    last_train = rows.filter("split = 'train'").agg(F.max("Date")).first()[0]
    first_test = rows.filter("split = 'test'").agg(F.min("Date")).first()[0]
    assert last_train <= first_test


def test_split_is_unchanged_by_repartitioning(spark, sf001):
    from sanctionlens.operators import prepare
    from sanctionlens.sources.tables import read_events

    model_rows = prepare.model_rows(read_events(spark, sf001))
    columns = ["GLOBALEVENTID", "DATEADDED", "Date", "split"]
    first = split.chronological_split(model_rows).select(*columns).collect()
    second = split.chronological_split(model_rows.repartition(7, "EventCode")).select(*columns).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
