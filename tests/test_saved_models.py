"""The model store, retraining, and streamed archives scored with a saved model."""

import tempfile

import pytest
from sanctionlens.operators.prepare import model_rows, sanctions_by_code
from sanctionlens.plans import retrain_jobs
from sanctionlens.sources import archives


@pytest.fixture(scope="module")
def events(spark, sf001):
    return spark.read.parquet(f"{sf001}/coded_events.parquet")


def test_two_months_of_events_give_no_report(spark, events):
    assert retrain_jobs.rows_by_arrival(events.where("DATEADDED >= 20240701")) is None
