"""Tests that jobs return the same rows when tasks are retried."""

from collections import Counter

import pytest

from closebell.plans.listings.issuers import run_ticker_issuer_groups
from tests.faults import losing_shuffle_output


@pytest.mark.parametrize("job", [run_ticker_issuer_groups])
def test_results_are_unchanged_after_shuffle_output_loss(spark, folders, job):
    expected = job(spark, folders["sample"]).collect()
    with losing_shuffle_output(spark):
        actual = job(spark, folders["sample"]).collect()
    assert expected and Counter(actual) == Counter(expected)
