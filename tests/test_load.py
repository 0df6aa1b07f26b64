"""Load jobs: contents, idempotent reruns, and resuming a stopped file load."""

import datetime as dt
import os

import pytest

from starforge.operators import validate
from starforge.sources.feeds import PAYMENTS

# Made-up payments lines.
LINE = "%d;BRL;ADYEN;CASH;20220101;t;Y;N;1"


def test_validation_takes_only_the_loaded_ids_that_are_staged_again(spark):
    loaded = spark.range(1000).toDF("payment_id")
    staged = spark.createDataFrame([(5,), (5,), (2000,), (None,)], "payment_id long")
    assert [r.payment_id for r in validate.loaded_among(staged, PAYMENTS, loaded).collect()] == [5]
