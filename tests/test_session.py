"""Tests for the context manager that temporarily overrides Spark configuration."""

from contextlib import ExitStack

import pytest
from pyspark.errors import PySparkException

from pinglake.session import settings

_MAX_RECORDS_CONF = "spark.sql.files.maxRecordsPerFile"


def test_nested_contexts_restore_previous_values(spark):
    with settings(spark, {_MAX_RECORDS_CONF: "1"}):
        with settings(spark, {_MAX_RECORDS_CONF: "2"}):
            assert spark.conf.get(_MAX_RECORDS_CONF) == "2"
        assert spark.conf.get(_MAX_RECORDS_CONF) == "1"
    assert spark.conf.get(_MAX_RECORDS_CONF, None) is None


def test_out_of_order_exit_keeps_active_override_and_restores_config(spark):
    with ExitStack() as outer_stack:
        outer_stack.enter_context(settings(spark, {_MAX_RECORDS_CONF: "1"}))
        with settings(spark, {_MAX_RECORDS_CONF: "2"}):
            outer_stack.close()
            assert spark.conf.get(_MAX_RECORDS_CONF) == "2"
    assert spark.conf.get(_MAX_RECORDS_CONF, None) is None


def test_invalid_value_rolls_back_earlier_overrides(spark):
    with pytest.raises(PySparkException), settings(
        spark, {_MAX_RECORDS_CONF: "1", "spark.sql.adaptive.enabled": "perhaps"}
    ):
        pass
    assert spark.conf.get(_MAX_RECORDS_CONF, None) is None
