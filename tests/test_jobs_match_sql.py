"""Test that jobs with a SQL equivalent match its result on typical, edge-case and empty tables."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from wordloom.plans import (
    metrics,
    sql,
    streams,
    text,
)


def test_streaming_parameter_average_matches_batch_sql(spark, data_dir):
    expected = run_sql(sql.load_statement("average_parameters"), data_dir)
    assert_same_rows(streams.stream_parameter_average(spark, data_dir), expected)
