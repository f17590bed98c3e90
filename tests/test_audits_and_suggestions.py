import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from lexiweight.plans import change_queries, expected_sql, stage_jobs

from .oracle import assert_same, duckdb_result


@pytest.mark.parametrize("query", [stage_jobs.scoring_run_audit, change_queries.file_version_history])
def test_matches_expected_sql(spark, sf001, query):
    assert_same(query(spark, sf001), duckdb_result(sf001, expected_sql(query.__name__)))
