"""Test the corpus plans that have a SQL equivalent against DuckDB."""

import pytest

from linernotes.llm import plans, plans_sql
from tests.support import assert_matches_sql

SQL_BY_PLAN = {
    plans.archived_pages: plans_sql.ARCHIVED_PAGES,
    plans.deduplicated_lines: plans_sql.DEDUPLICATED_LINES,
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, sample_dir, plan):
    assert_matches_sql(plan(spark, sample_dir), sample_dir, SQL_BY_PLAN[plan])
