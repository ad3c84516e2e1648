"""Reports and loads over a whole history broadcast no multiplied list of its orders.

The planner goes by the size of compressed files, so it takes such a list for small however long it is.
"""

from __future__ import annotations

import re

import pytest
from table_checks import data_dir

from ledgerline.jobs import loading, operators, reports


def _below(plan, at):
    """The lines of the plan under the node on line ``at``."""
    depth = [re.search("[A-Za-z]", line).start() for line in plan]
    end = next((i for i in range(at + 1, len(plan)) if depth[i] <= depth[at]), len(plan))
    return plan[at + 1:end]


def assert_broadcasts_no_multiplied_rows(df):
    plan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if re.search("[A-Za-z]", line)]
    sent = [line for i, node in enumerate(plan) if "BroadcastExchange" in node for line in _below(plan, i)]
    assert not [line for line in sent if "Generate explode" in line]


@pytest.mark.parametrize("job", [
    reports.acquisition_channel_value,
    reports.customer_order_summary,
    reports.daily_revenue_by_category,
    operators.window_order_amounts,
    operators.window_item_integers,
    loading.order_lines_extract,
    reports.monthly_cohort_retention,
    reports.order_facts,
    reports.orders_by_country,
    reports.payment_method_mix,
    operators.renamed_extract,
    reports.reconcile_source_and_loaded,
    reports.top_products_per_month,
], ids=lambda job: job.__name__)
def test_jobs_broadcast_no_multiplied_orders(spark, job):
    assert_broadcasts_no_multiplied_rows(job(spark, data_dir("sf0.01")))
