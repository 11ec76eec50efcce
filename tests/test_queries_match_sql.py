"""Tests that every query with a reference SQL statement returns exactly the same rows as that statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from skytill.queries import catalog, has_plain_sql
from tests.builders import write_inputs
from tests.compare import assert_rows, run_sql
from tests.hostile import make_adversarial_inputs

QUERIES = {name: query for name, query in catalog().items() if has_plain_sql(name)}
# Fully exercising these queries takes a longer history or a larger catalogue than the adversarial inputs provide.
HALF_YEAR_QUERY_NAMES = (
    "alert_history",
    "build_sales_fact",
    "final_report_text",
    "forecast_accuracy",
    "heat_spell_sales",
    "rain_effect_significance",
    "sales_under_alerts",
    "store_rain_impact_by_weekday",
    "store_sales_anomalies",
    "weather_gap_runs",
)
CASES = [(name, "hostile") for name in QUERIES] + [
    (name, "half a year") for name in HALF_YEAR_QUERY_NAMES
]


@pytest.fixture(scope="module")
def folders(small_inputs, tmp_path_factory):
    return {
        "hostile": write_inputs(
            tmp_path_factory.mktemp("odd"), **make_adversarial_inputs(1)
        ),
        "half a year": small_inputs,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases in a thread pool, since each spends most of its time waiting on query planning."""

    def run_query(name, inputs):
        result_df = QUERIES[name](spark, folders[inputs])
        return result_df.columns, result_df.collect()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            item: pool.submit(run_query, **item.callspec.params)
            for item in reversed(selected_items)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, inputs", CASES)
def test_query_matches_reference_sql(request, results, folders, name, inputs):
    columns, rows = results[request.node].result()
    expected = run_sql(folders[inputs], name)
    assert columns == expected.columns
    assert rows
    assert_rows(rows, expected.fetchall())
