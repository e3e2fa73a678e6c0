"""Each SQL-expressible job against its DuckDB expected-result SQL over the same tables."""

import os

import pytest

from fleetmart.jobs import fleet, retail
from tests.compare import assert_same, duck

FLEET = ["stage_telemetry", "enriched_readings", "orphan_readings", "silent_components",
         "components_on_several_aircraft", "component_survival", "survival_curve", "mtbf", "maintenance_experiment",
         "experiment_rates", "experiment_overall", "high_risk_components", "component_outcomes",
         "component_features", "maintenance_costs", "cost_tier_counts", "fleet_cost_totals", "cost_box_stats",
         "sensor_trends", "latest_component_readings", "status_history", "degradation_funnel", "fleet_health",
         "fleet_health_mean", "daily_critical_events"]
RETAIL = ["stage_customers", "stage_locations", "stage_orders", "stage_order_items", "stage_products",
          "stage_supplies", "order_items_mart", "orders_mart", "customers_mart"]


def _sql(module, name):
    return getattr(module, f"{name.upper()}_SQL", None) or module.STAGED_READINGS_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", FLEET)
def test_fleet(spark, folder, name):
    assert_same(getattr(fleet, name)(spark, folder), duck(folder), _sql(fleet, name))


@pytest.mark.parametrize("name", RETAIL)
def test_retail(spark, folder, name):
    assert_same(getattr(retail, name)(spark, folder), duck(folder), _sql(retail, name))
