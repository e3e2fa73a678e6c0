"""Builders for small hand-made raw tables (invented rows for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from fleetmart.sources.schemas import SCHEMAS
from fleetmart.plans.telemetry import TYPE_METRICS


def reading(rid, cid, ts, status="NORMAL", severity=10, aid="AC-1", ctype="hydraulic_pump", metrics=None,
            protocol="standard", properties=None, hours=100):
    if properties is None:
        names = TYPE_METRICS[ctype]
        values = metrics if metrics is not None else {names[0]: 1.0, names[1]: 2.0}
        properties = json.dumps({"sensor_readings": values, "alert_severity_score": severity,
                                 "maintenance_protocol": protocol, "model": "M1", "operator": "Op",
                                 "base_location": "Base"})
    return (rid, cid, aid, ts, ctype, status, hours, properties)


def telemetry(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["raw_telemetry"])


def components(spark, rows):
    """rows: (component_id, aircraft_id, type, install_date, life, protocol)."""
    return spark.createDataFrame(rows, SCHEMAS["raw_components"])


def day(text):
    return dt.date.fromisoformat(text)
