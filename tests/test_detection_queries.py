"""Detection and enrichment queries against their reference SQL."""

import pytest

from flowsentinel.plans import detection as q
from tests.conftest import assert_same_rows

CASES = [
    (q.parse_timestamp, q.PARSED_FLOWS_SQL),
    (q.time_features, q.TIME_FEATURES_SQL),
    (q.network_features, q.NETWORK_FEATURES_SQL),
    (q.port_features, q.PORT_FEATURES_SQL),
    (q.enriched_flows, q.ENRICHED_FLOWS_SQL),
    (q.off_hours_flows, q.OFF_HOURS_FLOWS_SQL),
    (q.internal_off_hours_flows, q.INTERNAL_OFF_HOURS_FLOWS_SQL),
    (q.port_scan_alerts, q.PORT_SCAN_ALERTS_SQL),
    (q.ddos_alerts, q.DDOS_ALERTS_SQL),
    (q.exfiltration_alerts, q.EXFILTRATION_ALERTS_SQL),
    (q.all_alerts, q.ALL_ALERTS_SQL),
    (q.alert_counts, q.ALERT_COUNTS_SQL),
    (q.strongest_alerts, q.STRONGEST_ALERTS_SQL),
    (q.calendar_hour_port_scan_alerts, q.CALENDAR_HOUR_PORT_SCAN_ALERTS_SQL),
    (q.calendar_hour_ddos_alerts, q.CALENDAR_HOUR_DDOS_ALERTS_SQL),
    (q.nightly_exfiltration_alerts, q.NIGHTLY_EXFILTRATION_ALERTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, query, sql):
    assert_same_rows(query(spark, sf_mid), sql, sf_mid)
