"""Profiling and traffic report queries against their reference SQL."""

import pytest

from flowsentinel.plans import reports as q
from tests.conftest import assert_same_rows

CASES = [
    (q.label_profile, q.LABEL_PROFILE_SQL),
    (q.null_profile, q.NULL_PROFILE_SQL),
    (q.numeric_profile, q.NUMERIC_PROFILE_SQL),
    (q.overview_profile, q.OVERVIEW_PROFILE_SQL),
    (q.anomaly_mix, q.ANOMALY_MIX_SQL),
    (q.flow_quality_report, q.FLOW_QUALITY_REPORT_SQL),
    (q.hourly_traffic, q.HOURLY_TRAFFIC_SQL),
    (q.weekday_traffic, q.WEEKDAY_TRAFFIC_SQL),
    (q.port_category_volume, q.PORT_CATEGORY_VOLUME_SQL),
    (q.labels_per_hour, q.LABELS_PER_HOUR_SQL),
    (q.side_matrix, q.SIDE_MATRIX_SQL),
    (q.pair_volume, q.PAIR_VOLUME_SQL),
    (q.heaviest_sources, q.HEAVIEST_SOURCES_SQL),
    (q.busiest_targets, q.BUSIEST_TARGETS_SQL),
    (q.repeated_flows, q.REPEATED_FLOWS_SQL),
    (q.domain_violations, q.DOMAIN_VIOLATIONS_SQL),
    (q.feature_preview, q.FEATURE_PREVIEW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, query, sql):
    assert_same_rows(query(spark, sf_mid), sql, sf_mid)
