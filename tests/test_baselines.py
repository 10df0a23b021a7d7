"""Host baselines and contact rhythms against reference SQL."""

import os

import pytest

from flowsentinel.plans import baselines
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_baselines_match_sql(spark, folder):
    folder = os.path.join(data_root(), folder)
    assert_same_rows(baselines.daily_baselines(spark, folder), baselines.DAILY_BASELINES_SQL, folder)
    assert_same_rows(baselines.contact_rhythms(spark, folder), baselines.CONTACT_RHYTHMS_SQL, folder)
