"""Result tables: write modes and the CSV export."""

import pytest
from adlens.plans import reporting
from adlens.plans.delivery import CAMPAIGN_KPIS_SQL
from tests.helpers import assert_matches_sql, data_dir

# Text values made up for the test: Unicode, a comma, quotes and padding.
ROWS = [(1, "Café, \"quoted\" 夏"), (2, "  padded  "), (3, None)]
SCHEMA = "id bigint, name string"


def test_save_results_table_is_the_kpi_frame(spark):
    folder = data_dir("odd")
    assert_matches_sql(reporting.save_results_table(spark, folder), CAMPAIGN_KPIS_SQL, folder,
                       ["platform", "campaign"])
