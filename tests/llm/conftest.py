"""Fixtures for operators that must behave the same above and below the broadcast threshold."""

import pytest

from martwright.llm.sizing import BROADCAST_SETTING


@pytest.fixture(params=["broadcast", "shuffled"])
def either_size(request, settings):
    if request.param == "shuffled":
        settings(
            {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
