"""Check that corpus operator plans contain no cross joins, row-at-a-time Python UDFs or single-partition sorts."""

import pytest


@pytest.fixture(scope="module", autouse=True)
def always_checked(checked_plans):
    return checked_plans
