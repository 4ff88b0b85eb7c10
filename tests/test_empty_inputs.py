"""Tests for empty inputs: iterative, model-fitting and merge jobs return no rows; reports that require data raise."""

import pytest

from flowlens.catalog import get_query_registry
from flowlens.errors import InputError
from flowlens.sources.tables import SCHEMAS
from tests.tables import write_input_tables

QUERIES = get_query_registry()
_EAGER_PACKAGES = (
    "flowlens.graph",
    "flowlens.models",
    "flowlens.plans.incremental",
    "flowlens.plans.corrections",
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in QUERIES.items()
        if job.__module__.startswith(_EAGER_PACKAGES)
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name", ["health_check", "series_features_export", "warehouse_build"]
)
def test_empty_view_raises_input_error(spark, empty_dir, name):
    with pytest.raises(InputError):
        QUERIES[name](spark, empty_dir)
