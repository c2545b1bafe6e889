"""Test publishing the store's current state to the metastore for SQL users."""

import pytest

from tallywright import loads
from tallywright.sources import metastore
from tallywright.warehouse.staging import VIEW_NAMES
from tests.running import rows


def test_claim_schemas_rejects_externally_owned_schema(
    spark, store, tmp_path, monkeypatch
):
    spark.sql(f"CREATE SCHEMA payroll LOCATION '{tmp_path / 'payroll'}'")
    monkeypatch.setattr(metastore, "SCHEMAS", ("payroll",))
    with pytest.raises(FileExistsError, match="payroll"):
        metastore.claim_schemas(spark, store)
