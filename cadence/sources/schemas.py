"""Declared schemas of the eight delivery relations.

Every column is nullable and keys are expected but never enforced, so the
operators guard against repeats, nulls and dangling references themselves.
"""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

# Spark DDL of each relation, in the column order the reports read.
TABLE_DDL = {
    "application": "id BIGINT, name STRING, parentid BIGINT, domainid BIGINT, status STRING, created BIGINT",
    "environment": "id BIGINT, name STRING",
    "env_order": "id BIGINT, envname STRING",
    "deployment": "deploymentid BIGINT, appid BIGINT, envid BIGINT, startts TIMESTAMP_NTZ",
    "component": "id BIGINT, name STRING, status STRING",
    "application_component": "appid BIGINT, compid BIGINT",
    "component_metric": "id BIGINT, name STRING, value STRING",
    "deployment_month": "parentid BIGINT, application STRING, environment STRING, monthly DATE",
}

TABLE_NAMES = tuple(TABLE_DDL)

# Relations too large to read through one connection; JDBC reads them in
# parallel slices of their numeric key.
SLICE_COLUMN = {
    "application": "id",
    "deployment": "deploymentid",
    "component": "id",
    "application_component": "appid",
    "component_metric": "id",
    "deployment_month": "parentid",
}


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of relation ``name``."""
    parsed = _parse_datatype_string(TABLE_DDL[name])
    assert isinstance(parsed, StructType)
    return parsed
