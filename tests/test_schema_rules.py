"""The append schema rules: nullable additions only."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.sources.store import SchemaChangeError, check_schema_evolution

BASE = schemas.OBSERVATION


def with_fields(*extra):
    return T.StructType([*BASE.fields, *extra])


def test_same_schema_adds_nothing():
    assert check_schema_evolution(BASE, BASE) == []


def test_nullable_addition_is_allowed():
    added = check_schema_evolution(BASE, with_fields(T.StructField("elevation_m", T.DoubleType(), True)))
    assert added == ["elevation_m"]


def test_non_nullable_addition_is_refused():
    with pytest.raises(SchemaChangeError, match="non-nullable"):
        check_schema_evolution(BASE, with_fields(T.StructField("flag", T.IntegerType(), False)))


def test_type_change_is_refused():
    changed = T.StructType([
        T.StructField(f.name, T.StringType() if f.name == "weather_code" else f.dataType, True)
        for f in BASE.fields
    ])
    with pytest.raises(SchemaChangeError, match="change the type"):
        check_schema_evolution(BASE, changed)


def test_dropped_column_is_refused():
    fewer = T.StructType([f for f in BASE.fields if f.name != "wind_category"])
    with pytest.raises(SchemaChangeError, match="drop"):
        check_schema_evolution(BASE, fewer)


def test_later_additions_stay_allowed():
    evolved = with_fields(T.StructField("elevation_m", T.DoubleType(), True))
    assert check_schema_evolution(evolved, evolved) == []
    with pytest.raises(SchemaChangeError):
        check_schema_evolution(evolved, BASE)
