"""Fixtures of the corpus tests."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from llm_rows import COLUMNS


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture
def as_docs(spark):
    return lambda rows: spark.createDataFrame(rows, COLUMNS)


@pytest.fixture
def plans(monkeypatch):
    """Makes a module note the plan of each table that it stages: a list of plans by name."""

    def noted(module):
        found, real = {}, module.staged

        def staged(df, name, *args, **kwargs):
            found.setdefault(name, []).append(df._jdf.queryExecution().executedPlan().toString())
            return real(df, name, *args, **kwargs)

        monkeypatch.setattr(module, "staged", staged)
        return found

    return noted
