"""Test that each predefined query returns the same result as its reference SQL."""

import importlib
import pkgutil

import pytest

from saleslake import queries
from tests.support import assert_matches_sql


def collect_sql_test_cases() -> list:
    test_cases = []
    for module_info in pkgutil.iter_modules(queries.__path__):
        members = vars(
            importlib.import_module(f"{queries.__name__}.{module_info.name}")
        )
        for name, function in members.items():
            if callable(function) and (sql := members.get(f"{name.upper()}_SQL")):
                test_cases.append(pytest.param(function, sql, id=name))
    return test_cases


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), collect_sql_test_cases())
def test_result_matches_sql(spark, request, query, sql, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
