"""Check that each query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from paged_events.queries import catalog, has_sql_definition
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    collect_dicts,
    json_value,
    run_sql_definition,
)

JSON_COLUMNS = ("payload", "item_json", "raw_text")


def normalize_row(query_name: str, row: dict) -> dict:
    """Normalize JSON extracted from pages. Stored payloads, queued payloads and full bodies must match verbatim."""
    if (
        query_name == "insert_if_absent"
        or row.get("is_new") is False
        or row.get("pos") == -1
    ):
        return row
    return {
        column: json_value(value) if column in JSON_COLUMNS else value
        for column, value in row.items()
    }


@pytest.fixture(scope="module")
def results(request, spark, sample_folder, awkward_folder):
    """Yield futures for the selected test cases. Queries run concurrently because one can't saturate all cores."""
    inputs = {
        "sample": (sample_folder, {}),
        "awkward": (awkward_folder, LARGE_DATA_SETTINGS),
    }

    def run_case(name, tables):
        (folder, settings), session = inputs[tables], spark.newSession()
        for setting, value in settings.items():
            session.conf.set(setting, value)
        return collect_dicts(catalog()[name](session, folder)), run_sql_definition(
            folder, name
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(
    "name", [name for name in catalog() if has_sql_definition(name)]
)
def test_query_matches_sql_definition(results, name, tables):
    actual, expected = results[name, tables].result()
    assert_same_rows(
        [normalize_row(name, row) for row in actual],
        [normalize_row(name, row) for row in expected],
    )
    assert expected, "the tables give this query nothing to do"
