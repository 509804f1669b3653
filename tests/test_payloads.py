import json
from collections import defaultdict

from paged_events.queries.deliveries import payload_conflicts
from paged_events.reports.payloads import profile_schema
from paged_events.schemas import EVENTS
from tests.helpers import (
    make_event,
    make_df,
    json_value,
    run_sql_definition,
    read_table_rows,
    collect_tuples,
)


def test_payload_conflicts_match_parsed_json_comparison(spark, folder):
    stored_payloads = {
        row["event_id"]: json_value(row["payload"])
        for row in read_table_rows(folder, EVENTS)
    }
    versions_by_id = defaultdict(set)
    for delivery in run_sql_definition(folder, "page_events"):
        versions_by_id[delivery["event_id"]].add(json_value(delivery["payload"]))
    expected = []
    for event_id, versions in sorted(versions_by_id.items()):
        objects = [
            dict(members)
            for json_type, members in versions
            | {stored_payloads.get(event_id, ("none", ()))}
            if json_type == "object"
        ]
        conflicting_keys = {
            key
            for members in objects
            for key in members
            if len({other.get(key) for other in objects}) > 1
        }
        if len(objects) > 1:
            expected.append(
                (
                    event_id,
                    len(objects),
                    event_id in stored_payloads,
                    sorted(conflicting_keys),
                )
            )
    assert expected
    assert collect_tuples(payload_conflicts(spark, folder)) == expected


def test_profile_schema_handles_deeply_nested_payloads(spark):
    nested = {"leaf": None}
    for _ in range(150):
        nested = [{"a": nested}]
    profile = collect_tuples(
        profile_schema(
            make_df(spark, EVENTS, [make_event("deep", payload=json.dumps(nested))])
        )
    )
    assert len(profile) == 302
    assert profile[-1] == ("$" + "/*/a" * 150 + "/leaf", "null", 1, 1)
