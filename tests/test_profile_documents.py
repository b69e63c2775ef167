"""Saved profile documents: what is accepted, what is rejected and why. All documents here are made up for the test."""

from __future__ import annotations

import json

from credit_rows import T0, frame

from riskfold.operators.documents import DocumentProfiles
from riskfold.session import new_run_dir

ID = "0a1b2c3d-1111-4222-8333-00000000000a"


def operator(number: int, parents=None, **changes) -> dict:
    found = {
        "QUERY_ID": ID, "STEP_ID": 1, "OPERATOR_ID": number, "PARENT_OPERATORS": parents, "OPERATOR_TYPE": "Filter",
        "OPERATOR_ATTRIBUTES": {"table_name": f"T{number}"}, "OPERATOR_STATISTICS": {"input_rows": 10, "dml": {"number_of_rows_inserted": 3}},
        "EXECUTION_TIME_BREAKDOWN": {"overall_percentage": 0.25},
    }
    return {key: value for key, value in (found | changes).items() if value != "absent"}


TEXT = {"OPERATOR_ATTRIBUTES": '{"table_name": "T1"}', "PARENT_OPERATORS": "[0, 0]"}
DOCUMENTS = {
    1: ({"queryId": f"Query - {ID.upper()}", "operators": [operator(1, [0]), operator(0)], "more": 1}, None),
    2: ([operator(0, "absent"), operator(1, **TEXT)], None),
    3: ({"operators": json.dumps([operator(0, [])]), "queryId": None}, None),
    4: ([operator(0)], None),
    10: (None, "unreadable"),
    11: ('{"operators": [', "unreadable"),
    12: (5, "unreadable"),
    13: ([], "no_operators"),
    14: ({"queryId": ID, "operators": None}, "no_operators"),
    15: ({"queryId": ID[:-1] + "b", "operators": [operator(0)]}, "other_query"),
    16: ([operator(0), operator(1, QUERY_ID=ID[:-1] + "b")], "bad_query_id"),
    17: ([operator(0), operator(1, QUERY_ID="absent")], "bad_query_id"),
    18: ([operator("0")], "bad_id"),
    19: ([operator(-1)], "bad_id"),
    20: ([operator(0), operator(1, ["0"])], "bad_id"),
    21: ([operator(0, STEP_ID=1.5)], "bad_id"),
    22: ([operator(2**31)], "bad_id"),
    23: ([operator(0, OPERATOR_TYPE=None)], "missing_type"),
    24: ([operator(0, OPERATOR_ATTRIBUTES=[1])], "bad_json"),
    25: ([operator(0), operator(0)], "duplicate_operator"),
    26: ([operator(0, [7])], "missing_parent"),
    27: ([operator(0, [1]), operator(1, [0])], "cycle"),
    28: ([operator(0), 7], "bad_query_id"),
    29: ([operator(0)], "bad_saved_id"),
    30: ([operator(0), None], "bad_query_id"),
}


def test_documents_are_accepted_or_rejected_as_a_whole(spark):
    def text(body) -> str | None:
        return body if body is None or isinstance(body, str) else json.dumps(body, indent=2)

    rows = [(k, "not an id" if k == 29 else f" {ID.upper()} ", T0, text(body)) for k, (body, _) in DOCUMENTS.items()]
    found = DocumentProfiles(frame(spark, "profile_documents", rows), new_run_dir(spark, "documents"))
    assert {r.document_id: r.reason for r in found.judged.collect()} == {k: reason for k, (_, reason) in DOCUMENTS.items()}
    assert {(r.document_id, r.body, r.reason) for r in found.rejected_documents.collect()} == {
        (k, text(body), reason) for k, (body, reason) in DOCUMENTS.items() if reason
    }
    operators = {(r.document_id, r.operator_id): r for r in found.operators.collect()}
    assert sorted(operators) == [(1, 0), (1, 1), (2, 0), (2, 1), (3, 0), (4, 0)]
    row = operators[1, 1].asDict()
    assert row == {
        "document_id": 1, "query_id": ID, "step_id": 1, "operator_id": 1, "operator_type": "Filter", "parent_ids": [0],
        "table_name": "T1", "input_rows": 10, "output_rows": None, "rows_inserted": 3, "overall_percentage": 0.25,
    }
    assert operators[2, 1].asDict() == row | {"document_id": 2}
    assert operators[4, 0].asDict() == operators[3, 0].asDict() | {"document_id": 4}
