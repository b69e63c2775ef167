"""Profile and lineage tables of one small plan, worked out by hand. The plan is made up for the test."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest
from credit_rows import frame

from riskfold.functions.names import canonical_name, is_uuid, normalize_query_id
from riskfold.operators import lineage as L
from riskfold.operators import profile as P
from riskfold.plans.exports import export_profiles

QUERY = "aaaaaaaa-0000-0000-0000-000000000001"


def operator(step, number, parents, kind, attributes=None, statistics=None, times=None, query=QUERY):
    cells = (json.dumps(cell) if isinstance(cell, (dict, list)) else cell for cell in (parents, attributes, statistics, times))
    parents, attributes, statistics, times = cells
    return (query, step, number, parents, kind, attributes, statistics, times)


PLAN = [
    operator(0, 0, None, "Filter", {"filter_condition": "x\n> 1", "view_name": "V", "table_names": ["B", "A", "V"], "note": "n"}),
    operator(1, 0, None, "CreateTableAsSelect", {"table_name": 'syx1.db.out."final"'}, {"input_rows": 5, "dml": {"number_of_rows_inserted": 5}},
             {"overall_percentage": 0.125, "processing": 0.5, "remote_disk_io": 0.25}, f"  Query - {QUERY.upper()} "),
    operator(1, 1, [0], "Join", {"join_type": "INNER", "equality_join_condition": "a = b"}, {"input_rows": 30, "output_rows": 5}, {"overall_percentage": 0.6}),
    operator(1, 2, [1], "TableScan", {"table_name": "db.s.left", "columns": ["B", "A"]}, {"output_rows": 10}, {"overall_percentage": 0.2}),
    operator(1, 3, [1, 4, 1], "TableScan", {"table_name": "DB.S.LEFT", "columns": ["C", "A"]}, {"output_rows": 20}),
    operator(1, 4, [1], "Aggregate", {"grouping_keys": ["k1", "k2"], "functions": ["sum(x)"]}),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return P.Profiles(frame(spark, "operator_stats", PLAN))


def by_operator(frame, *columns) -> dict:
    found = frame.where(f"query_id = '{QUERY}'").collect()
    return {(r.step_id, r.operator_id): r[columns[0]] if len(columns) == 1 else tuple(r[c] for c in columns) for r in found}


def test_names_and_ids(spark):
    ids = spark.createDataFrame([(" QUERY-AB ",), (f"query - {QUERY}",), (None,)], "q string")
    found = [tuple(r) for r in ids.select(normalize_query_id(ids.q), is_uuid(normalize_query_id(ids.q))).collect()]
    assert found == [("ab", False), (QUERY, True), (None, False)]
    names = spark.createDataFrame([('sy1.a."b".c',), ("X1.a.b.c",), ("sy1.b.c",)], "n string")
    assert [r[0] for r in names.select(canonical_name(names.n)).collect()] == ["A.B.C", "X1.A.B.C", "SY1.B.C"]


def test_depth_children_and_edges(profiles):
    assert by_operator(P.profile_depth(profiles), "depth") == {(0, 0): 0, (1, 0): 0, (1, 1): 1, (1, 2): 2, (1, 3): 3, (1, 4): 2}
    assert by_operator(P.operator_children(profiles.ingest), "children", "parent_count", "shared") == {
        (0, 0): ([], 0, False), (1, 0): ([1], 0, False), (1, 1): ([2, 3, 4], 1, False),
        (1, 2): ([], 1, False), (1, 3): ([], 2, True), (1, 4): ([3], 1, False),
    }
    edges = {r.relationship_id: (r.target_node_id, r.parent_index, r.source_output_rows) for r in P.profile_edges(profiles.ingest).collect()}
    start = f"{QUERY}:s1:n"
    assert edges == {
        f"{start}1:p0": (f"{start}0", 0, 5), f"{start}2:p0": (f"{start}1", 0, 10), f"{start}3:p0": (f"{start}1", 0, 20),
        f"{start}3:p1": (f"{start}4", 1, 20), f"{start}4:p0": (f"{start}1", 0, None),
    }


def test_labels_subtitles_and_nodes(profiles):
    labels = by_operator(P.operator_labels(profiles.accepted), "label")
    assert labels[1, 0] == 'CreateTableAsSelect [0] | Step 1\nsyx1.db.out."final"\nInput rows: 5\nRows inserted: 5\nExecution: 12.5% of step'
    assert labels[1, 1] == "Join [1] | Step 1\nJoin type: INNER\nInput rows: 30\nOutput rows: 5\nExecution: 60% of step"
    assert by_operator(P.operator_subtitles(profiles.accepted), "subtitle") == {
        (0, 0): "x > 1", (1, 0): '"final"', (1, 1): "INNER", (1, 2): "left", (1, 3): "LEFT", (1, 4): "k1, k2",
    }
    assert by_operator(P.operator_named_objects(profiles.accepted), "names") == {
        (0, 0): ["B", "A", "V"], (1, 0): ['syx1.db.out."final"'], (1, 2): ["db.s.left"], (1, 3): ["DB.S.LEFT"],
    }
    nodes = by_operator(P.profile_nodes(profiles.accepted), "node_id", "is_root", "rows_inserted", "parent_operators_json", "operator_statistics_json")
    assert nodes[1, 0] == (f"{QUERY}:s1:n0", True, 5, "[]", '{"dml":{"number_of_rows_inserted":5},"input_rows":5}')
    assert nodes[1, 3] == (f"{QUERY}:s1:n3", False, None, "[1,4]", '{"output_rows":20}')


def test_times(profiles):
    top = P.top_operators_by_time(profiles.ingest, 4)
    assert by_operator(top, "rank", "percent") == {(0, 0): (1, 0.0), (1, 1): (1, 60.0), (1, 2): (2, 20.0), (1, 0): (3, 12.5), (1, 3): (4, 0.0)}
    times = {(r.step_id, r.category): r.percent for r in P.time_breakdown_by_category(profiles.accepted).collect()}
    assert times == {(1, "processing"): 50, (1, "remote_disk_io"): 25, (1, "unattributed"): 25, (0, "unattributed"): 100}
    share = {r.operator_type: tuple(r)[1:] for r in P.operator_type_time_share(profiles.ingest, top).collect()}
    assert share["TableScan"] == (2, 1, 10.0, 0, 30) and share["Join"] == (1, 1, 60.0, 1, 5)


def test_lineage(spark, profiles):
    target = L.lineage_target(profiles.accepted)
    assert [tuple(r) for r in target.collect()] == [(QUERY, 1, 0, "DB.OUT.FINAL", 5)]
    sources, joins = L.lineage_sources(profiles.accepted, target), L.lineage_joins(profiles.accepted, target)
    assert [tuple(r) for r in sources.collect()] == [(QUERY, "DB.S.LEFT", 2, ["A", "B", "C"])]
    assert [tuple(r) for r in joins.collect()] == [(QUERY, 1, "INNER", "a = b", 30, 5)]
    assert [tuple(r) for r in L.lineage_metrics(sources, joins, target).collect()] == [(QUERY, 1, 2, 1)]
    assert [tuple(r)[:3] for r in L.table_lineage(profiles.accepted, target).collect()] == [(QUERY, "DB.S.LEFT", "DB.OUT.FINAL")]
    different = L.lineage_expected_diff(spark, sources, target, ("DB.S.GONE",))
    assert sorted((r.table_name, r.side) for r in different.collect()) == [("DB.S.GONE", "missing"), ("DB.S.LEFT", "unexpected")]
    assert L.lineage_expected_diff(spark, sources, target, ("DB.S.LEFT",)).count() == 0


def test_profiles_are_rejected_as_a_whole_by_their_first_fault(spark):
    def of(number: int) -> str:
        return QUERY[:-1] + str(number)

    good = [operator(0, 0, None, "Result", query=of(n)) for n in range(2, 8)]
    faults = [
        operator(0, 0, None, "Result", query="no id"),
        operator(0, 1, [0], "  ", query=of(2)),
        operator(0, 1, [0], "Sort", "{broken", query=of(3)),
        operator(0, -1, [0], "Sort", query=of(4)),
        operator(0, 0, None, "Sort", query=of(5)),
        operator(0, 1, [9], "Sort", query=of(6)),
        operator(0, 1, [2], "Sort", query=of(7)),
        operator(0, 2, [1], "Sort", query=of(7)),
    ]
    profiles = P.Profiles(frame(spark, "operator_stats", PLAN + good + faults))
    assert {r.query_id: (r.reason, r.operator_rows) for r in profiles.rejects.where("reason != 'bad_query_id'").collect()} == {
        of(2): ("missing_type", 2), of(3): ("bad_json", 2), of(4): ("bad_id", 2),
        of(5): ("duplicate_operator", 2), of(6): ("missing_parent", 2), of(7): ("cycle", 3),
    }
    assert profiles.rejects.where("reason = 'bad_query_id'").count() == 1
    assert {r.query_id for r in profiles.accepted.select("query_id").distinct().collect()} == {QUERY}


def test_exported_files_keep_long_numbers_beside_nulls(spark, tmp_path):
    long = 2**53 + 1  # a double can't hold it
    plan = [operator(1, 1, [0], "TableScan"), operator(1, 0, None, "Result", None, {"input_rows": long})]
    summary = export_profiles(P.Profiles(frame(spark, "operator_stats", plan)), str(tmp_path)).collect()
    assert [tuple(r) for r in summary] == [(QUERY, 2, 1, 1)]
    files = {name: list(csv.DictReader(open(tmp_path / "csv" / QUERY / f"{name}.csv", newline=""))) for name in ("nodes", "relationships")}
    assert [(r["operator_id"], r["input_rows"], r["is_root"]) for r in files["nodes"]] == [("0", str(long), "True"), ("1", "", "False")]
    assert [(r["source_operator_id"], r["target_operator_id"]) for r in files["relationships"]] == [("1", "0")]
    raw = [json.loads(line) for path in Path(tmp_path, "raw", f"profile={QUERY}").glob("*.json") for line in path.open()]
    assert [(r["operator_id"], r["parent_operators"], r["operator_attributes"]) for r in raw] == [(0, None, None), (1, "[0]", None)]
