"""Query-profile analytics: per-operator statistics of many queries as validated graph tables.

Input rows are one operator of one step of one profiled query, with the
parent list and three JSON objects as text.  The jobs here decode them once
(``decode_operators``), reject whole profiles that break a rule
(``profile_rejects``) and derive node, edge, depth, label and time tables
from the accepted operators.  Every table is keyed by query and step, so
the work partitions across queries; only the depth and cycle pass looks at
one step's plan graph as a whole, gathered in one row that is bounded by the
size of a single query plan.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions import jsoncells as J
from riskfold.session import ship_package
from riskfold.functions.names import canonical_name, is_uuid, normalize_query_id, strip_spaces

RULES = ("bad_query_id", "missing_type", "bad_json", "bad_id", "duplicate_operator", "missing_parent", "cycle")
RAW_COLUMNS = [
    "query_id", "step_id", "operator_id", "parent_operators", "operator_type", "operator_attributes",
    "operator_statistics", "execution_time_breakdown",
]


def normalize_ids(stats: DataFrame) -> DataFrame:
    """One row per distinct raw query id with its normalized form and validity."""
    d = stats.select(F.col("query_id").alias("raw_query_id")).distinct()
    n = normalize_query_id(F.col("raw_query_id"))
    return d.select("raw_query_id", F.when(is_uuid(n), n).alias("query_id"), is_uuid(n).alias("valid"))


def profile_key(query_id: Column) -> Column:
    """The profile a raw operator row belongs to: its normalized UUID, else its id without spaces."""
    norm = normalize_query_id(query_id)
    return F.when(is_uuid(norm), norm).otherwise(strip_spaces(query_id))


def decode_operators(stats: DataFrame, profile: Column | None = None) -> DataFrame:
    """Every raw operator row decoded, with row-level rule flags and the profile it belongs to (by default its query's)."""
    norm = normalize_query_id(F.col("query_id"))
    valid_id = is_uuid(norm)
    d = stats.select(
        *[F.col(c).alias("raw_" + c) for c in RAW_COLUMNS],
        (profile_key(F.col("query_id")) if profile is None else profile).alias("profile_id"),
        valid_id.alias("id_ok"),
        J.decode(F.col("parent_operators")).alias("_parents_v"),
        J.decode(F.col("operator_attributes")).alias("attrs"),
        J.decode(F.col("operator_statistics")).alias("stats"),
        J.decode(F.col("execution_time_breakdown")).alias("times"),
    )
    parents_kind = J.kind(F.col("_parents_v"))
    parents_elems = F.try_variant_get(F.col("_parents_v"), "$", "array<variant>")
    parents_ok = F.col("raw_parent_operators").isNull() | (parents_kind == "VOID") | (parents_kind == "ARRAY")
    elems_int = F.forall(parents_elems, lambda e: F.schema_of_variant(e) == "BIGINT")
    parent_list = F.transform(parents_elems, lambda e: F.try_variant_get(e, "$", "bigint"))
    d = d.withColumn("_parent_list", F.when(parents_kind == "ARRAY", parent_list).otherwise(F.array().cast("array<bigint>")))
    json_ok = (
        parents_ok
        & J.object_ok(F.col("raw_operator_attributes"), F.col("attrs"))
        & J.object_ok(F.col("raw_operator_statistics"), F.col("stats"))
        & J.object_ok(F.col("raw_execution_time_breakdown"), F.col("times"))
    )
    ids_ok = (
        (F.col("raw_step_id") >= 0)
        & (F.col("raw_operator_id") >= 0)
        & F.coalesce(elems_int, F.lit(True))
        & F.forall(F.col("_parent_list"), lambda p: (p >= 0) & (p <= 2_147_483_647))
    )
    type_ok = F.col("raw_operator_type").isNotNull() & (F.length(strip_spaces(F.col("raw_operator_type"))) > 0)
    return d.select(
        "*",
        type_ok.alias("type_ok"),
        F.coalesce(json_ok, F.lit(False)).alias("json_ok"),
        F.coalesce(ids_ok, F.lit(False)).alias("ids_ok"),
        F.array_distinct(F.col("_parent_list").cast("array<int>")).alias("parent_ids"),
    ).drop("_parents_v", "_parent_list")


# -- depth and cycles ------------------------------------------------------------
def plan_depths(operator_ids: list[int], parent_ids: list[list[int]]) -> list[int | None]:
    """Longest-path depth of every operator of one step; None for operators on or below a cycle."""
    children: dict[int, list[int]] = {op: [] for op in operator_ids}
    pending = {}
    for op, parents in zip(operator_ids, parent_ids):
        known = [p for p in parents if p in children]
        pending[op] = len(known)
        for p in known:
            children[p].append(op)
    depth = {op: 0 for op in operator_ids if pending[op] == 0}
    queue = deque(depth)
    while queue:
        op = queue.popleft()
        for child in children[op]:
            depth[child] = max(depth.get(child, 0), depth[op] + 1)
            pending[child] -= 1
            if pending[child] == 0:
                queue.append(child)
    return [depth[op] if pending[op] == 0 else None for op in operator_ids]


def step_depths(operators: DataFrame) -> DataFrame:
    """Depth per operator from (profile_id, step_id, operator_id, parent_ids); null marks a cycle.

    The operators of a step are gathered in one row, so many steps go to a worker at a time.
    """
    ship_package(operators.sparkSession)

    @F.pandas_udf("array<int>")
    def depths(operator_ids: pd.Series, parent_ids: pd.Series) -> pd.Series:
        plans = zip(operator_ids, parent_ids)
        return pd.Series([plan_depths(ids.tolist(), [p.tolist() for p in parents]) for ids, parents in plans], dtype=object)

    node = F.struct("operator_id", F.coalesce("parent_ids", F.array().cast("array<int>")).alias("parent_ids"))
    plans = operators.groupBy("profile_id", "step_id").agg(F.collect_list(node).alias("plan"))
    plans = plans.select("profile_id", "step_id", F.col("plan.operator_id").alias("operator_id"), F.col("plan.parent_ids").alias("parent_ids"))
    found = plans.withColumn("depth", depths("operator_id", "parent_ids"))
    return found.select("profile_id", "step_id", F.inline(F.arrays_zip("operator_id", "depth")))


# -- acceptance ---------------------------------------------------------------------
def _first_failure(flags: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, name in flags:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


class Profiles:
    """Decoded operators, rejected profiles and accepted operators of one operator-statistics table."""

    def __init__(self, stats: DataFrame, work_dir: str | None = None):
        """``work_dir``: where the decoded operators and depths are written once, if given.

        Both feed several branches of every profile plan (rule checks, depths,
        nodes, edges, labels); written once they are read instead of decoded
        and walked again per branch.
        """
        self.stats = stats
        self.work_dir = work_dir
        self._memo: dict[str, DataFrame] = {}

    @classmethod
    def of_decoded(cls, operators: DataFrame, work_dir: str | None = None) -> "Profiles":
        """The profiles of operators that ``decode_operators`` decoded before."""
        profiles = cls(operators, work_dir)
        profiles._memo["decoded"] = operators
        return profiles

    def _get(self, name, build, written: bool = False):
        if name not in self._memo:
            df = build()
            if written and self.work_dir:
                path = f"{self.work_dir}/{name}"
                df.write.mode("overwrite").parquet(path)
                df = df.sparkSession.read.parquet(path)
            self._memo[name] = df
        return self._memo[name]

    @property
    def decoded(self) -> DataFrame:
        return self._get("decoded", lambda: decode_operators(self.stats), written=True)

    def _verdicts(self) -> DataFrame:
        """Per profile: raw row count and the first rule broken before the cycle test."""
        return self._get("first_verdicts", self._build_verdicts, written=True)

    def _build_verdicts(self) -> DataFrame:
        d = self.decoded
        per_op = d.groupBy("profile_id", "raw_step_id", "raw_operator_id").agg(F.count(F.lit(1)).alias("n"))
        dup = per_op.groupBy("profile_id").agg(F.max(F.col("n") > 1).alias("dup"))
        edges = d.select(
            "profile_id", F.col("raw_step_id").alias("step_id"), F.explode("parent_ids").alias("operator_id")
        )
        present = d.select("profile_id", F.col("raw_step_id").alias("step_id"), F.col("raw_operator_id").alias("operator_id"))
        missing = (
            edges.join(present.distinct(), ["profile_id", "step_id", "operator_id"], "left_anti")
            .select("profile_id").distinct().withColumn("missing", F.lit(True))
        )
        per_profile = d.groupBy("profile_id").agg(
            F.count(F.lit(1)).alias("operator_rows"),
            F.min("id_ok").alias("id_ok"),
            F.min("type_ok").alias("type_ok"),
            F.min("json_ok").alias("json_ok"),
            F.min("ids_ok").alias("ids_ok"),
        )
        v = per_profile.join(dup, "profile_id", "left").join(missing, "profile_id", "left")
        reason = _first_failure(
            [
                (~F.col("id_ok"), "bad_query_id"),
                (~F.col("type_ok"), "missing_type"),
                (~F.col("json_ok"), "bad_json"),
                (~F.col("ids_ok"), "bad_id"),
                (F.col("dup"), "duplicate_operator"),
                (F.coalesce(F.col("missing"), F.lit(False)), "missing_parent"),
            ]
        )
        return v.select("profile_id", "operator_rows", reason.alias("reason"))

    @property
    def depths(self) -> DataFrame:
        """Depth of every operator of profiles that pass all rules before the cycle test."""

        def build():
            v = self._verdicts().filter(F.col("reason").isNull()).select("profile_id")
            ops = self.decoded.join(v, "profile_id", "left_semi").select(
                "profile_id", F.col("raw_step_id").alias("step_id"), F.col("raw_operator_id").alias("operator_id"),
                "parent_ids",
            )
            return step_depths(ops)

        return self._get("depths", build, written=True)

    @property
    def verdicts(self) -> DataFrame:
        """Per profile: operator_rows and the first broken rule, null when accepted."""

        def build():
            cyclic = self.depths.filter(F.col("depth").isNull()).select("profile_id").distinct().withColumn("cyc", F.lit(True))
            v = self._verdicts().join(cyclic, "profile_id", "left")
            reason = F.coalesce(F.col("reason"), F.when(F.col("cyc"), F.lit("cycle")))
            return v.select("profile_id", "operator_rows", reason.alias("reason"))

        return self._get("verdicts", build)

    @property
    def rejects(self) -> DataFrame:
        return self.verdicts.filter(F.col("reason").isNotNull()).select(
            F.col("profile_id").alias("query_id"), "reason", F.col("operator_rows").cast("bigint")
        )

    @property
    def rejected_rows(self) -> DataFrame:
        """Raw rows of rejected profiles with the reason of their profile."""
        r = self.rejects.select(F.col("query_id").alias("profile_id"), "reason")
        return self.decoded.join(r, "profile_id").select(*[F.col("raw_" + c).alias(c) for c in RAW_COLUMNS], "reason")

    @property
    def accepted(self) -> DataFrame:
        """Decoded operators of accepted profiles, one row per operator."""

        def build():
            ok = self.verdicts.filter(F.col("reason").isNull()).select("profile_id")
            d = self.decoded.join(ok, "profile_id", "left_semi")
            return d.select(
                F.col("profile_id").alias("query_id"),
                F.col("raw_step_id").alias("step_id"),
                F.col("raw_operator_id").alias("operator_id"),
                F.col("raw_operator_type").alias("operator_type"),
                "parent_ids",
                "attrs",
                "stats",
                "times",
                *[F.col("raw_" + c) for c in RAW_COLUMNS],
            )

        return self._get("accepted", build)

    @property
    def ingest(self) -> DataFrame:
        a = self.accepted
        return a.select(
            "query_id", "step_id", "operator_id", "operator_type", "parent_ids",
            J.get_string(F.col("attrs"), "$.table_name").alias("table_name"),
            J.get_long(F.col("stats"), "$.input_rows").alias("input_rows"),
            J.get_long(F.col("stats"), "$.output_rows").alias("output_rows"),
            J.get_long(F.col("stats"), "$.dml.number_of_rows_inserted").alias("rows_inserted"),
            J.get_double(F.col("times"), "$.overall_percentage").alias("overall_percentage"),
        )


# -- derived tables --------------------------------------------------------------------
def named_objects_expr(attrs: Column) -> Column:
    """Names from ``table_name`` and keys ending in ``_name``/``_names``, keys ascending, first position kept."""
    m = J.as_map(attrs)
    keys = F.filter(
        F.array_sort(F.map_keys(m)),
        lambda k: (k == "table_name") | k.endswith("_name") | k.endswith("_names"),
    )

    def values(k):
        v = m[k]
        s = F.schema_of_variant(v)
        one = F.array(F.try_variant_get(v, "$", "string"))
        many = F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda e: F.try_variant_get(e, "$", "string"))
        return F.when(s == "STRING", one).when(s.startswith("ARRAY"), many).otherwise(F.array().cast("array<string>"))

    names = F.flatten(F.transform(keys, values))
    return F.array_distinct(F.filter(names, lambda x: x.isNotNull()))


def operator_named_objects(accepted: DataFrame) -> DataFrame:
    out = accepted.select("query_id", "step_id", "operator_id", named_objects_expr(F.col("attrs")).alias("names"))
    return out.filter(F.size("names") > 0)


def percent_text(fraction: Column) -> Column:
    """fraction·100 as plain decimal text without trailing zeros (0.6 → 60, 0.125 → 12.5)."""
    exact = (fraction * F.lit(100)).cast("decimal(38,16)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(exact, r"0+$", ""), r"\.$", "")
    return trimmed


def label_expr() -> Column:
    times = F.col("times")
    stats = F.col("stats")
    pct = F.try_variant_get(times, "$.overall_percentage", "decimal(38,18)")
    join_type = J.get_string(F.col("attrs"), "$.join_type")
    inp = J.get_long(stats, "$.input_rows")
    outp = J.get_long(stats, "$.output_rows")
    ins = J.get_long(stats, "$.dml.number_of_rows_inserted")
    head = F.concat(
        F.col("operator_type"), F.lit(" ["), F.col("operator_id").cast("string"), F.lit("] | Step "),
        F.col("step_id").cast("string"),
    )
    lines = F.concat(
        F.array(head),
        named_objects_expr(F.col("attrs")),
        F.array(
            F.when(join_type.isNotNull(), F.concat(F.lit("Join type: "), join_type)),
            F.when(inp.isNotNull(), F.concat(F.lit("Input rows: "), inp.cast("string"))),
            F.when(outp.isNotNull(), F.concat(F.lit("Output rows: "), outp.cast("string"))),
            F.when(ins.isNotNull(), F.concat(F.lit("Rows inserted: "), ins.cast("string"))),
            F.when(pct.isNotNull(), F.concat(F.lit("Execution: "), percent_text(pct), F.lit("% of step"))),
        ),
    )
    return F.array_join(F.filter(lines, lambda x: x.isNotNull()), "\n")


def operator_labels(accepted: DataFrame) -> DataFrame:
    return accepted.select("query_id", "step_id", "operator_id", label_expr().alias("label"))


def subtitle_expr() -> Column:
    attrs = F.col("attrs")
    table = J.get_string(attrs, "$.table_name")
    short = F.element_at(F.split(table, r"\.", -1), -1)
    join_type = J.get_string(attrs, "$.join_type")
    filt = J.get_string(attrs, "$.filter_condition")
    keys = J.get_string_array(attrs, "$.grouping_keys")
    funcs = J.get_string_array(attrs, "$.functions")
    join_id = J.get_string(attrs, "$.join_id")
    t = F.col("operator_type")
    keys_text = F.when(F.size(F.coalesce(keys, F.array())) > 0, F.array_join(keys, ", "))
    text = (
        F.when(table.isNotNull(), short)
        .when(t == "Join", join_type)
        .when(t == "Filter", filt)
        .when(t == "Aggregate", F.coalesce(keys_text, F.array_join(funcs, ", ")))
        .when(t == "WindowFunction", F.array_join(funcs, ", "))
        .when(t == "JoinFilter", F.when(join_id.isNotNull(), F.concat(F.lit("Join "), join_id)))
    )
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\r\n|\r|\n", " ")


def operator_subtitles(accepted: DataFrame) -> DataFrame:
    return accepted.select("query_id", "step_id", "operator_id", subtitle_expr().alias("subtitle"))


def node_id(q: Column, s: Column, o: Column) -> Column:
    return F.concat(q, F.lit(":s"), s.cast("string"), F.lit(":n"), o.cast("string"))


def _object_json(v: Column) -> Column:
    """The decoded object as JSON text; a missing object as ``{}``."""
    return F.when(J.kind(v) == "OBJECT", F.to_json(v)).otherwise(F.lit("{}"))


def profile_nodes(accepted: DataFrame) -> DataFrame:
    raw = F.to_json(F.struct(*[F.col("raw_" + c).alias(c) for c in RAW_COLUMNS]), {"ignoreNullFields": "false"})
    return accepted.select(
        node_id(F.col("query_id"), F.col("step_id"), F.col("operator_id")).alias("node_id"),
        "query_id", "step_id", "operator_id", "operator_type",
        J.get_string(F.col("attrs"), "$.table_name").alias("table_name"),
        label_expr().alias("label"),
        (F.size("parent_ids") == 0).alias("is_root"),
        J.get_long(F.col("stats"), "$.input_rows").alias("input_rows"),
        J.get_long(F.col("stats"), "$.output_rows").alias("output_rows"),
        J.get_long(F.col("stats"), "$.dml.number_of_rows_inserted").alias("rows_inserted"),
        J.get_double(F.col("times"), "$.overall_percentage").alias("execution_fraction_of_step"),
        F.to_json(F.col("parent_ids")).alias("parent_operators_json"),
        _object_json(F.col("attrs")).alias("operator_attributes_json"),
        _object_json(F.col("stats")).alias("operator_statistics_json"),
        _object_json(F.col("times")).alias("execution_time_breakdown_json"),
        raw.alias("raw_operator_json"),
    )


def profile_edges(ingest: DataFrame) -> DataFrame:
    e = ingest.select("query_id", "step_id", "operator_id", "output_rows", F.posexplode("parent_ids").alias("parent_index", "parent_id"))
    source = node_id(F.col("query_id"), F.col("step_id"), F.col("operator_id"))
    target = node_id(F.col("query_id"), F.col("step_id"), F.col("parent_id"))
    return e.select(
        F.concat(source, F.lit(":p"), F.col("parent_index").cast("string")).alias("relationship_id"),
        source.alias("source_node_id"),
        target.alias("target_node_id"),
        "query_id", "step_id",
        F.col("operator_id").alias("source_operator_id"),
        F.col("parent_id").alias("target_operator_id"),
        F.col("parent_index").cast("int"),
        F.lit("DATA_FLOW").alias("relationship_type"),
        F.col("output_rows").alias("source_output_rows"),
    )


def top_operators_by_time(ingest: DataFrame, k: int = 7) -> DataFrame:
    pct = F.coalesce(F.col("overall_percentage"), F.lit(0.0))
    w = Window.partitionBy("query_id", "step_id").orderBy(pct.desc(), F.col("operator_id").asc())
    ranked = ingest.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "query_id", "step_id", F.col("rank").cast("int"), "operator_id", "operator_type",
        (F.coalesce(F.col("overall_percentage"), F.lit(0.0)) * 100).alias("percent"),
    )


def time_breakdown_by_category(accepted: DataFrame) -> DataFrame:
    m = F.try_variant_get(F.col("times"), "$", "map<string,double>")
    cats = accepted.select("query_id", "step_id", F.explode(m).alias("category", "value")).filter(
        F.col("category") != "overall_percentage"
    )
    per_cat = cats.groupBy("query_id", "step_id", "category").agg((F.sum("value") * 100).alias("percent"))
    steps = accepted.select("query_id", "step_id").distinct()
    known = per_cat.groupBy("query_id", "step_id").agg(
        F.sum(F.when(F.col("category") == "processing", F.col("percent"))).alias("p"),
        F.sum(F.when(F.col("category") == "remote_disk_io", F.col("percent"))).alias("r"),
    )
    rest = steps.join(known, ["query_id", "step_id"], "left").select(
        "query_id", "step_id", F.lit("unattributed").alias("category"),
        (F.lit(100.0) - F.coalesce("p", F.lit(0.0)) - F.coalesce("r", F.lit(0.0))).alias("percent"),
    )
    return per_cat.unionByName(rest)


def operator_children(ingest: DataFrame) -> DataFrame:
    e = ingest.select("query_id", "step_id", F.col("operator_id").alias("child"), F.explode("parent_ids").alias("operator_id"))
    kids = e.groupBy("query_id", "step_id", "operator_id").agg(F.array_sort(F.collect_set("child")).alias("children"))
    out = ingest.select("query_id", "step_id", "operator_id", F.size("parent_ids").alias("parent_count")).join(
        kids, ["query_id", "step_id", "operator_id"], "left"
    )
    return out.select(
        "query_id", "step_id", "operator_id",
        F.coalesce("children", F.array().cast("array<int>")).alias("children"),
        F.col("parent_count").cast("int"),
        (F.col("parent_count") > 1).alias("shared"),
    )


def object_name_canonical(ingest: DataFrame) -> DataFrame:
    names = ingest.select(F.col("table_name").alias("raw_name")).filter(F.col("raw_name").isNotNull()).distinct()
    return names.select("raw_name", canonical_name(F.col("raw_name")).alias("canonical"))


def operator_type_time_share(ingest: DataFrame, top: DataFrame) -> DataFrame:
    firsts = top.filter(F.col("rank") == 1).groupBy("operator_type").agg(F.count(F.lit(1)).alias("top_in_steps"))
    agg = ingest.groupBy("operator_type").agg(
        F.count(F.lit(1)).alias("operators"),
        F.countDistinct("query_id", "step_id").alias("steps"),
        F.avg(F.coalesce(F.col("overall_percentage"), F.lit(0.0)) * 100).alias("mean_percent"),
        F.sum("output_rows").alias("rows_out"),
    )
    return agg.join(firsts, "operator_type", "left").select(
        "operator_type", F.col("operators").cast("bigint"), F.col("steps").cast("bigint"), "mean_percent",
        F.coalesce("top_in_steps", F.lit(0)).cast("bigint").alias("top_in_steps"), F.col("rows_out").cast("bigint"),
    )


def profile_depth(profiles: Profiles) -> DataFrame:
    ok = profiles.verdicts.filter(F.col("reason").isNull()).select("profile_id")
    d = profiles.depths.join(ok, "profile_id", "left_semi")
    return d.select(F.col("profile_id").alias("query_id"), "step_id", "operator_id", "depth")
