"""Saved query profiles, one JSON document each, as operator tables.

A document is an object with ``queryId`` and ``operators``, or the list of
operators alone. Operators carry the columns of the operator statistics in upper
case; lists and objects may be JSON values or text that holds JSON. Each document
is accepted or rejected as a whole, by rules of its own and then by those that
hold for every profile, and one that was saved twice counts as two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions import jsoncells as J
from riskfold.functions.names import is_uuid, normalize_query_id
from riskfold.operators.profile import RAW_COLUMNS, Profiles, decode_operators

LARGEST_ID = 2_147_483_647


def _whole_number(value: Column) -> Column:
    """A JSON integer from 0 to the largest id, else null; text that looks like a number is none."""
    number = F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    return F.when(number.between(0, LARGEST_ID), number).cast("int")


def _cell(value: Column) -> Column:
    """A field as the operator statistics hold it: JSON as text, and text as it is."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")).otherwise(F.to_json(value))


def _field(operator: Column, name: str) -> Column:
    return F.try_variant_get(operator, f"$.{name.upper()}", "variant")


def read_bodies(documents: DataFrame) -> DataFrame:
    """``document_id``, the normal ``query_id``, ``operators`` as variants, and ``reason`` if no operator can be judged."""
    body = J.decode(F.col("body"))
    parsed = documents.select("document_id", normalize_query_id(F.col("saved_query_id")).alias("query_id"), body.alias("body"))
    named = J.unwrapped(F.try_variant_get("body", "$.operators", "variant"))
    parsed = parsed.select(
        "document_id",
        "query_id",
        J.kind(F.col("body")).alias("kind"),
        normalize_query_id(F.try_variant_get("body", "$.queryId", "string")).alias("named_id"),
        F.when(J.kind(F.col("body")) == "ARRAY", F.col("body")).otherwise(named).alias("operators"),
    )
    operators = F.when(J.kind(F.col("operators")) == "ARRAY", F.try_variant_get("operators", "$", "array<variant>"))
    reason = (
        F.when(F.col("kind").isNull() | ~F.col("kind").isin("OBJECT", "ARRAY"), "unreadable")
        .when(~is_uuid(F.col("query_id")), "bad_saved_id")
        .when(F.col("named_id") != F.col("query_id"), "other_query")
        .when(F.coalesce(F.size("operators"), F.lit(0)) < 1, "no_operators")
    )
    return parsed.withColumn("operators", operators).select("document_id", "query_id", "operators", reason.alias("reason"))


class DocumentProfiles(Profiles):
    """The profiles of saved documents; a profile's id is that of its document."""

    def __init__(self, documents: DataFrame, work_dir: str | None = None):
        super().__init__(documents, work_dir)
        self.bodies = read_bodies(documents)

    @property
    def cells(self) -> DataFrame:
        """Operators of readable documents in the columns of the operator statistics."""

        def build() -> DataFrame:
            # A filter on the reason would be pushed down to the scan, with all parsing repeated inside it.
            readable = F.when(F.col("reason").isNull(), F.col("operators"))
            each = self.bodies.select("document_id", "query_id", F.posexplode_outer(readable).alias("place", "operator"))
            each = each.where("place is not null").withColumn("operator", J.unwrapped(F.col("operator")))
            same = normalize_query_id(F.try_variant_get("operator", "$.QUERY_ID", "string")) == F.col("query_id")
            columns = {"query_id": F.when(same, F.col("query_id")), "operator_type": F.try_variant_get("operator", "$.OPERATOR_TYPE", "string")}
            for name in RAW_COLUMNS:
                if name not in columns:
                    value = _field(F.col("operator"), name)
                    columns[name] = _whole_number(value) if name in ("step_id", "operator_id") else _cell(value)
            return each.select("document_id", *(columns[name].alias(name) for name in RAW_COLUMNS))

        return self._get("cells", build, written=True)

    @property
    def decoded(self) -> DataFrame:
        return self._get("decoded", lambda: decode_operators(self.cells, F.col("document_id").cast("string")), written=True)

    @property
    def judged(self) -> DataFrame:
        """``document_id``, ``query_id`` and the first rule that the document breaks, null if it is accepted."""

        def build() -> DataFrame:
            found = self.verdicts.select(F.col("profile_id").cast("long").alias("document_id"), F.col("reason").alias("broken"))
            both = self.bodies.select("document_id", "query_id", "reason").join(found, "document_id", "left")
            return both.select("document_id", "query_id", F.coalesce("reason", "broken").alias("reason"))

        return self._get("judged", build, written=True)

    @property
    def rejected_documents(self) -> DataFrame:
        """Rejected documents as they were saved, with their reason."""
        return self.stats.join(self.judged.where("reason is not null").select("document_id", "reason"), "document_id")

    @property
    def operators(self) -> DataFrame:
        """The operators of accepted documents."""
        ids = self.judged.where("reason is null").select("document_id", F.col("query_id").alias("saved"))
        found = self.ingest.withColumn("document_id", F.col("query_id").cast("long")).join(ids, "document_id")
        return found.select("document_id", F.col("saved").alias("query_id"), *self.ingest.columns[1:])
