"""Annotated export: JSON error labels and record versions.

A record may arrive in several versions (same record_id, later updated_at).
The current table keeps the latest version per record, chosen with
``max_by`` in a partially aggregated ``groupBy`` so even a record with very
many versions collapses map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.text import col_of, strip_ws

# Keys looked up in the first analysis object, in priority order.
ERROR_TYPE_KEYS = ["error_type", "error", "pattern", "type"]


def _truthy(v: Column) -> Column:
    """Python truthiness of a JSON value held in a VARIANT."""
    t = F.schema_of_variant(v)
    as_text = F.to_json(v)
    return (F.when(v.isNull(), F.lit(False))
            .when(t == F.lit("VOID"), F.lit(False))
            .when(t == F.lit("BOOLEAN"), as_text == F.lit("true"))
            .when(t == F.lit("STRING"), F.length(F.variant_get(v, "$", "string")) > 0)
            .when(t.startswith("ARRAY"), as_text != F.lit("[]"))
            .when(t.startswith("OBJECT"), as_text != F.lit("{}"))
            .otherwise(F.try_variant_get(v, "$", "double") != F.lit(0.0)))


def _as_text(v: Column) -> Column:
    """Strings as their text, other JSON values as their JSON text."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string")).otherwise(F.to_json(v))


def _label(is_object: Column, value_of) -> Column:
    """First truthy value among the error keys of an object, else 'unknown'."""
    label = F.when(~is_object, F.lit("unknown"))
    for key in ERROR_TYPE_KEYS:
        label = label.when(_truthy(value_of(key)), _as_text(value_of(key)))
    return label.otherwise(F.lit("unknown"))


def error_type_of(analysis) -> Column:
    """Error label of an analysis JSON text.

    When the text parses to a list whose first element is an object, the
    first truthy value of error_type, error, pattern, type (strings as they
    are, other values as JSON text); 'unknown' in every other case: bad JSON,
    empty text, null, a bare object, an empty list, a list of non-objects or
    no truthy field.  Of a repeated key the last value counts.
    """
    # parsers ignore what follows a complete value, so the text is put inside
    # a list and inside an object: no text that goes on after its value fits both
    in_list = F.concat(F.lit("["), col_of(analysis), F.lit("]"))
    in_object = F.concat(F.lit('{"v":'), col_of(analysis), F.lit("}"))
    v = F.try_parse_json(in_object)
    first = F.try_variant_get(v, "$.v[0]", "variant")
    is_object = F.coalesce(F.schema_of_variant(first).startswith("OBJECT"), F.lit(False))
    # variants refuse objects that repeat a key, which typed objects accept
    objects = "array<struct<" + ",".join(f"{key}:variant" for key in ERROR_TYPE_KEYS) + ">>"
    typed = F.get(F.from_json(in_object, f"struct<v:{objects}>")["v"], F.lit(0))
    repeated = F.from_json(in_list, f"array<{objects}>").isNotNull() & typed.isNotNull()
    return (F.when(v.isNotNull() & F.try_parse_json(in_list).isNotNull(),
                   _label(is_object, lambda key: F.try_variant_get(v, f"$.v[0].{key}", "variant")))
            .otherwise(_label(F.coalesce(repeated, F.lit(False)), lambda key: typed[key])))


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per record_id: its version with the latest updated_at."""
    cols = [c for c in records.columns if c != "record_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("updated_at"))
    return records.groupBy("record_id").agg(latest.alias("v")).select("record_id", "v.*")


def labelled_pairs(records: DataFrame) -> DataFrame:
    """Current labelled pairs: latest version per record, rows with a null side
    dropped, sides stripped of Unicode whitespace, error type from analysis."""
    cur = latest_versions(records)
    return cur.where(F.col("input_text").isNotNull() & F.col("corrected_text").isNotNull()).select(
        "record_id", "source_id", "split",
        strip_ws("corrected_text").alias("clean_sentence"),
        strip_ws("input_text").alias("dyslexic_sentence"),
        error_type_of("analysis").alias("error_type"),
        "updated_at",
    )
