"""Strict reading of JSON objects carried as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark type -> JSON types it is read from, as ``schema_of_variant`` names them.
JSON_TYPES = {"string": "STRING", "boolean": "BOOLEAN", "bigint": "BIGINT", "int": "BIGINT",
              "float": "BIGINT|DOUBLE|DECIMAL.*"}


def with_json_object(df: DataFrame, text: str, name: str = "doc") -> DataFrame:
    """Adds ``name``: the column ``text`` as VARIANT when it is one complete JSON object, else NULL.

    Spark's parser stops after the first value. Therefore the text is parsed as
    the first item of a list that a hash of the text closes: anything else in the
    text breaks the list or moves the hash. Of members with
    equal names the last counts; Spark accepts such objects by a setting of the
    session, which this function turns on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), mark.cast("string"), F.lit("]")))
    # Catalyst moves filters below projections and would parse once more for
    # each, but it computes an exploded value once. The same holds for the check.
    parsed = df.select("*", F.explode(F.array(listed)).alias("__listed"))
    first = F.try_variant_get("__listed", "$[0]", "variant")
    whole = (F.try_variant_get("__listed", "$[1]", "bigint") == mark) & is_object(first)
    return parsed.select(*df.columns, F.explode(F.array(F.when(whole, first))).alias(name))


def is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def json_type(doc: Column, path: str) -> Column:
    """JSON type of the member at ``path``: NULL when absent, ``VOID`` when null."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def json_member(doc: Column, path: str, data_type: T.DataType) -> Column:
    """The member at ``path``; NULL when it is absent, null or of another JSON type."""
    if isinstance(data_type, T.StructType):
        members = [json_member(doc, f"{path}.{f.name}", f.dataType).alias(f.name) for f in data_type]
        return F.when(is_object(F.try_variant_get(doc, path, "variant")), F.struct(*members))
    name = data_type.simpleString()
    return F.when(json_type(doc, path).rlike(f"^({JSON_TYPES[name]})$"), F.try_variant_get(doc, path, name))


def digits_to_long(text: Column) -> Column:
    """A number written as digits as bigint; anything else NULL."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
