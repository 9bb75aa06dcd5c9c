"""JSON message codecs (decode typed fields, encode keys and values).

Decoding parses each message once into a VARIANT with ``try_parse_json`` and
reads fields from it, so it runs inside the JVM and keeps the JSON type of
every field: a text ``"7"`` and a number ``7`` are told apart, which plain
``from_json`` cannot do.  Field names are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a message is rejected, in the order they are tested.
NULL_VALUE = "null_value"
NOT_OBJECT = "not_object"
BAD_COUNT = "bad_count"

_INT_TEXT = r"^-?[0-9]+\z"
# One pair of braces around all of a text, but for white space.
_ONE_PAIR = r"\A[ \t\r\n]*\{[^}]*\}[ \t\r\n]*\z"


def is_json_object(text: Column, v: Column) -> Column:
    """True when ``text``, parsed as ``v``, is one complete JSON object.

    The parser ignores what follows the first value.  Where the first closing
    brace ends the text, as in most messages, nothing can follow.  Other text
    is parsed again: if it is also valid as the only element of an array and
    as a field's value, it has nothing after it.
    """
    alone = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"v":', "}"))]
    return v.isNotNull() & (text.rlike(_ONE_PAIR) | (F.schema_of_variant(v).startswith("OBJECT") & alone[0] & alone[1]))


def decode_counted_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Decode ``{"SOURCE": s, "TOPIC": t, "COUNT": n}`` messages in ``value``.

    Adds ``SOURCE``, ``TOPIC`` (JSON strings, else null), ``COUNT`` (a JSON
    integer or digit text fitting 32 bits; null when missing or JSON null)
    and ``error``: null for a decoded message, else ``null_value``,
    ``not_object`` or ``bad_count``; the fields are null when ``error`` is set.
    Extra fields are ignored.

    The work is staged in separate projections (parse once, then pick the
    fields, then read their JSON types) so that the optimizer does not copy
    the parse into every output column.
    """
    keep = df.columns
    v = df.withColumn("_v", F.try_parse_json(F.col(value)))
    fields = v.select(
        *keep,
        is_json_object(F.col(value), F.col("_v")).alias("_obj"),
        *[F.try_variant_get("_v", f"$.{n}", "variant").alias(f"_{n}") for n in ("SOURCE", "TOPIC", "COUNT")])
    typed = fields.select(
        *keep, "_obj",
        *[F.schema_of_variant(f"_{n}").alias(f"_{n}_kind") for n in ("SOURCE", "TOPIC", "COUNT")],
        *[F.variant_get(f"_{n}", "$", "string").alias(f"_{n}_text") for n in ("SOURCE", "TOPIC", "COUNT")],
        F.try_variant_get("_COUNT", "$", "int").alias("_COUNT_int"),
        F.col("_COUNT").isNull().alias("_COUNT_missing"))
    count = (F.when(F.col("_COUNT_kind") == "BIGINT", F.col("_COUNT_int"))
              .when((F.col("_COUNT_kind") == "STRING") & F.col("_COUNT_text").rlike(_INT_TEXT),
                    F.col("_COUNT_text").try_cast("int")))
    absent = F.col("_COUNT_missing") | (F.col("_COUNT_kind") == "VOID")
    checked = typed.withColumn("_count", count).withColumn(
        "error",
        F.when(F.col(value).isNull(), F.lit(NULL_VALUE))
         .when(~F.col("_obj"), F.lit(NOT_OBJECT))
         .when(~absent & F.col("_count").isNull(), F.lit(BAD_COUNT)))
    ok = F.col("error").isNull()

    def text(n: str) -> Column:
        return F.when(ok & (F.col(f"_{n}_kind") == "STRING"), F.col(f"_{n}_text"))
    decoded = F.struct(text("SOURCE").alias("SOURCE"), text("TOPIC").alias("TOPIC"),
                       F.when(ok, F.col("_count")).alias("COUNT"), F.col("error"))
    # Emitting the fields through a generator keeps later filters on them
    # (such as ``error IS NULL``) above this step; pushed below, a filter
    # would repeat the whole decoding inside its condition.
    return checked.select(*keep, F.inline(F.array(decoded)))


def fail_on_error(error: Column, what: str = "message") -> Column:
    """Strict mode: raise on the first row whose ``error`` is set."""
    return F.when(error.isNotNull(),
                  F.raise_error(F.concat(F.lit(f"undecodable {what}: "), error)))


def to_json_keep_nulls(*cols: Column | str) -> Column:
    """Encode columns as one JSON object, writing null fields as ``null``.

    Field order follows the arguments, so equal keys give equal text and
    hash to the same partition of a keyed sink.
    """
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
