"""Lenient, type-aware reading of JSON text.

Values are parsed once into Spark's VARIANT type.  Each field is then checked
for its JSON type before it is read, so a number where a string is expected (or
the reverse) is told apart from a missing field, and text that is not JSON, is
truncated or is not an object never fails the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
DIGITS = r"^[0-9]+$"
SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def parse(text: Column) -> Column:
    """VARIANT of the text, or NULL when it is not valid JSON; of a repeated key the last value counts."""
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text.cast("string"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_object_text(text: Column, v: Column) -> Column:
    """Same as :func:`is_object` for the VARIANT ``v`` parsed from ``text``, but
    cheaper: valid JSON whose first non-blank character is ``{`` is an object."""
    return F.coalesce(v.isNotNull() & text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def raw(v: Column, key: str) -> Column:
    """The field as VARIANT; SQL NULL when absent, a variant null for JSON null."""
    return F.variant_get(v, _path(key), "variant")


def json_type(v: Column, key: str) -> Column:
    """Type name of a field (``STRING``, ``BIGINT``, ``VOID`` for null...)."""
    return F.schema_of_variant(raw(v, key))


def present(v: Column, key: str) -> Column:
    """True when the key exists, even with a JSON null value."""
    return raw(v, key).isNotNull()


def is_null_value(v: Column, key: str) -> Column:
    return json_type(v, key) == "VOID"


def string_field(v: Column, key: str) -> Column:
    """A JSON string field; NULL when missing or of another type."""
    return F.when(json_type(v, key) == "STRING",
                  F.variant_get(v, _path(key), "string"))


def int_field(v: Column, key: str) -> Column:
    """A JSON integer field as ``bigint``; NULL when missing or of another type."""
    return F.when(json_type(v, key).isin(*INTEGER_TYPES),
                  F.variant_get(v, _path(key), "bigint"))


def int_or_digits(v: Column, key: str, signed: bool = False) -> Column:
    """A JSON integer, or a string of (optionally signed) digits, as ``bigint``."""
    text = F.variant_get(v, _path(key), "string")
    pattern = SIGNED_DIGITS if signed else DIGITS
    from_text = F.when((json_type(v, key) == "STRING") & text.rlike(pattern),
                       text.try_cast("bigint"))
    return F.coalesce(int_field(v, key), from_text)


def is_int_or_digits(v: Column, key: str) -> Column:
    """True when the field is a JSON integer or a digit string that fits a long."""
    return int_or_digits(v, key).isNotNull()


def decode(df: DataFrame, text: Column, fields: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Parse ``text`` once and add one column per entry of ``fields``.

    Each entry maps a column name to a function of the parsed VARIANT.  The
    columns come out of a one-row generator, so a later filter on them stays
    above it instead of being pushed down and parsing the text again for every
    condition.
    """
    cols = df.columns
    parsed = df.withColumn("_v", parse(text))
    decoded = F.struct(*[f(F.col("_v")).alias(n) for n, f in fields.items()])
    return parsed.select(*cols, F.inline(F.array(decoded)))
