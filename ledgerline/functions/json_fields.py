"""Typed access to fields of JSON record values.

Spark's ``from_json`` is lenient: it turns ``"3"`` into an int, a JSON number
into a string and rounds ``12.345`` to two decimals. The entity rules need
the JSON type of each field, so values are parsed once into a VARIANT and
each field is read with its JSON type alongside. All of this runs inside the
JVM as ordinary expressions; no Python touches a row.

A parsed variant reports numbers as ``BIGINT`` (integer literal),
``DECIMAL(p,s)`` (fraction, trailing zeros stripped, so ``s`` is the
smallest exact scale) or ``DOUBLE`` (exponent form or out of decimal range).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY

END_FIELD = "end_of_record_value"
WIDE_DECIMAL = "decimal(38,18)"


def parse_object(value: Column) -> Column:
    """Parse binary or text JSON into a VARIANT; null when it is not exactly one JSON object.

    The parser stops after the first value and ignores what follows. So the
    value is parsed as the only element of a list with another field behind it.
    Whatever follows the object breaks this frame: it is no valid JSON, or adds an
    element to the list, or hides the last field. Only text that closes the list
    itself can add fields, so these are counted where the value has such a bracket.
    """
    text = value.cast("string")
    framed = F.try_parse_json(F.concat(F.lit('{"value":['), text, F.lit(f'],"{END_FIELD}":1}}')))
    # Conditions that are all evaluated share one parse; a chain of ANDs would parse anew in each.
    found = F.struct(
        F.try_variant_get(framed, f"$.{END_FIELD}", "int").alias("end"),
        F.try_variant_get(framed, "$.value[1]", "variant").isNull().alias("single"),
        F.ltrim(text, F.lit(" \t\r\n")).startswith("{").alias("object"),
    )
    wanted = F.struct(F.lit(1).alias("end"), F.lit(True).alias("single"), F.lit(True).alias("object"))
    fields = F.when(F.contains(text, F.lit("]")), F.size(F.try_variant_get(framed, "$", "map<string,variant>"))).otherwise(2)
    whole = (found == wanted) & (fields == 2)
    return F.when(whole, F.variant_get(framed, "$.value[0]", "variant"))


def field(parsed: Column, name: str) -> Column:
    """The raw VARIANT of field ``name``; null when the field is absent."""
    return F.variant_get(parsed, f"$['{name}']", "variant")


def json_type(parsed: Column, name: str) -> Column:
    """JSON type of field ``name``: null if absent, ``VOID`` for JSON null,
    else ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``,
    ``OBJECT<...>`` or ``ARRAY<...>``."""
    return F.schema_of_variant(field(parsed, name))


def is_present(parsed: Column, name: str) -> Column:
    """Field exists and is not JSON null."""
    t = json_type(parsed, name)
    return t.isNotNull() & (t != F.lit("VOID"))


def string_field(parsed: Column, name: str) -> Column:
    """Field ``name`` when it is a JSON string, else null."""
    return F.when(json_type(parsed, name) == F.lit("STRING"), F.try_variant_get(parsed, f"$['{name}']", "string"))


def is_number(json_t: Column) -> Column:
    return json_t.isin("BIGINT", "DOUBLE", "FLOAT") | json_t.startswith("DECIMAL(")


def _decimal_scale(json_t: Column) -> Column:
    return F.regexp_extract(json_t, r"^DECIMAL\(\d+,(\d+)\)$", 1).cast("int")


def exact_money(parsed: Column, name: str) -> Column:
    """Field ``name`` as ``decimal(18,2)`` when it is a JSON number that is a
    whole number of cents with at most 16 integer digits; null otherwise.

    Nothing is ever rounded: a value that does not fit exactly is null.
    """
    t = json_type(parsed, name)
    wide = F.try_variant_get(parsed, f"$['{name}']", WIDE_DECIMAL)
    money = wide.try_cast(MONEY)
    exact = money.isNotNull() & (money.cast(WIDE_DECIMAL) == wide)
    # A decimal's reported scale is already minimal, so it settles exactness
    # even past the 18 digits that the wide cast keeps.
    fine_scale = t.startswith("DECIMAL(") & (_decimal_scale(t) > F.lit(2))
    return F.when(is_number(t) & exact & ~fine_scale, money)


def exact_int(parsed: Column, name: str) -> Column:
    """Field ``name`` when it is a JSON integer literal within int range."""
    t = json_type(parsed, name)
    return F.when(t == F.lit("BIGINT"), F.try_variant_get(parsed, f"$['{name}']", "int"))


def cents_to_amount(cents: Column) -> Column:
    """Integer cents as exact ``decimal(18,2)`` money (never a double)."""
    return (cents.cast("decimal(16,0)") / F.lit(100).cast("decimal(3,0)")).cast(MONEY)
