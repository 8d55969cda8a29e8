"""Strict JSON message parsing as Spark column expressions.

A message is usable only when its text is exactly one JSON object: double-quoted
names and strings, no trailing text, no second value, no wrapping array. A key
that repeats keeps its last value. Declared fields are typed strictly: a number
field holding text, a string field holding a number, or an integer field holding
a fraction is null, and the message itself stays usable.

Spark's JSON readers are each lenient somewhere, so the rule combines three
built-ins that all run inside the JVM:

* ``from_json`` with strict options parses the fields (last key wins) and marks
  a syntax error in a corrupt-record column. String fields are parsed as
  VARIANT so their JSON type can be checked and so an absent key (SQL null) can
  be told apart from an explicit ``null`` (a variant null).
* ``json_array_length`` over the text wrapped as ``[text]`` and ``[text,0]``
  proves the text holds exactly one value: trailing junk or a second value
  breaks one of the two counts.
* Type errors in one field leave the others parsed; only a syntax error or a
  non-object clears every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAD_RECORD = "_bad_record"

#: Reader options for strict JSON. Non-numeric literals (NaN, Infinity) parse,
#: as in the producers' own JSON library; required numbers reject them later.
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": BAD_RECORD,
}


def single_value(raw: Column) -> Column:
    """True when the text is exactly one JSON value; never null.

    Wrapping the text as ``[text]`` must give one element and as ``[text,0]``
    two. If the text closed the outer bracket early, both counts would stop at
    the same place, so they could not be 1 and 2 at once.
    """
    one = F.json_array_length(F.concat(F.lit("["), raw, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), raw, F.lit(",0]")))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))


def parse_schema(fields: list[tuple[str, T.DataType]], presence: list[str] = ()) -> T.StructType:
    """The struct used to parse a body: strings as VARIANT, plus presence probes."""
    out = []
    for name, dtype in fields:
        out.append(T.StructField(name, T.VariantType() if isinstance(dtype, T.StringType) else dtype))
    for name in presence:
        if name not in dict(fields):
            out.append(T.StructField(name, T.VariantType()))
    out.append(T.StructField(BAD_RECORD, T.StringType()))
    return T.StructType(out)


def variant_string(v: Column) -> Column:
    """The text of a variant holding a JSON string; null for any other type."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def with_parsed_body(df: DataFrame, fields: list[tuple[str, T.DataType]], presence: list[str] = (),
                     raw: str = "raw", out: str = "body") -> DataFrame:
    """Add a struct column ``out`` holding the parsed message body.

    The struct has one field per declared field, ``<name>__present`` booleans for
    each name in ``presence`` (true when the key exists, even with a null value),
    and ``__object``: true when the text is exactly one strictly valid object.

    The text is parsed exactly once per row. The parse is the output of a
    one-element ``inline`` generator: filters on the parsed fields cannot be
    pushed below a generator, so the optimizer never copies the parse into a
    pushed-down filter or into each field extraction.
    """
    schema = parse_schema(fields, presence)
    once = F.array(F.struct(F.from_json(F.col(raw), schema, STRICT_OPTIONS).alias("_j"),
                            single_value(F.col(raw)).alias("_one")))
    step = df.select("*", F.inline(once))
    parsed = F.col("_j")
    field_names = dict(fields)
    typed = []
    for name, dtype in fields:
        col = parsed[name]
        typed.append((variant_string(col) if isinstance(dtype, T.StringType) else col).alias(name))
    # A value that VARIANT cannot hold, such as an object with a repeated key, is null; the key is there all the same.
    # The text is read again for its keys only where the name, or an escape that may spell it, occurs at all.
    def has_key(name: str) -> Column:
        named = F.col(raw).contains(name) | F.col(raw).contains("\\")
        return F.coalesce(F.when(named, F.array_contains(F.json_object_keys(F.col(raw)), name)), F.lit(False))

    flags = [(parsed[name].isNotNull() | has_key(name)).alias(f"{name}__present") for name in presence]
    # A syntax error or a non-object clears every field; a type error clears only
    # its own field. When the first parse reports a problem and nothing parsed,
    # a second parse with no typed fields (so no type can fail) tells the two
    # apart. It runs only for those rare rows.
    any_field = F.lit(False)
    for name, _ in fields:
        any_field = any_field | parsed[name].isNotNull()
    for name in presence:
        if name not in field_names:
            any_field = any_field | parsed[name].isNotNull()
    loose = F.from_json(F.col(raw), T.StructType([T.StructField(BAD_RECORD, T.StringType())]), STRICT_OPTIONS)
    syntax_ok = (
        F.when(parsed.isNull(), F.lit(False))
        .when(parsed[BAD_RECORD].isNull(), F.lit(True))
        .when(any_field, F.lit(True))
        .otherwise(loose.isNotNull() & loose[BAD_RECORD].isNull())
    )
    is_object = F.col("_one") & syntax_ok
    return step.withColumn(out, F.struct(*typed, *flags, is_object.alias("__object"))).drop("_j", "_one")


def finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite; never null."""
    return F.coalesce(~(F.isnan(c) | (F.abs(c) == F.lit(float("inf")))), F.lit(False))
