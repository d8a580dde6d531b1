"""Column expressions for message payloads.

All of them are Spark built-ins, so they run inside the JVM next to the scan;
no Python code touches a payload.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reasons a payload is not a JSON object, in the order they are tested.
NULL_VALUE = "null_value"
EMPTY = "empty"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"

# What JSON takes for white space.
BLANKS = " \t\r\n"


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value="value") -> Column:
    """Message bytes read as UTF-8; invalid byte sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(as_column(value).cast("string"))


def instant(value: Column) -> Column:
    """A JSON value as a timestamp: text with a date, or a number of epoch seconds; anything else is NULL.

    Text without a date is refused, since it would be read as a time of the current day.
    """
    text = F.try_variant_get(value, "$", "string")
    return F.when(~text.rlike(r"^\s*(T|\d{1,2}:)"), F.try_variant_get(value, "$", "timestamp"))


def decode_json(text, schema: T.StructType) -> Column:
    """Parse JSON text into a struct under a declared schema, permissively.

    NULL or empty text gives NULL; text that is not one JSON object, or has
    something after it, gives a struct of NULLs; a field whose value does not
    fit its type is NULL on its own; extra keys are ignored and keys match
    case-sensitively.  Numbers and arrays read into string fields keep their
    compact JSON text.  Zoneless timestamps are read in the session zone (UTC
    in every job), zoned ones are converted, and a JSON number is epoch
    seconds, with its fraction.
    """
    t = as_column(text)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    is_time = {f.name: isinstance(f.dataType, T.TimestampType) for f in schema}
    read_as = T.StructType([T.StructField(f.name, T.VariantType() if is_time[f.name] else f.dataType) for f in schema])
    nothing = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])

    def only(found: Column) -> Column:
        record = F.get(found, 0)
        fields = [(instant(record[c]) if time else record[c]).alias(c) for c, time in is_time.items()]
        return F.when(F.size(found) == 1, F.struct(*fields)).otherwise(nothing)

    # read as the elements of an array, so that text after the object shows; the lambda keeps it to one parse
    found = F.from_json(F.concat(F.lit("["), t, F.lit("]")), T.ArrayType(read_as), strict)
    return F.when(t != "", F.get(F.transform(F.array(found), only), 0))


def unread_payload(text, record: Column, schema: T.StructType) -> Column:
    """The text itself where it is no JSON object or holds a value that ``record`` could not take; else NULL.

    ``record`` is what ``decode_json`` made of the text.  A value of JSON null
    counts as read.
    """
    t = as_column(text)
    sent = F.from_json(t, T.StructType([T.StructField(f.name, T.VariantType()) for f in schema]), {"allowSingleQuotes": "false"})
    lost = lambda found: [found[f.name].isNotNull() & ~F.is_variant_null(found[f.name]) & record[f.name].isNull() for f in schema]
    any_lost = F.get(F.transform(F.array(sent), lambda found: F.coalesce(reduce(Column.__or__, lost(found)), F.lit(True))), 0)
    return F.when((t != "") & (payload_problem(t).isNotNull() | any_lost), t)


def payload_problem(text) -> Column:
    """Why a payload text is not a JSON object, or NULL when it is one.

    Read as the only element of an array, the text must be one value with
    nothing after it; an object may repeat a key.
    """
    t = as_column(text)
    values = F.json_array_length(F.concat(F.lit("["), t, F.lit("]")))
    first = F.substring(F.regexp_replace(t, r"^\s+", ""), 1, 1)
    return (
        F.when(t.isNull(), F.lit(NULL_VALUE))
        .when(F.trim(t, F.lit(BLANKS)) == "", F.lit(EMPTY))
        .when(F.coalesce(values, F.lit(0)) != 1, F.lit(INVALID_JSON))
        .when(first != "{", F.lit(NOT_OBJECT))
    )


def is_object(text) -> Column:
    return payload_problem(text).isNull()


LOCATION_PAIR = T.ArrayType(T.DoubleType())


def location_pair(location_text) -> Column:
    """``struct(latitude, longitude)`` when the text is a JSON array of exactly two numbers, else NULL."""
    arr = F.from_json(as_column(location_text), LOCATION_PAIR)
    ok = (
        F.startswith(F.ltrim(as_column(location_text)), F.lit("["))
        & (F.size(arr) == 2)
        & arr[0].isNotNull()
        & arr[1].isNotNull()
    )
    return F.when(ok, F.struct(arr[0].alias("latitude"), arr[1].alias("longitude")))


def title_type(col) -> Column:
    """Incident type trimmed, first letter upper-case and the rest lower-case."""
    t = F.trim(as_column(col))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def vehicle_name(col) -> Column:
    """A device id without white space around it and in upper-case; NULL when nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(as_column(col), r"(?U)^\s+|\s+$", "")), F.lit(""))


def is_incident(col) -> Column:
    """True for a real incident type: not NULL and not the string None in any case or padding."""
    return as_column(col).isNotNull() & (F.lower(F.trim(as_column(col))) != "none")


def epoch_seconds(ts) -> Column:
    """An instant as fractional epoch seconds, exact to the microsecond."""
    return F.unix_micros(as_column(ts)) / F.lit(1_000_000.0)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))) / F.lit(1_000_000.0)
