"""Strict parsing of JSON text with an unknown schema.

`from_json` alone is too lenient: it ignores trailing content after the first value, and it returns
the same text for an object and for a string containing that serialized object. The variant type
distinguishes the two but rejects duplicate keys, which do occur in scraped pages.
"""

import json
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def _end_sentinel(text: Column) -> Column:
    """Return a sentinel that parses as the second element only if the text is one complete value."""
    return F.xxhash64(text).cast("string")


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type, or false for null input."""
    sentinel = _end_sentinel(text)
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.slice(
        F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS), 2, 2
    ).eqNullSafe(F.array(sentinel))


def json_shape(text: Column) -> Column:
    """Classify JSON text as `missing`, `invalid`, `array`, `object` or `scalar`."""
    return (
        F.when(text.isNull(), "missing")
        .when(~is_json(text), "invalid")
        .when(text.rlike(r"\A\s*\["), "array")
        .when(text.rlike(r"\A\s*\{"), "object")
        .otherwise("scalar")
    )


def json_array(text: Column) -> Column:
    """Parse a JSON array into text elements, decoding strings. Return null for non-arrays."""
    sentinel = _end_sentinel(text)
    wrapped = F.concat(F.lit("["), text, F.lit(",["), sentinel, F.lit("]]"))
    # Filter a single-element array so that the validity check and the result share one parse.
    validated = F.filter(
        F.array(F.from_json(wrapped, "array<array<string>>", STRICT_JSON_OPTIONS)),
        lambda parsed: F.slice(parsed, 2, 2) == F.array(F.array(sentinel)),
    )
    return F.get(F.get(validated, 0), 0)


def json_quote(text: Column) -> Column:
    """Encode the text as a JSON string literal."""
    return F.regexp_replace(F.to_json(F.array(text)), r"\A\[|\]\z", "")


def json_string(value: Column) -> Column:
    """Decode a JSON string literal. Return null for any other JSON value."""
    return F.when(
        value.startswith('"'), F.get(json_array(json_list(F.array(value))), 0)
    )


def json_list(elements: Column) -> Column:
    """Serialize the output of `json_elements` as a JSON array. Return null for null input."""
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))


def _blank_string_values(text: Column) -> Column:
    """Replace every string value in the document with an empty string, preserving the keys."""
    return F.regexp_replace(
        text, rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}"', "$1$2$2"
    )


def _as_json(value: Column, emptied: Column) -> Column:
    return F.when(emptied == "", json_quote(value)).otherwise(
        F.coalesce(value, F.lit("null"))
    )


def json_elements(text: Column) -> Column:
    """Parse a JSON array, keeping each element as JSON text. Return null for non-arrays."""
    return F.zip_with(
        json_array(text), json_array(_blank_string_values(text)), _as_json
    )


def json_objects(text: Column) -> Column:
    """Parse a JSON array so that an element starts with a brace if and only if it is an object."""
    may_be_ambiguous = text.contains('"{') | text.contains(r'"\u007')
    return F.when(may_be_ambiguous, json_elements(text)).otherwise(json_array(text))


def json_entries(text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to JSON text. Return null for non-objects.

    For duplicate keys, the last value is kept.
    """

    def parse_entries(document: Column) -> Column:
        return F.map_entries(
            F.from_json(document, "map<string,string>", STRICT_JSON_OPTIONS)
        )

    def upsert_entry(acc: Column, entry: Column) -> Column:
        other_entries = F.map_filter(acc, lambda key, _: key != entry["key"])
        return F.map_concat(other_entries, F.create_map(entry["key"], entry["value"]))

    encoded_entries = F.zip_with(
        parse_entries(text),
        parse_entries(_blank_string_values(text)),
        lambda entry, emptied: entry.withField(
            "value", _as_json(entry["value"], emptied["value"])
        ),
    )
    empty_map = F.create_map().cast("map<string,string>")
    return F.when(
        json_shape(text) == "object",
        F.aggregate(encoded_entries, empty_map, upsert_entry),
    )


def json_object(entries: Column) -> Column:
    """Serialize the output of `json_entries` as a JSON object. Return null for null input."""
    pairs = F.transform(
        F.map_entries(entries),
        lambda entry: F.concat(json_quote(entry["key"]), F.lit(":"), entry["value"]),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def json_contains(text: Column, pattern: object) -> Column:
    """Return whether JSON text contains `pattern`, or false if the text is invalid.

    `pattern` is a Python value as returned by `json.loads`. Containment is recursive: an object
    must have every key of the pattern, with a value that contains the pattern's value. An array
    must contain each pattern element in one of its own elements. A scalar contains only an equal
    scalar of the same type. Integers of up to 38 digits are compared exactly, and other numbers
    as doubles.
    """
    canonical = F.when(is_json(text), json_elements(json_list(F.array(text))))
    return _any_contains(canonical, pattern).eqNullSafe(True)


def _any_contains(values: Column, pattern: object) -> Column:
    return F.exists(values, lambda value: _contains(value, pattern))


def _contains(value: Column, pattern: object) -> Column:
    def contains_all_subpatterns(parsed: Column) -> Column:
        if isinstance(pattern, dict):
            conditions = (
                _any_contains(F.array(parsed[key]), subpattern)
                for key, subpattern in pattern.items()
            )
        else:
            conditions = (_any_contains(parsed, subpattern) for subpattern in pattern)
        return reduce(and_, conditions, parsed.isNotNull())

    # Apply `exists` to a single-element array so that all subpatterns share one parse.
    match pattern:
        case dict():
            return F.exists(F.array(json_entries(value)), contains_all_subpatterns)
        case list():
            return F.exists(F.array(json_elements(value)), contains_all_subpatterns)
        case str():
            return value == json_quote(F.lit(pattern))
        case bool() | None:
            return value == json.dumps(pattern)
    number = F.lit(json.dumps(pattern))
    decimals_equal = value.try_cast("decimal(38)").eqNullSafe(
        number.try_cast("decimal(38)")
    )
    return (value.try_cast("double") == number.cast("double")) & decimals_equal
