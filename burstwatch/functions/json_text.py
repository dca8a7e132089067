"""Reading untrusted JSON with ``from_json``, without its leniencies."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    left,
    lit,
    make_valid_utf8,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from burstwatch.functions.columns import as_column, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

_INTEGER = r"\A-?[0-9]+\z"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_MAYBE_NON_STRING = r'\A(?:[\[{"]|(?:true|false|-?[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?)\z)'
_STRING_MARKER = "s"
# Everything up to the next number outside a string, and that number.
_NEXT_NUMBER = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'
_NUMBER_MARKER = "n"
_MARKED_TOKEN = rf'"{_NUMBER_MARKER}([^"]*+)"|("){_STRING_MARKER}((?:[^"\\]++|\\.)*+")'
_MAYBE_FRACTIONAL = r'\A(?:[\[{"]|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?\z)'


def decode_utf8(payload: Column | str) -> Column:
    """Bytes as text, with one U+FFFD for each maximal invalid subpart."""
    return make_valid_utf8(as_column(payload).cast("string"))


def parse_long(text: Column) -> Column:
    """The value of an optional minus and digits, or null for other text or beyond 64 bits."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_object(text: Column | str, fields: str) -> Column:
    """An array with one struct of ``fields`` (DDL), or an empty array if the text doesn't fit.

    The text must be exactly one standard JSON object. A field declared as a string takes any
    value, as compact JSON text, in which a fraction has passed through a double. The parser refuses
    about a thousand levels of nesting, or digits in a number.
    """
    return _parse_single_value(as_column(text), f"struct<{fields}, seal: string>")


def preserve_number_literals(text: Column, values: dict[str, Column]) -> Column:
    """An array of the top-level fields that ``parse_object`` read as ``values``, without rounding.

    Only where a value may hold a fraction is the text parsed again, with its numbers in quotes.
    """

    def unmarked(value: Column) -> Column:
        is_scalar = left(value, lit(1)).isin(_STRING_MARKER, _NUMBER_MARKER)
        nested = regexp_replace(value, _MARKED_TOKEN, "$1$2$3")
        return when(is_scalar, substr(value, lit(2))).otherwise(nested)

    def second_look(parsed: Column) -> Column:
        return transform(
            array(*(parsed[_STRING_MARKER + name] for name in values)), unmarked
        )

    as_read = array(*values.values())
    marked = regexp_replace(
        _mark_strings(text), _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"'
    )
    exact = let(from_json(marked, _marked_fields_ddl(values)), second_look)
    in_doubt = exists(as_read, lambda value: value.rlike(_MAYBE_FRACTIONAL))
    return when(in_doubt, exact).otherwise(as_read)


def are_strings(text: Column, values: dict[str, Column]) -> Column:
    """Whether the top-level fields, which ``parse_object`` read as ``values``, are JSON strings.

    ``7`` and ``"7"`` read the same. The text is parsed a second time only for such values.
    """

    def check_marked(parsed: Column) -> Column:
        marked = array(*(parsed[_STRING_MARKER + name] for name in values))
        return forall(marked, lambda value: value.startswith(_STRING_MARKER))

    in_doubt = lit(False)
    for value in values.values():
        in_doubt |= value.rlike(_MAYBE_NON_STRING)
    second_look = let(
        from_json(_mark_strings(text), _marked_fields_ddl(values)), check_marked
    )
    return when(in_doubt, second_look).otherwise(True)


def infer_field_types(text: Column) -> Column:
    """An array of ``(field_name, json_kind)``, empty unless the text is one JSON object.

    Only top-level fields are listed, and of a repeated name the last counts.
    """

    def describe(fields: Column) -> Column:
        def is_last_of_its_name(entry: Column, index: Column) -> Column:
            later_names = F.slice(map_keys(fields), index + 2, size(fields))
            return ~array_contains(later_names, entry["key"])

        entries = map_entries(fields)
        has_repeats = size(array_distinct(map_keys(fields))) < size(fields)
        return transform(
            when(has_repeats, F.filter(entries, is_last_of_its_name)).otherwise(
                entries
            ),
            lambda entry: struct(
                substr(entry["key"], lit(len(_STRING_MARKER) + 1)).alias("field_name"),
                _infer_marked_type(entry["value"]).alias("json_kind"),
            ),
        )

    return flatten(
        transform(
            _parse_single_value(_mark_strings(text), "map<string, string>"), describe
        )
    )


def _parse_single_value(text: Column, data_type: str) -> Column:
    """Parse the text as the first of two array items, to notice anything that follows it.

    ``from_json`` stops at the end of the first value. The second item holds a hash of the text, so
    a text can't close the array early with a second item of its own.
    """
    seal = xxhash64(text).cast("string")
    sealed = concat(lit('{"items":['), text, lit(',{"seal":"'), seal, lit('"}]}'))
    # The parser reports bad text by exceptions, which cost far more than this test.
    sealed = when(text.contains("}"), sealed)
    parsed = from_json(
        sealed, f"items array<{data_type}>, unparsed string", _STRICT_JSON_OPTIONS
    )

    def is_intact(document: Column) -> Column:
        items = document["items"]
        return (
            document["unparsed"].isNull()
            & get(items, 0).isNotNull()
            & (get(items, 1)["seal"] == seal)
        )

    return transform(
        F.filter(array(parsed), is_intact), lambda document: document["items"][0]
    )


def _mark_strings(text: Column) -> Column:
    """Start every JSON string, field names included, with a letter that no other value has."""
    return regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1')


def _marked_fields_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"`{_STRING_MARKER}{name}` string" for name in names)


def _infer_marked_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
