"""JSON objects as string maps, and layered map merges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MAP = "map<string,string>"


# A text cut into quoted strings and what lies between them.
_SEGMENTS = r"""(?s)"(?:\\.|[^"\\])*+"|'(?:\\.|[^'\\])*+'|[^"']++|."""
# Follows a text when it is parsed, to tell that the text ended where it should.
_END_KEY = "end of the text"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, where `value` is computed a single time."""
    return F.transform(F.array(value), use)[0]


def _outside_strings(text: Column, change: Callable[[Column], Column]) -> Column:
    """The text with `change` applied everywhere but inside quoted strings."""
    parts = F.regexp_extract_all(text, F.lit(_SEGMENTS), F.lit(0))
    return F.array_join(F.transform(parts, lambda s: F.when(s.rlike("""^["']"""), s).otherwise(change(s))), "")


def _whole_object(text: Column, opts: dict[str, str]) -> Column:
    """The text's map, or null if the text is anything but one JSON object."""
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END_KEY}":""}}]')), f"array<{STRING_MAP}>", opts)
    return _once(listed, lambda x: F.when((F.size(x) == 2) & F.map_contains_key(F.get(x, F.lit(1)), _END_KEY), F.get(x, F.lit(0))))


def _last_of_each_key(keys: Column, values: Column) -> Column:
    entries = F.arrays_zip(keys.alias("key"), values.alias("value"))
    later = lambda e, k: F.array_contains(F.slice(keys, k + 2, F.size(keys)), e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, k: ~later(e, k)))


def json_object_map(text: Column, literals: bool = False) -> Column:
    """Top-level fields of a JSON object as text (strings unquoted, numbers as
    written, nested values as compact JSON); null when the whole text is not a
    JSON object. Of a repeated key the last value counts. With `literals`,
    Python's notation is understood too: single quotes, None, True and False."""
    opts = {"allowSingleQuotes": "true" if literals else "false", "mode": "PERMISSIVE"}
    if literals:
        words = lambda s: F.regexp_replace(F.regexp_replace(F.regexp_replace(s, r"\bNone\b", "null"), r"\bTrue\b", "true"), r"\bFalse\b", "false")
        text = F.when(text.rlike("None|True|False"), _outside_strings(text, words)).otherwise(text)
    # Parsing may rewrite fractions and exponents (1.50 as 1.5), so texts with
    # such numbers are parsed again with every number in quotes.
    quoted = _outside_strings(text, lambda s: F.regexp_replace(s, r"-?\d[\d.eE+-]*", '"$0"'))
    written = F.when(text.rlike(r"\d[.eE]|-0"), _whole_object(quoted, opts))

    def fields(both: Column) -> Column:
        keys, values, numbers = F.map_keys(both["plain"]), F.map_values(both["plain"]), F.map_values(both["written"])
        exact = F.zip_with(values, numbers, lambda v, n: F.when(v.rlike(r"^-?\d"), n).otherwise(v))
        values = F.when(both["written"].isNotNull(), exact).otherwise(values)
        repeated = F.size(F.array_distinct(keys)) < F.size(keys)
        return F.when(repeated, _last_of_each_key(keys, values)).when(both["plain"].isNotNull(), F.map_from_arrays(keys, values))

    return _once(F.struct(_whole_object(text, opts).alias("plain"), written.alias("written")), fields)


def overlay(base: Column, top: Column) -> Column:
    """Union of keys; for a key in both, `top` wins."""
    kept = F.map_filter(base, lambda k, v: ~F.map_contains_key(top, k))
    return F.map_concat(kept, top)


def fold_output(attrs: Column, output: Column, key: str = "standard_output") -> Column:
    """A script's printed output folded into a run's attributes: a JSON object's
    fields overlay the attributes; any other text is kept under `key`."""
    empty = F.create_map().cast(STRING_MAP)
    parsed = json_object_map(output)
    layer = F.when(parsed.isNotNull(), parsed).when(output.isNotNull(), F.create_map(F.lit(key), output)).otherwise(
        empty
    )
    return overlay(F.coalesce(attrs, empty), layer)
