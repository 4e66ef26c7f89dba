"""Strict JSON reading as native column expressions.

Model answers and topic messages are untrusted text. A document counts only when,
trimmed of white space, it is exactly one JSON object: no trailing text, NaN or
repeated key. ``try_parse_json`` already rejects NaN and repeated keys but
accepts trailing text, so the text is parsed inside a two-item array whose
second item is an end marker; anything after the object breaks the array.

Fields are then read from the Variant by their JSON type, so that ``"0.9"`` is a
string and not a number, JSON ``null`` differs from an absent key, and no value
is coerced behind the caller's back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions.text import strip_space

_END = "\u0000end-of-document"
_END_JSON = '"\\u0000end-of-document"'


def _path(keys: tuple[str, ...] | str) -> str:
    if isinstance(keys, str):
        keys = (keys,)
    return "$" + "".join(f"['{k}']" for k in keys)


def _wrap(raw: Column) -> tuple[Column, Column]:
    text = strip_space(raw)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _END_JSON + "]")))
    return wrapped, text.startswith("{")


def _ends(wrapped: Column) -> Column:
    """True when nothing stands between the first item and the end marker, nor after it."""
    return (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END)) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()


def _unwrap(wrapped: Column, is_object: Column) -> Column:
    return F.when(is_object & _ends(wrapped), F.try_variant_get(wrapped, "$[0]", "variant"))


def json_object(raw: Column) -> Column:
    """Variant of ``raw`` when, trimmed, it is exactly one JSON object; else null.

    Prefer ``with_parsed`` to add it to a frame: used inline, the parse may be
    repeated for every use.
    """
    wrapped, is_object = _wrap(raw)
    return _unwrap(wrapped, is_object)


def with_parsed(df: DataFrame, name: str, raw: Column) -> DataFrame:
    """Add column ``name``: ``raw`` parsed by ``json_object``, parsed exactly once per row.

    The parse sits in a one-row generator. Catalyst would otherwise push a filter
    on any field of the document below the projection that parses it and inline
    the parse into the filter once per use; predicates on generator output
    stay above the generator.
    """
    wrapped, is_object = _wrap(raw)
    tmp_w, tmp_o = f"__{name}_wrapped", f"__{name}_object"
    parsed = df.select("*", F.inline(F.array(F.struct(wrapped.alias(tmp_w), is_object.alias(tmp_o)))))
    return parsed.withColumn(name, _unwrap(F.col(tmp_w), F.col(tmp_o))).drop(tmp_w, tmp_o)


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are computed exactly once per row, however often they are used (see ``with_parsed``)."""
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def with_fields(df: DataFrame, name: str, raw: Column, fields: Sequence[str]) -> DataFrame:
    """Add column ``name``: a struct with the Variants of these top-level ``fields`` of the object ``raw``; null when ``json_object`` is.

    All fields are read in one pass over the document, which is not copied. Use it where the fields are known.
    """
    wrapped = F.col(f"__{name}_wrapped")
    parsed = with_columns_once(df, {f"__{name}_wrapped": _wrap(raw)[0]})
    struct = ", ".join(f"`{f}`: variant" for f in fields)
    # Anything but an object gives no struct.
    found = F.when(_ends(wrapped), F.try_variant_get(wrapped, "$[0]", f"struct<{struct}>"))
    return with_columns_once(parsed, {name: found}).drop(f"__{name}_wrapped")


def field(v: Column, keys: tuple[str, ...] | str) -> Column:
    """The Variant at a key path; SQL null when a step is absent or not an object."""
    return F.try_variant_get(v, _path(keys), "variant")


def json_type(v: Column) -> Column:
    """Type name of a Variant: STRING, BOOLEAN, BIGINT, DECIMAL(p,s), DOUBLE, VOID (JSON null),
    OBJECT<...> or ARRAY<...>; null when the Variant itself is null (absent)."""
    return F.schema_of_variant(v)


def is_number(t: Column) -> Column:
    """True for JSON numbers (booleans excluded)."""
    return (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL") | (t == "INT")


def as_text(v: Column) -> Column:
    """A JSON string verbatim; null for any other value."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_number(v: Column) -> Column:
    """A non-boolean JSON number as a double; null for any other value."""
    return F.when(is_number(json_type(v)), F.try_variant_get(v, "$", "double"))


def as_boolean(v: Column) -> Column:
    """A JSON boolean; null for any other value."""
    return F.when(json_type(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def as_labels(v: Column, raw: Column, name: str) -> Column:
    """The JSON array ``v``, field ``name`` of the object ``raw``, as strings in order: strings verbatim, other values
    by their JSON spelling, null items dropped. Null when the value is absent or not an array.

    A Variant does not keep the spelling of fractions (1.0 becomes 1), so the rare list with such a number is read from the text again.
    """
    items = F.try_variant_get(v, "$", "array<variant>")
    text = F.from_json(strip_space(raw), f"`{name}` array<string>")[name]
    fraction = lambda t: is_number(t) & (t != "BIGINT")
    spelled = F.transform(
        items,
        lambda e, i: F.when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string"))
        .when(F.schema_of_variant(e) == "VOID", F.lit(None).cast("string"))
        .when(fraction(F.schema_of_variant(e)), F.coalesce(F.get(text, i), F.to_json(e)))
        .otherwise(F.to_json(e)),
    )
    # Most lists hold only strings, which need no look at each item.
    plain = F.when(json_type(v) == "ARRAY<STRING>", F.try_variant_get(v, "$", "array<string>"))
    return F.coalesce(F.array_compact(plain), F.filter(spelled, lambda s: s.isNotNull()))


def sorted_keys(v: Column) -> Column:
    """Top-level keys of a JSON object, ascending; null when ``v`` is null."""
    return F.when(v.isNotNull(), F.array_sort(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))))
