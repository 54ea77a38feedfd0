"""Strict JSON parsing.

Fields are parsed as variants, which preserve their JSON type, so each can be validated independently: ``"8"`` is
not coerced to a number, and one invalid field does not affect the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT_TYPE = "map<string,variant>"
_ARRAY_TYPE = "array<variant>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_object(text: Column, paths: Sequence[str] | None = None) -> Column:
    """Parse ``text`` into its fields, returning null unless it is exactly one valid JSON object.

    The result is a map of all fields, or a struct of those at the given dotted paths, which is much faster because
    the rest is only checked for syntax. A field is SQL null only if absent: a JSON null is still a value.

    For duplicate keys, the last value is used. Variants accept duplicate keys only if
    ``spark.sql.variant.allowDuplicateKeys`` is set, so the map form requires that setting for such input. The struct
    form does not, as it falls back to parsing each path separately.
    """
    if paths is None:
        return F.get(_parse_single_value(text, _OBJECT_TYPE), 0)

    def build_struct(values: Sequence[Column]) -> Column:
        value_path_pairs = zip(values, paths, strict=True)
        return F.struct(
            F.lit(True).alias("_is_object"),
            *(value.alias(path) for value, path in value_path_pairs),
        )

    fields_ddl = ", ".join(
        f"{name}: variant"
        for name in sorted({"_mark", *(path.split(".")[0] for path in paths)})
    )
    single_pass_result = F.transform(
        _parse_single_value(text, f"struct<{fields_ddl}>"),
        lambda root: build_struct([_get_nested_value(root, path) for path in paths]),
    )
    is_valid = F.size(_parse_single_value(text, "struct<_mark: variant>")) == 1
    return F.coalesce(
        F.get(single_pass_result, 0),
        F.when(is_valid, build_struct([_parse_at_path(text, path) for path in paths])),
    )


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return value.try_cast(_ARRAY_TYPE)


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings and booleans."""
    # A direct cast would coerce strings and booleans. Once serialised to JSON, only numbers can be cast.
    return F.to_json(value).try_cast("double")


def as_text(value: Column) -> Column:
    """Return a decoded JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_type(value: Column) -> Column:
    """Return the JSON type name: object, array, string, boolean, null or number."""
    scalar_types = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    return (
        F.when(value.try_cast(_OBJECT_TYPE).isNotNull(), "object")
        .when(as_array(value).isNotNull(), "array")
        .otherwise(
            F.coalesce(scalar_types[F.schema_of_variant(value)], F.lit("number"))
        )
    )


def member_types(fields: Column, max_depth: Column) -> Column:
    """Return the distinct ``(path, json_type)`` pairs in a map of fields, including those of nested objects.

    Objects are traversed breadth-first; ``max_depth`` can be any upper bound on the nesting depth.
    """

    def build_nodes(parent_path: Column, children: Column) -> Column:
        return F.transform(
            F.map_entries(children),
            lambda child: F.struct(
                F.concat_ws(".", parent_path, child["key"]).alias("path"),
                json_type(child["value"]).alias("json_type"),
                child["value"].alias("value"),
            ),
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        objects = F.filter(
            F.element_at(levels, -1), lambda node: node["json_type"] == "object"
        )
        child_nodes = F.transform(
            objects,
            lambda node: build_nodes(
                node["path"], node["value"].try_cast(_OBJECT_TYPE)
            ),
        )
        return F.concat(levels, F.array(F.flatten(child_nodes)))

    top_level = F.array(build_nodes(F.lit(None), fields))
    all_nodes = F.flatten(
        F.aggregate(F.array_repeat(F.lit(0), max_depth), top_level, append_next_level)
    )
    return F.array_distinct(
        F.transform(all_nodes, lambda node: node.dropFields("value"))
    )


def _get_nested_value(root: Column, path: str) -> Column:
    name, _, subpath = path.partition(".")
    return (
        F.try_variant_get(root[name], f"$.{subpath}", "variant")
        if subpath
        else root[name]
    )


def _parse_at_path(text: Column, path: str) -> Column:
    """Parse the value at ``path``. A value that contains duplicate keys is returned as an empty object."""
    names = path.split(".")

    def parse_as(data_type: str) -> Column:
        schema = reduce(
            lambda inner, name: f"struct<{name}: {inner}>", reversed(names), data_type
        )
        return reduce(getitem, names, F.from_json(text, schema))

    return F.coalesce(
        parse_as("variant"),
        F.when(parse_as("string").isNotNull(), F.parse_json(F.lit("{}"))),
    )


def _parse_single_value(text: Column, element_type: str) -> Column:
    """Parse ``text`` into a one-element array, or an empty array unless it is exactly one ``element_type`` value."""
    # Spark stops parsing after the first value. Wrap the text in an array between two hash-based sentinels that
    # the input cannot predict, so any trailing content causes a syntax error or displaces the closing sentinel.
    digest = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"_mark": '), digest, F.lit("}"))
    wrapped = F.concat(
        F.lit('{"values": ['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(
        wrapped, f"values array<{element_type}>, error string", _STRICT_JSON_OPTIONS
    )

    def is_single_value(result: Column) -> Column:
        first, last = (
            F.to_json(F.get(result["values"], index)["_mark"]) for index in (0, 2)
        )
        return (
            result["error"].isNull()
            & (first == digest)
            & (last == digest)
            & F.get(result["values"], 1).isNotNull()
        )

    return F.transform(
        F.filter(F.array(parsed), is_single_value), lambda result: result["values"][1]
    )
