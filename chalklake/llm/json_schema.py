"""Validation of JSON values against JSON schemas, both held in variant columns, with built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    format_string,
    left,
    lit,
    map_entries,
    map_keys,
    parse_json,
    regexp_count,
    sequence,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
    zeroifnull,
)

from chalklake.llm.expressions import let


def violations(value: Column, schema: Column) -> Column:
    """What is wrong with a value, as an array of texts like `$.city: required`.

    Understands `type`, `enum`, `const`, inclusive and exclusive bounds on numbers, bounds on the length of texts
    and arrays, `required`, `properties`, `additionalProperties`, `items`, `allOf` and `anyOf`, at any depth.
    Other keywords are ignored, as is a null schema.

    Of the branches of an `anyOf`, the one that admits the value's type is applied. With none the value is
    `not allowed`, and with several it passes, so that a valid value is never reported.
    """

    def descend(state: Column, _: Column) -> Column:
        found = concat(state.found, flatten(transform(state.level, _node_violations)))
        return struct(
            flatten(transform(state.level, _children)).alias("level"),
            found.alias("found"),
        )

    # A schema has no more levels than objects, and one more where the last is `false`.
    levels = sequence(lit(0), zeroifnull(regexp_count(to_json(schema), lit(r"\{"))))
    start = struct(
        array(_node(lit("$"), value, schema)).alias("level"),
        _empty_array("string").alias("found"),
    )
    return aggregate(levels, start, descend, lambda state: state.found)


def _node(path: Column, value: Column, schema: Column) -> Column:
    node = struct(path.alias("path"), value.alias("value"), schema.alias("schema"))
    return node.cast("struct<path: string, value: variant, schema: variant>")


def _empty_array(kind: str) -> Column:
    return array().cast(f"array<{kind}>")


def _keyword(node: Column, name: str, kind: str) -> Column:
    return try_variant_get(node.schema, f"$.{name}", kind)


def _fields(node: Column) -> Column:
    return try_variant_get(node.value, "$", "map<string, variant>")


def _elements(node: Column) -> Column:
    return try_variant_get(node.value, "$", "array<variant>")


def _allows_type(schema: Column, kind: Column) -> Column:
    """Whether a schema allows values of this type. One without a `type` allows all."""
    one, several = (
        try_variant_get(schema, "$.type", form) for form in ("string", "array<string>")
    )
    names = when(kind == "integer", lit(["integer", "number"])).otherwise(array(kind))
    return coalesce(arrays_overlap(coalesce(several, array(one)), names), lit(True))


def _type_of(json: Column) -> Column:
    first = left(json, lit(1))
    return (
        when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .when(json.try_cast("double") % 1 == 0, "integer")
        .otherwise("number")
    )


def _node_violations(node: Column) -> Column:
    choices = transform(
        _keyword(node, "enum", "array<variant>"), lambda choice: to_json(choice)
    )
    missing = array_except(
        _keyword(node, "required", "array<string>"), map_keys(_fields(node))
    )

    def broken_keywords(json: Column, kind: Column) -> Column:
        # Only numbers are cast, since a cast that fails costs an exception.
        number = when(kind.isin("integer", "number"), json.try_cast("double"))
        length = when(kind == "string", F.length(node.value.cast("string")))
        size = when(kind == "array", F.size(_elements(node)))
        broken = {
            "not allowed": ~try_variant_get(node.schema, "$", "boolean"),
            "type": ~_allows_type(node.schema, kind),
            "enum": ~array_contains(choices, json),
            "const": to_json(_keyword(node, "const", "variant")) != json,
            "minimum": number < _keyword(node, "minimum", "double"),
            "maximum": number > _keyword(node, "maximum", "double"),
            # Older drafts give these two as flags. Read as text, a flag is not taken for the number 0 or 1.
            "exclusiveMinimum": number
            <= _keyword(node, "exclusiveMinimum", "string").try_cast("double"),
            "exclusiveMaximum": number
            >= _keyword(node, "exclusiveMaximum", "string").try_cast("double"),
            "minLength": length < _keyword(node, "minLength", "long"),
            "maxLength": length > _keyword(node, "maxLength", "long"),
            "minItems": size < _keyword(node, "minItems", "long"),
            "maxItems": size > _keyword(node, "maxItems", "long"),
        }
        return array(
            *(
                when(fails, concat(node.path, lit(f": {name}")))
                for name, fails in broken.items()
            )
        )

    required = transform(
        missing, lambda name: concat(node.path, lit("."), name, lit(": required"))
    )
    found = let(
        to_json(node.value),
        lambda json: let(_type_of(json), lambda kind: broken_keywords(json, kind)),
    )
    return array_compact(concat(found, coalesce(required, _empty_array("string"))))


def _children(node: Column) -> Column:
    """A value's fields or elements, each with the schema that applies to it, and the value with further schemas."""

    def of_field(field: Column) -> Column:
        listed = try_element_at(
            _keyword(node, "properties", "map<string, variant>"), field.key
        )
        schema = coalesce(listed, _keyword(node, "additionalProperties", "variant"))
        return _node(concat(node.path, lit("."), field.key), field.value, schema)

    def of_element(element: Column, at: Column) -> Column:
        return _node(
            format_string("%s[%d]", node.path, at),
            element,
            _keyword(node, "items", "variant"),
        )

    fields = transform(map_entries(_fields(node)), of_field)
    elements = transform(_elements(node), of_element)
    further = array_append(
        coalesce(_keyword(node, "allOf", "array<variant>"), _empty_array("variant")),
        _select_any_of_branch(node),
    )
    again = transform(further, lambda schema: _node(node.path, node.value, schema))
    return F.filter(
        concat(coalesce(fields, elements, array()), again),
        lambda child: child.schema.isNotNull(),
    )


def _select_any_of_branch(node: Column) -> Column:
    """The one branch of `anyOf` that admits the value's type, the schema `false` if none does, and else null."""

    def only(fitting: Column) -> Column:
        return when(F.size(fitting) == 0, parse_json(lit("false"))).when(
            F.size(fitting) == 1, fitting[0]
        )

    kind = _type_of(to_json(node.value))
    return let(
        F.filter(
            _keyword(node, "anyOf", "array<variant>"),
            lambda branch: _allows_type(branch, kind),
        ),
        only,
    )
