"""Checking JSON values against JSON Schemas in SQL, where both are columns.

It knows `type`, `enum`, `minimum`, `maximum`, `minLength`, `maxLength`, `required`, `properties`,
`additionalProperties` and `items`, nested to any depth, and ignores other keywords.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT_TYPE = "map<string, variant>"

# The first character of a JSON text, and the type that it starts. Any other starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def schema_violations(value: Column, schema: Column) -> Column:
    """The sorted faults of a variant under a variant schema, each as `keyword at path`.

    The value is walked level by level. No schema is deeper than its number of opening braces.
    """

    def state(nodes: Column, faults: Column) -> Column:
        return F.struct(nodes.alias("nodes"), faults.alias("faults"))

    def descend(level: Column, _: Column) -> Column:
        faults = F.concat(
            level["faults"], F.flatten(F.transform(level["nodes"], _node_violations))
        )
        return state(F.flatten(F.transform(level["nodes"], _child_nodes)), faults)

    depth = F.regexp_count(F.to_json(schema), F.lit("[{]")) + 1
    root = state(
        F.array(_make_node(F.lit("$"), value, schema)), F.array().cast("array<string>")
    )
    return F.sort_array(
        F.aggregate(F.array_repeat(F.lit(0), depth), root, descend)["faults"]
    )


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_keyword(node: Column, name: str, kind: str) -> Column:
    return F.try_variant_get(node["schema"], f"$.{name}", kind)


def _get_value(node: Column, kind: str) -> Column:
    return F.try_variant_get(node["value"], "$", kind)


def _child_nodes(node: Column) -> Column:
    """The members or elements of a value for which its schema has a schema."""

    def member(entry: Column) -> Column:
        declared = F.try_element_at(
            _get_keyword(node, "properties", _OBJECT_TYPE), entry["key"]
        )
        schema = F.coalesce(
            declared, _get_keyword(node, "additionalProperties", "variant")
        )
        return _make_node(
            F.concat(node["path"], F.lit("."), entry["key"]), entry["value"], schema
        )

    def element(value: Column, index: Column) -> Column:
        path = F.concat(node["path"], F.lit("["), index.cast("string"), F.lit("]"))
        return _make_node(path, value, _get_keyword(node, "items", "variant"))

    members = F.transform(F.map_entries(_get_value(node, _OBJECT_TYPE)), member)
    elements = F.transform(_get_value(node, "array<variant>"), element)
    children = F.coalesce(members, elements, F.array())
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _node_violations(node: Column) -> Column:
    """What is wrong with a value itself. A keyword that is absent compares as null, so passes."""
    text = F.to_json(node["value"])
    types = F.create_map(
        *(F.lit(part) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for part in pair)
    )
    kind = F.coalesce(F.try_element_at(types, F.substring(text, 1, 1)), F.lit("number"))
    number = F.when(kind == "number", _get_value(node, "double"))
    length = F.when(kind == "string", F.length(_get_value(node, "string")))
    kinds = F.array(kind, F.when(number % 1 == 0, "integer").otherwise(kind))
    allowed = F.coalesce(
        _get_keyword(node, "type", "array<string>"),
        F.array(_get_keyword(node, "type", "string")),
    )
    choices = F.transform(
        _get_keyword(node, "enum", "array<variant>"), lambda each: F.to_json(each)
    )
    broken = {
        "not allowed": F.to_json(node["schema"]) == "false",
        "type": ~F.arrays_overlap(allowed, kinds),
        "enum": ~F.array_contains(choices, text),
        "minimum": number < _get_keyword(node, "minimum", "double"),
        "maximum": number > _get_keyword(node, "maximum", "double"),
        "minLength": length < _get_keyword(node, "minLength", "long"),
        "maxLength": length > _get_keyword(node, "maxLength", "long"),
    }
    own = (
        F.when(is_so, F.concat(F.lit(f"{k} at "), node["path"]))
        for k, is_so in broken.items()
    )
    required = _get_keyword(node, "required", "array<string>")
    absent = F.array_except(required, F.map_keys(_get_value(node, _OBJECT_TYPE)))
    missing = F.transform(
        absent,
        lambda name: F.concat(F.lit("required at "), node["path"], F.lit("."), name),
    )
    return F.array_compact(F.concat(F.array(*own), F.coalesce(missing, F.array())))
