"""Check JSON values against a schema: the keywords that tool definitions use, and no silent gaps."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping

_TYPES = {"string": str, "integer": (int, float), "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}

#: Keywords that describe a schema and never make a value invalid.
_NOTES = {"title", "description", "default", "examples", "format", "deprecated", "readOnly", "writeOnly", "$schema", "$id", "$comment"}

_CHECKS = {"type", "enum", "const", "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "multipleOf", "minLength", "maxLength",
           "pattern", "required", "minProperties", "maxProperties", "minItems", "maxItems", "uniqueItems", "$ref"}
_SCHEMA = {"additionalProperties", "items", "not"}
_SCHEMA_LISTS = {"anyOf", "oneOf", "allOf"}
_SCHEMA_MAPS = {"properties", "$defs", "definitions"}


def canonical(value: object) -> str:
    """JSON with sorted names and no spare white space."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def refuse_unknown(schema: Mapping | bool, at: str = "schema") -> None:
    """Raise ``ValueError`` if a schema holds a keyword or type that ``fault`` would not check."""
    if isinstance(schema, bool):
        return
    kinds = schema.get("type", [])
    if unknown := schema.keys() - _NOTES - _CHECKS - _SCHEMA - _SCHEMA_LISTS - _SCHEMA_MAPS:
        raise ValueError(f"{at}: unknown keywords {sorted(unknown)}")
    if unknown := {kinds} - _TYPES.keys() if isinstance(kinds, str) else set(kinds) - _TYPES.keys():
        raise ValueError(f"{at}: unknown types {sorted(unknown)}")
    if not str(schema.get("$ref", "#")).startswith("#"):
        raise ValueError(f"{at}: a reference to another document")
    parts = [(k, schema[k]) for k in _SCHEMA & schema.keys()]
    parts += [(f"{k}[{i}]", s) for k in _SCHEMA_LISTS & schema.keys() for i, s in enumerate(schema[k])]
    parts += [(f"{k}.{name}", s) for k in _SCHEMA_MAPS & schema.keys() for name, s in schema[k].items()]
    for name, part in parts:
        refuse_unknown(part, f"{at}.{name}")


def _is(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _TYPES[kind]) and (kind != "integer" or value == int(value))


def _resolve(root: Mapping, reference: str) -> Mapping | bool:
    for name in reference.lstrip("#/").split("/") if reference not in ("#", "#/") else ():
        root = root[name.replace("~1", "/").replace("~0", "~")]
    return root


def _own_faults(value: object, schema: Mapping) -> Iterator[str]:
    """What is wrong with a value apart from its parts."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        yield f"not of type {' or '.join(kinds)}"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]) \
            or "const" in schema and canonical(value) != canonical(schema["const"]):
        yield "not an allowed value"
    if _is(value, "number"):
        low, high = schema.get("exclusiveMinimum"), schema.get("exclusiveMaximum")
        if not schema.get("minimum", value) <= value <= schema.get("maximum", value) \
                or low is not None and value <= low or high is not None and value >= high:
            yield "out of range"
        if "multipleOf" in schema and abs(value / schema["multipleOf"] - round(value / schema["multipleOf"])) > 1e-9:
            yield f"not a multiple of {schema['multipleOf']}"
    for kind, names in ((str, ("minLength", "maxLength")), (list, ("minItems", "maxItems")), (dict, ("minProperties", "maxProperties"))):
        if isinstance(value, kind) and not schema.get(names[0], 0) <= len(value) <= schema.get(names[1], len(value)):
            yield "too short or too long"
    if isinstance(value, str) and "pattern" in schema and not re.search(schema["pattern"], value):
        yield "does not match the pattern"
    if isinstance(value, list) and schema.get("uniqueItems") and len({canonical(v) for v in value}) < len(value):
        yield "repeats an item"


def fault(value: object, schema: Mapping | bool, at: str = "arguments", root: Mapping | None = None) -> str | None:
    """The first way in which a value breaks a JSON schema, or nothing.

    A reference to another call's result fits any schema, since its value is not known yet.
    """
    if isinstance(value, dict) and value.keys() == {"$result"}:
        return None
    if isinstance(schema, bool):
        return None if schema else f"{at}: not allowed"
    root = schema if root is None else root
    for found in _own_faults(value, schema):
        return f"{at}: {found}"
    if "$ref" in schema and (found := fault(value, _resolve(root, schema["$ref"]), at, root)):
        return found
    for part in schema.get("allOf", ()):
        if found := fault(value, part, at, root):
            return found
    for name, allowed in (("anyOf", lambda n: n > 0), ("oneOf", lambda n: n == 1)):
        if name in schema and not allowed(sum(fault(value, part, at, root) is None for part in schema[name])):
            return f"{at}: fits none or too many of the choices"
    if "not" in schema and fault(value, schema["not"], at, root) is None:
        return f"{at}: not allowed"
    if isinstance(value, dict):
        known, other = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and other is False:
                return f"{at}.{name}: not known"
            if found := fault(value[name], known.get(name, other), f"{at}.{name}", root):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((x for i, v in enumerate(value) if (x := fault(v, schema["items"], f"{at}[{i}]", root))), None)
    return None
