"""JSON schema keywords on small values."""

import pytest

from churnwise.llm.json_schema import fault, refuse_unknown

CASES = [
    ({"type": ["string", "null"]}, [None, "a"], [3, False]),
    ({"type": "integer"}, [3, 3.0], [3.5, True, "3"]),
    ({"enum": [1, "a"]}, [1, "a"], [True, "b"]),
    ({"const": {"a": 1}}, [{"a": 1}], [{"a": 2}]),
    ({"exclusiveMinimum": 0, "maximum": 5, "multipleOf": 0.5}, [0.5, 5, "text"], [0, 5.5, 1.2]),
    ({"pattern": "^a", "minLength": 2, "maxLength": 3}, ["ab", 7], ["a", "ba", "abcd"]),
    ({"items": {"type": "string"}, "uniqueItems": True, "minItems": 1}, [["a"]], [[], ["a", "a"], [1]]),
    ({"anyOf": [{"type": "string"}, {"minimum": 3}]}, ["a", 3], [2]),
    ({"oneOf": [{"minimum": 3}, {"maximum": 5}]}, [2, 6], [4]),
    ({"not": {"type": "null"}}, [1], [None]),
    ({"properties": {"a": {"$ref": "#/$defs/n"}}, "$defs": {"n": {"minimum": 1}}, "additionalProperties": {"type": "string"}},
     [{"a": 1, "b": "x"}, {"a": {"$result": "c"}}], [{"a": 0}, {"b": 1}]),
]


@pytest.mark.parametrize("schema, good, bad", CASES)
def test_keywords(schema, good, bad):
    refuse_unknown(schema)
    assert [fault(v, schema) for v in good] == [None] * len(good)
    assert all(fault(v, schema) for v in bad)


def test_schemas_that_cannot_be_checked_are_refused():
    for schema in ({"properties": {"a": {"if": {}}}}, {"type": "text"}, {"$ref": "other.json"}):
        with pytest.raises(ValueError):
            refuse_unknown(schema)
