"""Merging JSON objects without a fixed schema. All objects are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from fundlens.operators.json_objects import merge_objects, object_fields, parse_objects, rejected_objects


@pytest.mark.parametrize("text, fields", [
    ('{"a":"x","b":1}', {"a": "x", "b": "1"}),
    (' {\n"a" : 2.0 , "b":\t1E+5, "c": -0 } ', {"a": "2.0", "b": "1E+5", "c": "-0"}),
    ('{"a":" \\n","b":null,"c":"","A":" x "}', {"a": None, "b": None, "c": None, "A": " x "}),
    ('{"a":{"b": [1,  2]},"c":true,"d":[ ]}', {"a": '{"b": [1,  2]}', "c": "true", "d": "[ ]"}),
    ('{"a":1,"a":"2","\\u0061":"3"}', {"a": "3"}),
    ('{"a":"q\\"\\\\\\u00e9\\ud83d\\ude00"}', {"a": 'q"\\é😀'}),
    ('{"a":"\\ud83d"}', {"a": "?"}),
    ('{"":"x"}', {"": "x"}), ("{}", {}), (" { } ", {}),
    ('{"a":' + "9" * 5000 + "}", {"a": "9" * 5000}),
    *[(bad, None) for bad in (
        None, "", " ", "null", "[]", '"a"', "{", "}", '{"a"}', '{"a":}', '{"a":1,}', '{"a":1}}', '{"a":1}{"b":2}',
        "{'a':1}", "{a:1}", '{"a":01}', '{"a":1.}', '{"a":.5}', '{"a":+1}', '{"a":NaN}', '{"a":[-Infinity]}',
        '{"a":"\t"}', '{"a":"\\x"}', '{"a":1 "b":2}', '{,}', '{"a":tru}', '﻿{"a":1}', '{"a":1} ', '{"a":"x}',
        '{"a":' + "[" * 200_000)],
])
def test_fields_of_a_text(text, fields):
    assert object_fields(text) == fields


def test_later_objects_win_and_bad_rows_are_set_aside(spark):
    rows = [(1, 5, '{"a":"x","b":1}'), (1, 6, '{"a":" ","b":2.0}'), (1, None, '{"a":"first","c":"old"}'), (1, 7, "{bad"),
            (2, 1, None), (None, 1, '{"a":1}'), (3, 1, '{"z":"1","y":"2"}'), (3, 1, '{"z":"3"}')]
    parsed = parse_objects(spark.createDataFrame(rows, "user_id long, ts int, props string"), "props")
    found = {r.user_id: (r.attrs, r.merged, r.rejected) for r in merge_objects(parsed, "user_id", ["ts", "props"]).collect()}
    assert found == {1: ({"a": "x", "b": "2.0", "c": "old"}, 3, 1), 2: ({}, 0, 1), 3: ({"z": "3", "y": "2"}, 2, 0)}
    aside = {(r.user_id, r.reason) for r in rejected_objects(parsed, "user_id", "props").collect()}
    assert aside == {(1, "not_an_object"), (2, "no_object"), (None, "no_key")}
    assert merge_objects(parsed.where(F.lit(False)), "user_id", ["ts"]).count() == 0
