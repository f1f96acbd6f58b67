from dimsync.functions.json_text import decode_envelope_text, value_text, parse


def test_numbers_keep_their_text():
    env = decode_envelope_text('{"table":"t","data":{"a":12345678.90,"b":100.00,"c":12345678901234567890.120,"d":7}}')
    assert env["data"] == {"a": "12345678.90", "b": "100.00", "c": "12345678901234567890.120", "d": "7"}


def test_value_text_kinds():
    env = decode_envelope_text('{"data":{"s":"x\\u00e9","t":true,"f":false,"n":null,"arr":[1, 2.50, "a b"],"o":{"k" : 1.10}}}')
    d = env["data"]
    assert d["s"] == "xé"
    assert d["t"] == "true" and d["f"] == "false"
    assert "n" in d and d["n"] is None
    assert d["arr"] == '[1,2.50,"a b"]'
    assert d["o"] == '{"k":1.10}'


def test_last_repeated_key_counts():
    env = decode_envelope_text('{"table":"a","table":"b","data":{"x":"1","x":"2"}}')
    assert env["table"] == "b"
    assert env["data"] == {"x": "2"}


def test_not_one_object_is_malformed():
    for text in ['{bad', '[1,2]', '"s"', '{"a":1} x', '{"a":NaN}', '', '\x00\x01heartbeat']:
        assert decode_envelope_text(text)["is_object"] is False, text
    assert decode_envelope_text(None)["is_object"] is None
    assert decode_envelope_text(' {"a":1} \n')["is_object"] is True


def test_fields_absent_null_or_not_objects():
    env = decode_envelope_text('{"type":"insert","data":[1],"old":null}')
    assert env["data"] is None and env["old"] is None and env["table"] is None
    assert decode_envelope_text('{"data":{}}')["data"] == {}


def test_lone_surrogate_becomes_replacement_character():
    env = decode_envelope_text('{"data":{"k":"a\\ud800b"}}')
    assert env["data"]["k"] == "a�b"


def test_ts_as_whole_number():
    assert decode_envelope_text('{"ts":1772411517}')["ts"] == 1772411517
    assert decode_envelope_text('{"ts":"1772411517"}')["ts"] is None


def test_value_text_of_parsed_values():
    v, ok = parse('{"a":[true,null,{"b":-0.0}]}')
    assert ok and value_text(v) == '{"a":[true,null,{"b":-0.0}]}'
