"""Strict payload checks: the order of rules and the JSON types each declared type accepts."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions import payloads as pl


def check(spark, data, fields):
    declared = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type")) for n, t in fields])
    df = spark.createDataFrame([(data,)], "data string")
    row = df.select(pl.payload_error(pl.parse_payload("data"), declared,
                                     F.lit(True)).alias("c")).first()["c"]
    return row["error"], row["field"]


@pytest.mark.parametrize("data,fields,expected", [
    ('{"pair":"EUR/USD","rate":1.0834,"fixed":false,"lots":7}', [("pair", "str"), ("rate", "float"), ("fixed", "bool"), ("lots", "int")], (None, None)),
    ('{"lots":7,"pair":"EUR/USD"}', [("pair", "str"), ("lots", "int")], (None, None)),
    ('{"pair":"EUR/USD","lot":7}', [("pair", "str"), ("lots", "int")], ("unexpected_key", "lot")),
    ('{"lots":7}', [("pair", "str"), ("lots", "int")], ("missing_key", "pair")),
    ('{"pair":["EUR"]}', [("pair", "str")], ("wrong_type", "pair")),
    ('{"fixed":"false"}', [("fixed", "bool")], ("wrong_type", "fixed")),
    ('{"a":1} x', [("a", "int")], ("not_json", None)),
    ('{"a":1}{"b":2}', [("a", "int")], ("not_json", None)),
    ('{"a":1},"b":2', [("a", "int")], ("not_json", None)),
    ('{"a":1},"end":2', [("a", "int")], ("not_json", None)),
    ('{"a":1}\n', [("a", "int")], (None, None)),
    ('', [("a", "int")], ("not_json", None)),
    ('{"value": true}', [("value", "float")], ("wrong_type", "value")),
    ('{"n": 1.0}', [("n", "int")], ("wrong_type", "n")),
    ('{"n": 1e3}', [("n", "int")], ("wrong_type", "n")),
    ('{"n": 9223372036854775807}', [("n", "int")], (None, None)),
    ('{"n": 9223372036854775808}', [("n", "int")], ("wrong_type", "n")),
    ('{"n": 123456789012345678901234}', [("n", "float")], (None, None)),
    ('{"s": null}', [("s", "str")], ("wrong_type", "s")),
    ('{"Ticker": "x"}', [("ticker", "str")], ("unexpected_key", "Ticker")),
    ('{"b": 1, "a": 2}', [("c", "int")], ("unexpected_key", "a")),
    ('{"a": 1, "b": "x"}', [("a", "str"), ("b", "int")], ("wrong_type", "a")),
    ('{"a": 1', [("a", "int")], ("not_json", None)),
    ('[1, 2]', [("a", "int")], ("not_json", None)),
    ("{'a': 1}", [("a", "int")], ("not_json", None)),
])
def test_rules(spark, data, fields, expected):
    assert check(spark, data, fields) == expected


def test_decoded_strings_keep_their_text(spark):
    # Made-up payload with padding, a tab, a new line and non-ASCII text.
    data = '{"s": "  pad\\tx\\n\\u00e9\\u6771 ", "f": 72}'
    df = spark.createDataFrame([(data,)], "data string").withColumn("payload", pl.parse_payload("data"))
    row = pl.decode_fields(df, [("s", "str"), ("f", "float")]).first()
    assert row["s"] == "  pad\tx\né東 " and row["f"] == 72.0 and isinstance(row["f"], float)


def test_undeclared_dataset_comes_first(spark):
    records = spark.createDataFrame([(1, "nope", "1.0.0", "not json")], "id long, dataset_name string, "
                                    "dataset_version string, data string")
    catalog = spark.createDataFrame([("x", "1.0.0", [("a", "int")])],
                                    "name string, version string, fields array<struct<name:string,type:string>>")
    assert pl.check_records(records, catalog).first()["error"] == "undeclared_dataset"


def python_rules(text, fields):
    """The payload rules written directly in Python, as a brute-force statement of them."""
    import json
    import math
    try:
        obj = json.loads(text)
    except ValueError:
        return ("not_json", None)
    if not isinstance(obj, dict):
        return ("not_json", None)
    names = [n for n, _ in fields]
    extra = sorted((k for k in obj if k not in names), key=lambda s: s.encode())
    if extra:
        return ("unexpected_key", extra[0])
    for name, kind in fields:
        if name not in obj:
            return ("missing_key", name)
        v = obj[name]
        ok = {"str": isinstance(v, str),
              "int": isinstance(v, int) and not isinstance(v, bool) and -2 ** 63 <= v < 2 ** 63,
              "float": isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v),
              "bool": isinstance(v, bool)}[kind]
        if not ok:
            return ("wrong_type", name)
    return (None, None)


def test_rules_match_a_python_statement_of_them(spark):
    import json
    import random
    rnd = random.Random(11)
    # Made-up payloads: small key alphabet, every JSON type, integers past 64 bits, cut-off text.
    values = [0, -7, 2 ** 63 - 1, 2 ** 63, -2 ** 63, 10 ** 25, 1.5, -0.25, 1e300, 2.0, "x", "", " pad ", "Ünï",
              True, False, None, [1], {"a": 1}]
    kinds = ["str", "int", "float", "bool"]
    cases = []
    for _ in range(300):
        keys = rnd.sample(["a", "b", "c", "B", "ab"], rnd.randint(0, 4))
        obj = {k: rnd.choice(values) for k in keys}
        text = json.dumps(obj)
        if rnd.random() < 0.05:
            text = text[: max(1, len(text) // 2)]
        fields = [(n, rnd.choice(kinds)) for n in rnd.sample(["a", "b", "c"], rnd.randint(1, 3))]
        cases.append((text, fields))
    df = spark.createDataFrame([(i, t, [{"name": n, "type": k} for n, k in f]) for i, (t, f) in enumerate(cases)],
                               "i int, data string, fields array<struct<name:string,type:string>>")
    checked = pl.with_parsed(df).select(
        "i", pl.payload_error(F.col("payload"), F.col("fields"), F.lit(True)).alias("c"))
    got = {r["i"]: (r["c"]["error"], r["c"]["field"]) for r in checked.collect()}
    for i, (text, fields) in enumerate(cases):
        assert got[i] == python_rules(text, fields), (text, fields)
