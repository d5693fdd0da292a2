"""JSON payloads of stored records: strict checks, typed decoding and encoding.

A stored record keeps its payload as one JSON object per row.  A dataset
declares its fields in order, each ``str``, ``int``, ``float`` or ``bool``.
The checks run inside the JVM: the text is parsed once into a map of key to
VARIANT, and each value's variant type decides its JSON type.

Rules (the first failure wins):

1. the (name, version) is not declared -> ``undeclared_dataset``;
2. the text is not a JSON object -> ``not_json``;
3. a key that is not a declared field -> ``unexpected_key`` (the smallest such
   key by bytes is reported);
4. for each declared field in order: absent -> ``missing_key``; present with
   the wrong JSON type -> ``wrong_type``.

Types: ``str`` needs a JSON string; ``int`` an integer literal (no fraction or
exponent) within signed 64 bits; ``float`` any finite JSON number, not a
boolean; ``bool`` only ``true`` or ``false``.  ``null`` fits no type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import bounded_broadcast
from pyspark.sql import types as T

PAYLOAD_MAP = "map<string,variant>"
RAW_MAP = "map<string,string>"
NUMERIC_TEXT_INTEGER = r"^-?[0-9]+\z"
# A key that reads "end", with or without escapes.
END_KEY = r'"(?:[end]|\\u[0-9A-Fa-f]{4})+"\s*:'

# Spark type of each declared field type.
SPARK_TYPES = {"str": T.StringType(), "int": T.LongType(), "float": T.DoubleType(), "bool": T.BooleanType()}
VARIANT_GET_TYPES = {"str": "string", "int": "bigint", "float": "double", "bool": "boolean"}


def whole_json(wrapped: Column) -> Column:
    """The VARIANT value of a text that is one JSON value and nothing else, from its :func:`wrap` parse; else null.

    The parser ignores what follows the first value of a text.  Set between two keys of an object, a text
    with anything after its value leaves other keys than those two.
    """
    alone = F.size(F.map_keys(wrapped.cast("map<string,variant>"))) == 2
    return F.when(alone & F.try_variant_get(wrapped, "$.end", "int").isNotNull(), F.try_variant_get(wrapped, "$.v", "variant"))


def wrap(data: Column) -> Column:
    """Parse of a text as the value ``v`` of an object that ends with ``end``; null when that is not JSON.

    A text could close the object itself and go on with anything.  For that it needs a key ``end`` of its own, so
    texts that hold one must also be JSON between brackets, where what follows their first value cannot pass too.
    """
    alone = ~data.rlike(END_KEY) | F.try_parse_json(F.concat(F.lit("["), data, F.lit("]"))).isNotNull()
    return F.when(alone, F.try_parse_json(F.concat(F.lit('{"v":'), data, F.lit(',"end":0}'))))


def parse_payload(data: Column | str) -> Column:
    """Map of top-level key to VARIANT value; null unless the text is one strict JSON object and nothing else."""
    v = whole_json(wrap(F.col(data) if isinstance(data, str) else data))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v.cast(PAYLOAD_MAP))


def with_parsed(df: DataFrame, data: str = "data", raw: bool = False) -> DataFrame:
    """Add ``payload`` (key to VARIANT), parsed once per row, and with ``raw`` also ``_raw`` (key to JSON text).

    The optimizer may copy an expression into every place that uses it, and
    the checks use the payload many times per row (once per declared field and
    rule).  Producing it with one-row generators keeps it a single computed
    column.
    """
    wrapped = df.select("*", F.inline(F.array(F.struct(wrap(F.col(data)).alias("_w")))))
    value = wrapped.select("*", F.inline(F.array(F.struct(whole_json(F.col("_w")).alias("_v"))))).drop("_w")
    ok = F.schema_of_variant("_v").startswith("OBJECT")
    maps = [F.when(ok, F.col("_v").cast(PAYLOAD_MAP)).alias("payload")]
    if raw:
        maps.append(F.when(ok, F.from_json(data, RAW_MAP)).alias("_raw"))
    return value.select("*", F.inline(F.array(F.struct(*maps)))).drop("_v")


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _numeric(t: Column) -> Column:
    return (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")


def fits_type(v: Column, declared: Column) -> Column:
    """True when the variant has the declared field type.

    ``int`` needs an integer literal (no fraction or exponent) within signed
    64 bits; ``float`` any finite number but not a boolean; ``str`` a string;
    ``bool`` true or false.  null fits no type.
    """
    t = variant_type(v)
    as_double = F.try_variant_get(v, "$", "double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf")))
    return (F.when(declared == "str", t == "STRING")
            .when(declared == "int", t == "BIGINT")
            .when(declared == "float", _numeric(t) & finite)
            .when(declared == "bool", t == "BOOLEAN")
            .otherwise(F.lit(False)))


def payload_error(payload: Column, fields: Column, declared: Column) -> Column:
    """Struct ``(error, field)`` of the first failing rule, or nulls when valid.

    ``payload`` is :func:`parse_payload` output, ``fields`` the declared
    ``array<struct<name, type>>`` and ``declared`` whether the dataset exists.
    """
    keys = F.map_keys(payload)
    names = F.transform(fields, lambda f: f["name"])
    extra = F.array_min(F.array_except(keys, names))
    failing = F.filter(
        fields,
        lambda f: ~(F.map_contains_key(payload, f["name"])
                    & F.coalesce(fits_type(F.try_element_at(payload, f["name"]), f["type"]), F.lit(False))))
    first_bad = F.get(failing, 0)
    error = (F.when(~declared, "undeclared_dataset")
             .when(payload.isNull(), "not_json")
             .when(extra.isNotNull(), "unexpected_key")
             .when(first_bad.isNotNull(),
                   F.when(F.map_contains_key(payload, first_bad["name"]), "wrong_type").otherwise("missing_key")))
    field = (F.when(~declared | payload.isNull(), F.lit(None).cast("string"))
             .when(extra.isNotNull(), extra)
             .otherwise(first_bad["name"]))
    return F.struct(error.alias("error"), field.alias("field"))


def check_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify every stored record: adds ``payload``, ``fields``, ``error`` and ``field``.

    ``records`` has ``dataset_name``, ``dataset_version`` and ``data``; the
    catalog gives each declared (name, version) its ``fields``.  The catalog
    is a definitions table, bounded by the number of declared datasets, so it
    is broadcast and the records are never shuffled.
    """
    defs = (catalog.select(F.col("name").alias("dataset_name"), F.col("version").alias("dataset_version"),
                           "fields")
            .dropDuplicates(["dataset_name", "dataset_version"])
            .withColumn("_declared", F.lit(True)))
    joined = records.join(bounded_broadcast(defs), ["dataset_name", "dataset_version"], "left")
    declared = F.coalesce(F.col("_declared"), F.lit(False))
    checked = with_parsed(joined).withColumn(
        "_check", payload_error(F.col("payload"), F.col("fields"), declared))
    return (checked.withColumn("error", F.col("_check.error")).withColumn("field", F.col("_check.field"))
            .drop("_check", "_declared"))


def valid_records(records: DataFrame, catalog: DataFrame, name: str, version: str) -> DataFrame:
    """Records of one dataset version whose payload passes every check, with ``payload``."""
    own = records.where((F.col("dataset_name") == name) & (F.col("dataset_version") == version))
    return check_records(own, catalog).where(F.col("error").isNull()).drop("error", "field")


def decode_fields(df: DataFrame, fields: list[tuple[str, str]], payload_col: str = "payload") -> DataFrame:
    """Add one typed column per declared field, read from the payload map.

    Whole numbers in ``float`` fields become doubles; strings keep their exact
    text with escapes resolved.
    """
    out = df
    for name, typ in fields:
        value = F.try_element_at(F.col(payload_col), F.lit(name))
        out = out.withColumn(name, F.try_variant_get(value, "$", VARIANT_GET_TYPES[typ]))
    return out


def declared_fields(catalog: DataFrame, name: str, version: str) -> list[tuple[str, str]]:
    """The ordered (field, type) list of one dataset definition."""
    row = (catalog.where((F.col("name") == name) & (F.col("version") == version))
           .select("fields").first())
    if row is None:
        raise KeyError(f"dataset {name} {version} is not declared")
    return [(f["name"], f["type"]) for f in row["fields"]]


def json_type_of(v: Column, raw: Column) -> Column:
    """JSON type name of a variant value: string, integer, number, boolean, null, array or object.

    ``raw`` is the value's text; an integer is a number written without a
    fraction or exponent, whatever its size.
    """
    t = variant_type(v)
    numeric = _numeric(t)
    return (F.when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .when(t.startswith("ARRAY"), "array")
            .when(t.startswith("OBJECT"), "object")
            .when(numeric & raw.rlike(NUMERIC_TEXT_INTEGER), "integer")
            .when(numeric, "number"))


def encode_payload(columns: list[str]) -> Column:
    """JSON object text of the given columns, nulls kept as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
