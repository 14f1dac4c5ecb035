"""JSON decoding and encoding of cart and shipping messages as column expressions.

Decoding is one ``from_json`` per value.  String fields are parsed as
VARIANT so that a number or object where text belongs marks the record
undecodable instead of being silently turned into text; numbers are typed
directly, so ``"2"``, ``2.9`` or an out-of-range amount make the parser
report the record as corrupt.  Everything stays a JVM expression inside
whole-stage codegen: no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Parser options: no single quotes, no NaN/Infinity tokens, and a corrupt
# record column so malformed text is flagged rather than dropped.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}

# Wire schema of a cart with string fields as VARIANT, used for type checks.
_CART_WIRE = (
    "cardId VARIANT, userId VARIANT, issuedTimestamp BIGINT, deliveredOn BIGINT, "
    "orders ARRAY<STRUCT<orderId: VARIANT, productId: VARIANT, productCategory: VARIANT, "
    "price DOUBLE, amount INT>>, "
    f"{CORRUPT} STRING"
)

# The same with numbers as VARIANT too, for carts whose numbers are written in another form.
_LOOSE_CART_WIRE = _CART_WIRE.replace("BIGINT", "VARIANT").replace("DOUBLE", "VARIANT").replace("INT>>", "VARIANT>>")

_SHIPPING_WIRE = (
    "cartId VARIANT, address VARIANT, city VARIANT, zipCode VARIANT, state VARIANT, "
    f"{CORRUPT} STRING"
)

_CART_ORDER_DDL = (
    "ARRAY<STRUCT<orderId: STRING, productId: STRING, productCategory: STRING, "
    "price: DOUBLE, amount: INT>>"
)


def _variant_text_ok(name: str) -> str:
    """SQL test that a VARIANT field is absent, JSON null or a JSON string."""
    return f"({name} IS NULL OR schema_of_variant({name}) IN ('STRING', 'VOID'))"


def _variant_text(name: str) -> str:
    return f"variant_get({name}, '$', 'string')"


def _loose_number(name: str, kind: str) -> tuple[str, str]:
    """SQL for the value of a VARIANT number, and whether it is one of the SQL type ``kind`` or absent.

    Whole numbers may have decimal places, which are dropped.  Numbers may also be
    text, whole ones without decimal places; spaces around them do not matter.
    """
    value = f"try_variant_get({name}, '$', '{kind}')"
    digits = r"\\d+" if kind != "double" else r"(\\d+[.]?\\d*|[.]\\d+)([eE][+-]?\\d+)?"
    text = rf"variant_get({name}, '$', 'string') RLIKE '^\\s*-?{digits}\\s*$'"
    number = f"schema_of_variant({name}) RLIKE '^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$'"
    return value, (
        f"({name} IS NULL OR schema_of_variant({name}) = 'VOID' OR "
        f"{value} IS NOT NULL AND ({number} OR schema_of_variant({name}) = 'STRING' AND {text}))"
    )


def parse_cart(value: Column, loose: bool = False) -> Column:
    """Parse a cart value once; the result feeds :func:`cart_fields`."""
    return F.from_json(value, _LOOSE_CART_WIRE if loose else _CART_WIRE, PARSE_OPTIONS)


def cart_fields(parsed: str = "_p", loose: bool = False) -> dict[str, Column]:
    """The ``decodable`` test and the typed cart fields of a parsed column.

    The field expressions are meaningful only where ``decodable`` holds;
    callers null them elsewhere (see :func:`_flagged`).  A value decodes when it is one JSON object whose ``orders`` is an array of
    objects with no null element, every string field holds text or null, and
    every number fits its type.  Absent or null numbers read as 0, absent
    strings as null.  With ``loose``, numbers may be written in another form
    (see :func:`_loose_number`).
    """
    p = parsed
    if loose:
        price, price_ok = _loose_number("o.price", "double")
        amount, amount_ok = _loose_number("o.amount", "int")
        issued, issued_ok = _loose_number(f"{p}.issuedTimestamp", "bigint")
        delivered, delivered_ok = _loose_number(f"{p}.deliveredOn", "bigint")
        line_numbers_ok, numbers_ok = f" AND {price_ok} AND {amount_ok}", f" AND {issued_ok} AND {delivered_ok}"
    else:
        price, amount, issued, delivered = "o.price", "o.amount", f"{p}.issuedTimestamp", f"{p}.deliveredOn"
        line_numbers_ok = numbers_ok = ""
    lines_ok = (
        f"forall({p}.orders, o -> o IS NOT NULL AND "
        + " AND ".join(_variant_text_ok(f"o.{n}") for n in ("orderId", "productId", "productCategory"))
        + f"{line_numbers_ok})"
    )
    decodable = F.coalesce(
        F.expr(
            f"{p} IS NOT NULL AND {p}.{CORRUPT} IS NULL AND {p}.orders IS NOT NULL AND "
            f"{_variant_text_ok(p + '.cardId')} AND {_variant_text_ok(p + '.userId')} AND {lines_ok}{numbers_ok}"
        ),
        F.lit(False),
    )
    orders = F.expr(
        f"transform({p}.orders, o -> named_struct("
        f"'orderId', {_variant_text('o.orderId')}, "
        f"'productId', {_variant_text('o.productId')}, "
        f"'productCategory', {_variant_text('o.productCategory')}, "
        f"'price', coalesce({price}, 0D), "
        f"'amount', coalesce({amount}, 0)))"
    )

    return {
        "decodable": decodable,
        "cardId": F.expr(_variant_text(f"{p}.cardId")),
        "userId": F.expr(_variant_text(f"{p}.userId")),
        "issuedTimestamp": F.coalesce(F.expr(issued), F.lit(0).cast("bigint")),
        "deliveredOn": F.coalesce(F.expr(delivered), F.lit(0).cast("bigint")),
        "orders": orders.cast(_CART_ORDER_DDL),
    }


CART_KEYS = ["cardId", "userId", "issuedTimestamp", "deliveredOn", "orders"]
ORDER_KEYS = ["orderId", "productId", "productCategory", "price", "amount"]


def only_known_keys(value: Column) -> Column:
    """True when the cart object and each of its lines use only known field
    names (exact case).  Costs a second, key-only parse of the value."""
    cart_keys = F.array(*[F.lit(k) for k in CART_KEYS])
    line_keys = F.array(*[F.lit(k) for k in ORDER_KEYS])
    lines = F.from_json(value, "orders ARRAY<MAP<STRING, STRING>>")["orders"]
    top_ok = F.forall(F.json_object_keys(value), lambda k: F.array_contains(cart_keys, k))
    lines_ok = F.forall(
        F.coalesce(lines, F.array().cast("array<map<string,string>>")),
        lambda m: F.forall(F.map_keys(m), lambda k: F.array_contains(line_keys, k)),
    )
    return F.coalesce(top_ok & lines_ok, F.lit(False))


def decode_carts(
    messages: DataFrame, keep: list[str] | None = None, strict: bool = False, reject_unknown: bool = False
) -> DataFrame:
    """Decode the ``value`` of cart topic records into typed carts.

    Returns ``keep`` columns (default partition and offset) followed by
    ``decodable`` and the five cart fields.  With ``strict=True`` the first
    undecodable record fails the job (fail-fast ingestion).  With
    ``reject_unknown=True`` a field name outside the cart and line records
    (also a wrongly cased one) makes the record undecodable instead of being
    ignored.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    extra = [only_known_keys(F.col("value")).alias("_known")] if reject_unknown else []
    parsed = messages.select(*keep, parse_cart(F.col("value")).alias("_p"), *extra)
    fields = cart_fields("_p")
    if reject_unknown:
        fields["decodable"] = fields["decodable"] & F.col("_known")
    bad = None
    if strict:
        where = [
            F.concat(F.lit(f" {c} "), F.coalesce(F.col(c).cast("string"), F.lit("?")))
            for c in ("partition", "offset")
            if c in keep
        ]
        bad = F.raise_error(F.concat(F.lit("undecodable cart record"), *where))
    return _flagged(parsed, keep, fields, bad)


def _flagged(parsed: DataFrame, keep: list[str], fields: dict[str, Column], bad: Column | None = None) -> DataFrame:
    """``keep``, ``decodable`` and the fields, null where the value did not decode.

    The decodable test is computed once, in its own projection; every field
    then refers to that column.  Catalyst does not inline a costly
    expression into several references, so the test runs once per value.
    """
    staged = parsed.select(*keep, "_p", fields["decodable"].alias("_ok"))
    ok = F.col("_ok")
    if bad is None:
        cols = [F.when(ok, c).alias(k) for k, c in fields.items() if k != "decodable"]
        return staged.select(*keep, ok.alias("decodable"), *cols)
    cols = [F.when(ok, c).otherwise(bad).alias(k) for k, c in fields.items() if k != "decodable"]
    return staged.select(*keep, F.when(ok, ok).otherwise(bad).alias("decodable"), *cols)


def parse_shipping(value: Column) -> Column:
    return F.from_json(value, _SHIPPING_WIRE, PARSE_OPTIONS)


def shipping_fields(parsed: str = "_p") -> dict[str, Column]:
    """Typed shipping address columns and ``decodable`` from a parsed column.

    Every field must be text or null, except ``zipCode`` which may also be a
    bare whole number and then becomes its decimal text.
    """
    p = parsed
    names = ("cartId", "address", "city", "state")
    zip_ok = (
        f"({p}.zipCode IS NULL OR schema_of_variant({p}.zipCode) "
        "RLIKE '^(STRING|VOID|TINYINT|SMALLINT|INT|BIGINT|DECIMAL\\\\(\\\\d+,0\\\\))$')"
    )
    decodable = F.coalesce(
        F.expr(
            f"{p} IS NOT NULL AND {p}.{CORRUPT} IS NULL AND "
            + " AND ".join(_variant_text_ok(f"{p}.{n}") for n in names)
            + f" AND {zip_ok}"
        ),
        F.lit(False),
    )
    out = {"decodable": decodable}
    for n in ("cartId", "address", "city", "zipCode", "state"):
        out[n] = F.expr(_variant_text(f"{p}.{n}"))
    return out


def decode_shipping(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode the ``value`` of shipping topic records into typed addresses."""
    keep = keep if keep is not None else ["partition", "offset"]
    parsed = messages.select(*keep, parse_shipping(F.col("value")).alias("_p"))
    return _flagged(parsed, keep, shipping_fields("_p"))


def encode_json(record: Column) -> Column:
    """JSON text of a struct, fields in declared order, nulls written as null."""
    return F.to_json(record, {"ignoreNullFields": "false"})


def _only_decodable(parsed: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Rows whose value decoded, with ``keep`` and the typed fields.

    A filter on ``decodable`` would be pushed below the projection that
    parses the value and repeat the parse once per reference.  Instead each
    row yields a one-element array when it decoded and null otherwise;
    ``explode_outer`` and a null check on the element keep the decoded rows,
    and the check sits above the generator, so each value is parsed once.
    """
    names = [k for k in fields if k != "decodable"]
    staged = parsed.select(*keep, "_p", fields["decodable"].alias("_ok"))
    one = F.when(F.col("_ok"), F.array(F.struct(*[fields[k].alias(k) for k in names])))
    return (
        staged.select(*keep, F.explode_outer(one).alias("_rec"))
        .where(F.col("_rec").isNotNull())
        .select(*keep, *[F.col(f"_rec.{k}").alias(k) for k in names])
    )


def decodable_carts(messages: DataFrame, keep: list[str] | None = None, loose: bool = False) -> DataFrame:
    """Only the records whose value decodes as a cart, with the typed cart.

    With ``loose``, numbers may be written as text or with needless decimal places.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    parsed = messages.select(*keep, parse_cart(F.col("value"), loose).alias("_p"))
    return _only_decodable(parsed, keep, cart_fields("_p", loose))


def decodable_addresses(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Only the records whose value decodes as a shipping address."""
    keep = keep if keep is not None else ["partition", "offset"]
    parsed = messages.select(*keep, parse_shipping(F.col("value")).alias("_p"))
    return _only_decodable(parsed, keep, shipping_fields("_p"))


def encode_records(df: DataFrame, schema: T.StructType) -> DataFrame:
    """One ``value`` column: each row as JSON text with the fields of
    ``schema`` in their declared order, nulls written as null."""
    fields = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(encode_json(F.struct(*fields)).alias("value"))
