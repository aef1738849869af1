"""JSON text to typed columns and back, with the lenient reading rules.

A value *decodes* when it holds one JSON object: unknown fields and text
after the object are ignored, the last of a repeated field wins, and a bare
number or boolean in a string field is read as its text. It does not decode
when it is null, empty or blank, the literal ``null``, truncated, written
with single quotes, an array or a scalar, or when an object or array stands
where a string belongs.

Parsing happens once per record, inside the JVM: ``from_json`` with every
declared leaf typed as a variant, so that the JSON type of each leaf can be
inspected (object or array where text belongs) and its text taken as given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.contracts import Contract

CORRUPT = "_corrupt_record"

# Strict JSON: no single quotes, no NaN or Infinity, no unquoted names.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def variant_schema(contract: Contract) -> T.StructType:
    """The contract as a schema whose leaves are variants."""
    return T.StructType(
        [T.StructField(obj, T.StructType([T.StructField(f, T.VariantType()) for f in fields]))
         for obj, fields in contract.objects]
        + [T.StructField(CORRUPT, T.StringType())])


def variant_text(v: Column) -> Column:
    """The text of a scalar variant: strings as given, numbers and booleans as written."""
    return F.try_variant_get(v, "$", "string")


def container_flag(v: Column, text: Column) -> Column:
    """True when a variant leaf holds an object or an array.

    Its text then starts with a brace or a bracket; only for such text (rare,
    and also possible for a genuine string) is the leaf rendered as JSON,
    where a string would start with a quote instead.
    """
    maybe = F.substring(text, 1, 1).isin("{", "[")
    return F.when(maybe, F.substring(F.to_json(v), 1, 1).isin("{", "[")).otherwise(F.lit(False))


def lenient_boolean(v: Column) -> Column:
    """true, 'true' or 1 read as true; false, 'false' or 0 as false; else null.

    Decided on the leaf's JSON rendering, which tells a boolean (true) from a
    string ("true") and an integer (1) from a decimal (1.0).
    """
    rendered = F.to_json(v)
    return (F.when(rendered.isin("true", '"true"', "1"), F.lit(True))
             .when(rendered.isin("false", '"false"', "0"), F.lit(False))
             .otherwise(F.lit(None).cast("boolean")))


# Numbers that a JSON parser does not give back as written: with a fraction or an
# exponent, minus zero, and those of 16 digits or more. Before a colon such a number
# stands for a field name, which makes the text malformed.
_NUMBER = (r"(-?(?:0|[1-9]\d*)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)"
           r"|-0|-?[1-9]\d{15,})(?![\w.+-]|\s*:)")
REWRITTEN_NUMBER = r"(?<![\w.+-])" + _NUMBER

# Such a number as a value in an object or array. Texts without one are left alone: this is
# found several times faster than a number anywhere.
NUMBER_VALUE = r"[:,\[]\s*+" + _NUMBER

# Characters that stand for an escaped backslash and an escaped quote for a moment.
ESCAPES = {"\\\\": "\ufdd0", '\\"': "\ufdd1"}


def numbers_as_text(value: Column) -> Column:
    """JSON text with such numbers in quotes, so that they are read as written.

    Only values that hold one are rewritten. With escaped quotes out of the way, every
    second piece between quotes lies outside of the strings.
    """
    plain = value
    for escape, mark in ESCAPES.items():
        plain = F.replace(plain, F.lit(escape), F.lit(mark))
    pieces = F.transform(F.split(plain, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.regexp_replace(piece, REWRITTEN_NUMBER, '"$1"')).otherwise(piece))
    quoted = F.array_join(pieces, '"')
    for escape, mark in ESCAPES.items():
        quoted = F.replace(quoted, F.lit(mark), F.lit(escape))
    held = value.rlike(NUMBER_VALUE) & ~value.rlike("[\ufdd0\ufdd1]")
    return F.when(held, quoted).otherwise(value)


def parse_document(value: Column, contract: Contract) -> Column:
    """The raw parse: a struct of variant leaves plus the corrupt-record text."""
    return F.from_json(numbers_as_text(value), variant_schema(contract), JSON_OPTIONS)


def leaf_name(obj: str, field: str) -> str:
    return f"_t_{obj}__{field}"


def flag_name(obj: str, field: str) -> str:
    return f"_c_{obj}__{field}"


def leaf_columns(parsed: Column, contract: Contract) -> list[Column]:
    """One column per declared leaf: its text, or for boolean fields its lenient value."""
    out = []
    for obj, fields in contract.objects:
        for f in fields:
            v = parsed.getField(obj).getField(f)
            if f"{obj}.{f}" in contract.booleans:
                out.append(lenient_boolean(v).alias(leaf_name(obj, f)))
            else:
                out.append(variant_text(v).alias(leaf_name(obj, f)))
    return out


def flag_columns(parsed: Column, contract: Contract, strict_booleans: bool) -> list[Column]:
    """One column per leaf that must not hold an object or array."""
    out = []
    for obj, fields in contract.objects:
        for f in fields:
            v = parsed.getField(obj).getField(f)
            if f"{obj}.{f}" in contract.booleans:
                if strict_booleans:
                    out.append(F.substring(F.to_json(v), 1, 1).isin("{", "[")
                               .alias(flag_name(obj, f)))
            else:
                out.append(container_flag(v, F.col(leaf_name(obj, f))).alias(flag_name(obj, f)))
    return out


def document_columns(parsed: Column, contract: Contract):
    """``(decoded, doc)`` built from the leaf and flag columns.

    ``decoded`` is a non-null boolean; ``doc`` a struct of the contract's
    objects, null unless the value decodes. An absent or null object is a
    null struct; an absent or null field a null value.
    """
    flags = [F.coalesce(F.col(flag_name(o, f)), F.lit(False))
             for o, fs in contract.objects for f in fs]
    any_bad = F.lit(False)
    for b in flags:
        any_bad = any_bad | b
    decoded = F.coalesce(parsed.isNotNull() & parsed.getField(CORRUPT).isNull() & ~any_bad,
                         F.lit(False))
    objects = []
    for obj, fields in contract.objects:
        present = parsed.getField(obj).isNotNull()
        objects.append(F.when(present, F.struct(*[F.col(leaf_name(obj, f)).alias(f)
                                                  for f in fields])).alias(obj))
    return decoded, F.when(decoded, F.struct(*objects))


def encode_document(doc: Column) -> Column:
    """Serialise a document struct as JSON text; null fields are left out."""
    return F.to_json(doc)
