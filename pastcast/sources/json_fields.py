"""Strict decoding of wide JSON objects whose fields are named by dates.

Both the history lines and the snapshot messages are one JSON object per
text: one field per trading day named ``yyyyMMdd`` holding a price, and a
string field ``symb``.  Spark's JSON reader alone accepts too much (it keeps
the first object of ``{...},{...}``), so the text is wrapped in brackets and
parsed as an array: exactly one element means exactly one value, and any
trailing text makes the whole parse fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FIELD = r"^[0-9]{8}$"
MINUTE_FIELD = r"^[0-9]{12}$"
SYMB_IS_STRING = r'"symb"\s*:\s*"'
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_values(text: Column) -> Column:
    """The text parsed as a JSON array of the values it holds (array<map<string,string>>).

    NULL when the text is not JSON, is cut off, holds a scalar or array, or
    has trailing text.  Numbers keep their JSON spelling as strings.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT)


def one_object(values: Column) -> Column:
    """The single object of a parsed text, or NULL when there are zero or several."""
    return F.when(F.size(values) == 1, F.element_at(values, 1))


def rows_where(df: "DataFrame", condition: Column, columns: list[str]) -> "DataFrame":
    """Rows of ``df`` meeting ``condition``, as ``columns``, without a Filter operator.

    Each row becomes an array of zero or one struct that is inlined.  Catalyst
    moves a filter on decoded fields below the projection that decodes them
    by repeating the decoding expression inside the filter - and below a
    redistribution of a narrow input - so the JSON would be parsed twice,
    once before the spread.  Nothing is pushed below a generator, so each
    text is parsed once, after the spread.
    """
    one = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(one))


def symb_of(obj: Column, text: Column) -> Column:
    """The object's ``symb`` when it is a JSON string, else NULL."""
    # With escapes or nested objects a pattern cannot tell whose field ``symb`` is.
    ambiguous = F.contains(text, F.lit("\\")) | (F.substring_index(text, "{", 2) != text)
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), "$.symb", "variant"))
    is_string = F.when(ambiguous, kind == "STRING").otherwise(text.rlike(SYMB_IS_STRING))
    return F.when(is_string, obj["symb"])


def is_price(value: Column) -> Column:
    """A number or numeric string that is finite (NULL, text, NaN and infinities are not)."""
    # NaN sorts above infinity in Spark, so one comparison rejects NULL, NaN and +-inf.
    return value.rlike(NUMBER) & (F.abs(value.try_cast("double")) < F.lit(float("inf")))


def dated_prices(obj: Column, field: str = DATE_FIELD) -> Column:
    """Date-named fields with a price, sorted by label: array<struct<key, value>>."""
    kept = F.map_filter(obj, lambda k, v: k.rlike(field) & is_price(v))
    return F.sort_array(F.map_entries(kept))


def labels_of(entries: Column) -> Column:
    return F.transform(entries, lambda e: e["key"])


def prices_of(entries: Column) -> Column:
    return F.transform(entries, lambda e: e["value"].try_cast("double"))


def count_date_fields(obj: Column, field: str = DATE_FIELD) -> Column:
    """How many fields are named by a date, whatever their value."""
    return F.size(F.filter(F.map_keys(obj), lambda k: k.rlike(field)))
