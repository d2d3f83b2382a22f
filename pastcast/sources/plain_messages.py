"""Fast decoding of messages in plain form, a whole Arrow batch at a time.

A message is plain when it is one object of date fields in ascending order,
each with a number, a number in quotes or null, followed by ``symb`` with
ordinary characters.  Nearly all messages are.  Others get NULL here and are
left to the JSON parser, which also judges what is not valid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pastcast.udf_shipping import ship_by_value

ship_by_value(__name__)

_NUMBER = r"(?:0|-?[1-9][0-9]{0,14})(?:\.[0-9]{1,14})?"
#: The symbol may hold printable ASCII without quote, comma and backslash.
PLAIN = rf'^\{{(?:"[0-9]{{8}}": ?(?:{_NUMBER}|"{_NUMBER}"|null), ?)+"symb": ?"[ !#-+\--\[\]-~]*"\}}$'
_FIELDS = pa.struct([("symb", pa.string()), ("labels", pa.list_(pa.string())), ("prices", pa.list_(pa.float64()))])


def _decode(texts: pa.Array) -> pa.Array:
    """symb, labels and prices of every plain text that has a price; NULL for the others."""
    plain = pc.fill_null(pc.match_substring_regex(texts, PLAIN), False)
    chosen = texts.filter(plain).cast(pa.string())
    fields = pc.split_pattern(chosen, ",")
    ends = fields.offsets.to_numpy()[1:] - fields.offsets[0].as_py()
    flat = pc.utf8_ltrim(fields.flatten(), " {").cast(pa.binary())
    is_bar = np.ones(len(flat), dtype=bool)
    is_bar[ends - 1] = False
    symb = pc.replace_substring_regex(flat.filter(pa.array(~is_bar)).cast(pa.string()), r'^"symb": ?"(.*)"\}$', r"\1")

    bars, owner = flat.filter(pa.array(is_bar)), np.repeat(np.arange(len(chosen)), np.diff(ends, prepend=0) - 1)
    labels = pc.binary_slice(bars, 1, 9).cast(pa.string())
    days = labels.cast(pa.int32()).to_numpy()
    unsorted = owner[1:][(np.diff(days) <= 0) & (owner[1:] == owner[:-1])]
    closes = pc.utf8_trim(pc.binary_slice(bars, 11, 64).cast(pa.string()), ' "')
    priced = pc.not_equal(closes, "null")
    counts = np.bincount(owner[priced.to_numpy(zero_copy_only=False)], minlength=len(chosen))
    starts = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    decoded = pa.StructArray.from_arrays(
        [symb, pa.ListArray.from_arrays(starts, labels.filter(priced)), pa.ListArray.from_arrays(starts, closes.filter(priced).cast(pa.float64()))],
        fields=list(_FIELDS),
    )
    # Back to one row per text.
    usable = counts > 0
    usable[unsorted] = False
    place = np.full(len(texts), -1)
    place[plain.to_numpy(zero_copy_only=False)] = np.where(usable, np.arange(len(chosen)), -1)
    return decoded.take(pa.array(place, mask=place < 0))


def decode_plain(text: Column) -> Column:
    """struct<symb, labels, prices> of a plain message given as binary, or NULL."""
    return F.arrow_udf(_decode, "symb string, labels array<string>, prices array<double>")(text)
