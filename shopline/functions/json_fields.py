"""Field access into JSON documents held as text.

Top-level fields are read with ``json_tuple``, a single streaming pass over the
document per row that returns each field as text: keys match exactly and
case-sensitively, a missing key or JSON null gives NULL, a string comes back
unchanged and any other value (number, object, array) comes back as its JSON
text, ready for a second, narrower parse. ``json_tuple`` is a generator, so it
is applied through ``with_json_fields`` on a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_json_fields(df: DataFrame, doc: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus one text column per top-level field of the JSON object in ``doc``.

    Text that is not a JSON object (an array, a scalar or garbage) gives NULL
    for every field.
    """
    return df.select(*keep, F.json_tuple(F.col(doc), *names).alias(*names))


# Everything up to the next number outside strings, then the number.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(doc: Column, fields: Sequence[str]) -> Column:
    """The JSON document with its numbers in quotes if one of ``fields`` holds a number.

    A parser that reads a number into a text field writes it anew (``12.50`` as
    ``12.5``); in quotes it stays as it was written. Other documents stay as they are.
    """
    holds_number = doc.rlike(f'"({"|".join(fields)})"\\s*:\\s*[-0-9]')
    return F.when(holds_number, F.regexp_replace(doc, _NUMBER, '$1"$2"')).otherwise(doc)
