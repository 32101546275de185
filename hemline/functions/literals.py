"""Reading Python-literal text scraped into the catalog.

Descriptions arrive as the printed form of a Python list of one-key dicts
(single or double quotes, escapes such as \\xa0, bare None) and image lists
as a printed list of strings. JSON readers reject or corrupt parts of that
syntax, so these columns are decoded by the standard library's
``ast.literal_eval`` in Arrow-batched pandas UDFs: one vectorised call per
batch on the executors, nothing gathered on the driver.
"""

from __future__ import annotations

import ast
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

DESCRIPTION_FIELDS = StructType([
    StructField("parsed", BooleanType()),
    StructField("brand", StringType()),
    StructField("about_me", StringType()),
])
IMAGES_FIELDS = StructType([
    StructField("parsed", BooleanType()),
    StructField("items", ArrayType(StringType())),
])

# Ship these helpers to executors by value, so workers need no copy of the
# package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _literal_list(text):
    """The list a text denotes as a Python literal, else None."""
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except Exception:  # malformed text of any kind parses to nothing
        return None
    return value if isinstance(value, list) else None


def _first_value(items, key):
    for item in items:
        if isinstance(item, dict) and key in item:
            value = item[key]
            if value is None:
                return None
            return storable(value if isinstance(value, str) else str(value))
    return None


def storable(text: str) -> str:
    """Text that can be written as UTF-8.

    Escapes may spell a character as two surrogates, which are joined here; a
    surrogate without its partner becomes the replacement character.
    """
    try:
        text.encode()
    except UnicodeEncodeError:
        return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    return text


@pandas_udf(DESCRIPTION_FIELDS)
def _parse_description(texts: pd.Series) -> pd.DataFrame:
    parsed, brands, materials = [], [], []
    for text in texts:
        items = _literal_list(text)
        parsed.append(items is not None)
        if items is None:
            brands.append(None)
            materials.append(None)
        else:
            brands.append(_first_value(items, "Brand"))
            materials.append(_first_value(items, "About Me"))
    return pd.DataFrame({"parsed": parsed, "brand": brands, "about_me": materials})


@pandas_udf(IMAGES_FIELDS)
def _parse_images(texts: pd.Series) -> pd.DataFrame:
    parsed, items = [], []
    for text in texts:
        values = _literal_list(text)
        parsed.append(values is not None)
        items.append(None if values is None else
                     [None if v is None else storable(str(v)) for v in values])
    return pd.DataFrame({"parsed": parsed, "items": items})


def parse_description(c) -> Column:
    """Struct of (parsed, brand, about_me) from a description text.

    brand and about_me are the values of the first dict element holding the
    key 'Brand' or 'About Me'; null when the text is null, malformed, not a
    list, lacks the key, or the value is None.
    """
    return _parse_description(F.col(c) if isinstance(c, str) else c)


def parse_images(c) -> Column:
    """Struct of (parsed, items) from an image-list text."""
    return _parse_images(F.col(c) if isinstance(c, str) else c)
