"""Column expressions for normalizing names and other uploaded strings."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, pandas_udf, trim


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. In uploads, ``NA``, ``null`` and spaces are literal values."""
    return nullif(text, lit(""))


def fold_name(text: Column | str) -> Column:
    """Trim spaces, normalize to Unicode NFC and convert to lowercase.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct names
    rather than to every trip row.
    """

    @pandas_udf("string")
    def normalize_and_lower(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: unicodedata.normalize("NFC", name).lower(), "ignore"
        )

    return normalize_and_lower(trim(text))
