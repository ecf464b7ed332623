"""Turn the top-level keys of a JSON column into text columns."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_name(key: str) -> str:
    """Output name of a key: '/', '-' and spaces become '_', lower case."""
    return re.sub(r"[/\- ]", "_", key).lower()


def discover_keys(df: DataFrame, json_col: str) -> list[str]:
    """Distinct top-level keys over the whole column, sorted.

    Runs as a distributed distinct; only key names reach the driver.
    """
    keys = df.select(F.explode(F.json_object_keys(F.col(json_col))).alias("k")).distinct()
    return sorted(r["k"] for r in keys.collect())


def flatten_json(df: DataFrame, json_col: str, id_col: str, keys: list[str] | None = None) -> DataFrame:
    """``id_col`` and one text column per JSON key (NULL where a row lacks it).

    The document is parsed once per row against a struct of all keys.  Where
    several keys map to one name, the later ones in sort order get a number.
    """
    if keys is None:
        keys = discover_keys(df, json_col)
    names: dict[str, str] = {}
    for k in keys:
        base = n = column_name(k)
        number = 1
        while n in names or n == id_col.lower():
            number += 1
            n = f"{base}_{number}"
        names[n] = k
    if not keys:
        return df.select(F.col(id_col))
    ddl = ", ".join("`{}` string".format(k.replace("`", "``")) for k in keys)
    parsed = df.select(F.col(id_col), F.from_json(F.col(json_col), ddl).alias("_document"))
    document = F.col("_document")
    return parsed.select(F.col(id_col), *[document.getField(k).alias(n) for n, k in names.items()])
