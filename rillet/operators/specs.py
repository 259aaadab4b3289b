"""Resolution of a table of schema specs, in Arrow batches."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.specs import try_resolve

COLUMNS_TYPE = "array<struct<name:string,type:string>>"


@F.pandas_udf(COLUMNS_TYPE)
def _resolve(style: pd.Series, spec: pd.Series, topic: pd.Series) -> pd.Series:
    out = []
    for st, sp, tp in zip(style, spec, topic):
        cols = try_resolve(st, sp, tp) if isinstance(sp, str) else None
        out.append(None if cols is None else [{"name": n, "type": t} for n, t in cols])
    return pd.Series(out, dtype=object)


def resolve_specs(specs: DataFrame) -> DataFrame:
    """spec_id, valid and the resolved columns (null when invalid)."""
    cols = _resolve(F.col("style"), F.col("spec"), F.col("topic"))
    return specs.select("spec_id", cols.alias("columns")).select(
        "spec_id", F.col("columns").isNotNull().alias("valid"), "columns"
    )
