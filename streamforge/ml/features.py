"""Feature preparation stages that are saved with a model.

Every preparation step is a pipeline stage, so a saved ``PipelineModel``
carries its fills, indices and scales and scoring refits nothing.
"""

from __future__ import annotations

from pyspark.ml.feature import Imputer, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_values(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Replace nulls and NaNs of the given columns by fixed values."""
    return df.na.fill(values)


def fill_and_keep_complete(columns: list[str], values: dict[str, float], required: list[str]) -> SQLTransformer:
    """A stage that fills fixed values, then leaves out rows still missing a required value.

    ``columns`` is the full input column list, kept in order.
    """
    select = []
    for c in columns:
        if c in values:
            select.append(f"CASE WHEN `{c}` IS NULL OR isnan(`{c}`) THEN {float(values[c])!r} ELSE `{c}` END AS `{c}`")
        else:
            select.append(f"`{c}`")
    complete = " AND ".join(f"`{c}` IS NOT NULL AND NOT isnan(`{c}`)" for c in required)
    filled = f"SELECT {', '.join(select)} FROM __THIS__"
    return SQLTransformer(statement=f"SELECT * FROM ({filled}) AS filled WHERE {complete}")


def median_imputer(columns: list[str]) -> Imputer:
    """Approximate medians (relative error 0.001) of non-null, non-NaN values."""
    return Imputer(strategy="median", inputCols=columns, outputCols=columns, relativeError=0.001)


def frequency_indexer(columns: list[str], suffix: str = "_index") -> StringIndexer:
    """Index labels by descending training frequency, ties by text; unseen and null get the label count."""
    return StringIndexer(
        inputCols=columns,
        outputCols=[f"{c}{suffix}" for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )


def assembler(columns: list[str], output: str = "features") -> VectorAssembler:
    """Pack numeric columns, in order, into one vector; a missing value fails the row."""
    return VectorAssembler(inputCols=columns, outputCol=output, handleInvalid="error")


def std_scaler(input_col: str = "features", output_col: str = "features_sc") -> StandardScaler:
    """Divide by the sample standard deviation without centring (0 when it is 0)."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=False, withStd=True)


def as_array(column: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(column))


def _names(spec: str | list[str]) -> list[str]:
    if isinstance(spec, str):
        return [n.strip() for n in spec.split(",") if n.strip()]
    return list(spec)


def training_columns(df: DataFrame, features: str | list[str], target: str | list[str], key: str | None = None) -> DataFrame:
    """Keep the feature columns and the first target, renamed ``label``.

    Names may be given as lists or as comma-joined text; ``key`` keeps a row
    key next to them.
    """
    feature_names = _names(features)
    label = _names(target)[0]
    keep = ([key] if key else []) + feature_names
    return df.select(*[F.col(c) for c in keep], F.col(label).alias("label"))
