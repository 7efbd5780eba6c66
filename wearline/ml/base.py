"""Shared stage utilities: param handling, and conversion between vectors and the scalar columns that operators use."""

from collections.abc import Callable, Mapping
from typing import Any, ClassVar, Self

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.errors import MissingInputError
from wearline.functions.sql import array, literal, quoted


class ParamsOnlyStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that persist only their params. The constructor and `setParams` take them as keywords."""

    DEFAULTS: ClassVar[Mapping[str, Any]] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        """Set the named params."""
        return self._set(**params)


def param(name: str, doc: str, type_converter: Callable[[Any], Any]) -> Param:
    """Create a ``Param`` to declare as a class attribute of a stage."""
    return Param(Params._dummy(), name, doc, type_converter)


def get_feature_names(df: DataFrame, column: str) -> list[str]:
    """Return a vector column's feature names from its ``VectorAssembler`` metadata, defaulting to index-based names."""
    if column not in df.columns or not isinstance(
        df.schema[column].dataType, VectorUDT
    ):
        raise MissingInputError(f"There is no vector column '{column}'")
    ml_attr = df.schema[column].metadata.get("ml_attr", {})
    size = ml_attr.get("num_attrs") or sum(
        len(vector) for (vector,) in df.select(quoted(column)).take(1)
    )
    names_by_idx = {
        attr["idx"]: attr.get("name")
        for attrs in ml_attr.get("attrs", {}).values()
        for attr in attrs
    }
    return [names_by_idx.get(idx) or f"{column}_{idx}" for idx in range(size)]


def expand_vector(df: DataFrame, column: str, size: int) -> tuple[DataFrame, list[str]]:
    """Add one scalar column per vector element, and return the DataFrame and the new column names.

    The query fails at execution time if a vector's length differs from `size`.
    """
    cols = [f"_slot_{idx}" for idx in range(size)]
    error_expr = f"raise_error({literal(f'Column {column} must hold vectors of {size} features')})"
    array_df = df.withColumn("_slots", vector_to_array(F.col(quoted(column))))
    checked_df = array_df.withColumn(
        "_slots", F.expr(f"if(size(_slots) = {size}, _slots, {error_expr})")
    )
    return (
        checked_df.selectExpr(
            "* EXCEPT (_slots)",
            *(f"_slots[{idx}] AS {c}" for idx, c in enumerate(cols)),
        ),
        cols,
    )


def assemble_vector(names_by_col: Mapping[str, str], output_col: str) -> Column:
    """Build a vector column from a mapping of scalar columns to feature names, storing the names as metadata."""
    attrs = [
        {"idx": idx, "name": name} for idx, name in enumerate(names_by_col.values())
    ]
    metadata = {"ml_attr": {"attrs": {"numeric": attrs}, "num_attrs": len(attrs)}}
    return array_to_vector(F.expr(array(names_by_col))).alias(
        output_col, metadata=metadata
    )


def positive_class_score(df: DataFrame, column: str = "probability") -> Column:
    """Return the class 1 score: the second element of a vector column, or a numeric column unchanged."""
    is_vector = isinstance(df.schema[column].dataType, VectorUDT)
    return (
        vector_to_array(F.col(quoted(column)))[1]
        if is_vector
        else F.col(quoted(column))
    )
