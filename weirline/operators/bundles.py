"""Tagged unions of rows with different schemas, for streams and state that must be handled as one DataFrame."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct


def tagged_union(**parts: DataFrame) -> DataFrame:
    """Union all ``parts``, wrapping each row in a struct column named after its part. The other columns are null."""
    wrapped = (df.select(struct("*").alias(name)) for name, df in parts.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), wrapped)


def extract_union_part(union_df: DataFrame, name: str) -> DataFrame:
    """Return the rows of one part of a tagged union, with their original columns."""
    return union_df.filter(isnotnull(name)).select(f"{name}.*")
