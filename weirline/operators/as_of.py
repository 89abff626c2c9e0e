"""As-of joins: match each row to the latest update at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct, to_json

from weirline.operators.ordered import ARRIVAL_ORDER, with_running
from weirline.operators.search import SortedConstants

MAX_INLINE_BYTES = 1 << 20


def join_as_of(
    df: DataFrame,
    updates: DataFrame,
    output_col: str,
    keys: Sequence[str] = (),
    max_inline_bytes: int = MAX_INLINE_BYTES,
) -> DataFrame:
    """Add the struct ``output_col``: the key's latest update, in arrival order, with ``ts`` at or before the row's.

    The struct is null if there is no such update, and null join keys never match. Both sides need ``ts`` and ``seq``.

    If there are no join keys and the updates fit in ``max_inline_bytes``, they are inlined in the query plan and
    looked up by binary search, avoiding a shuffle. Otherwise both sides are unioned into one timeline and the
    latest update is forward-filled. Neither strategy requires a cross join.
    """
    payload_cols = [
        column for column in updates.columns if column not in (*ARRIVAL_ORDER, *keys)
    ]
    update = struct(*ARRIVAL_ORDER, *payload_cols)

    if not keys:
        count, size_bytes = updates.agg(
            F.count("*"), F.sum(octet_length(to_json(update)))
        ).first()
        if (size_bytes or 0) <= max_inline_bytes:
            history = SortedConstants.fetch(
                updates.select(*ARRIVAL_ORDER, *payload_cols), count
            )
            indexed = history.with_count(
                df, output_col, lambda entry: entry["ts"] <= col("ts")
            )
            return indexed.withColumn(output_col, history.at(col(output_col) - 1))

    valid_updates = updates.dropna(subset=list(keys)) if keys else updates
    timeline = valid_updates.select(
        *keys, *ARRIVAL_ORDER, lit(False).alias("_asks"), update.alias("_update")
    ).unionByName(df.withColumn("_asks", lit(True)), allowMissingColumns=True)
    forward_filled = with_running(
        timeline, keys, ["ts", "_asks", "seq"], maxima={output_col: col("_update")}
    )
    return forward_filled.filter("_asks").select(*df.columns, output_col)
