"""Lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.schema import KEY_COLS, MACHINE_COL


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join in which adaptive query execution can split a hot key across tasks.

    The lookup table grows with the data, so there is no broadcast hint: Spark broadcasts it only while it is below
    the session's threshold. Above that, skew handling applies only if the join has its own shuffle on both sides.
    The extra key hash condition forces that shuffle on a side already grouped by the keys, without replicating rows.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    conditions.append(
        F.hash(join_keys[0])
        == F.hash(
            F.col(key_aliases[join_keys[0]]).try_cast(df.schema[join_keys[0]].dataType)
        )
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_by_machine(
    df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join time series rows to a lookup with one row per machine, tolerating skewed machines."""
    return join_skewed(df, lookup_df, [MACHINE_COL], how)


def join_by_machine_and_time(readings_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join raw readings to a lookup on machine and timestamp, tolerating heavily duplicated keys."""
    return join_skewed(readings_df, lookup_df, KEY_COLS, "left")
