"""Select each cluster's representative record by longest name, then smallest id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.columns import CLUSTER, COUNTRY, ID, NAME, RESULT_COLUMNS
from firmfold.joins.skew import join_lookup


def representative(*fields: str) -> Column:
    """Build an aggregate returning the representative's ``unique_id`` and ``fields`` as a struct.

    Unlike a window, this allows partial aggregation within each partition, so a very large cluster
    is never shuffled to a single task. For duplicate ids, the fields break ties in the order given.
    """
    return F.min(F.struct((-F.length(NAME)).alias("shortness"), ID, *fields))


def with_representatives(
    members: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add the cluster's ``representative``, a struct of id, name and country, to each member."""
    representative_agg = representative(*tie_breakers, NAME, COUNTRY).alias(
        "representative"
    )
    return join_lookup(
        members, members.groupBy(CLUSTER).agg(representative_agg), [CLUSTER]
    )


def format_result(
    members: DataFrame, tie_breakers: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Select the result and ``keep`` columns, treating unclustered members as singleton clusters."""
    key_columns = [ID, *tie_breakers]
    is_representative = F.struct(*key_columns) == F.struct(
        *(f"representative.{name}" for name in key_columns)
    )
    return members.withColumns(
        {
            CLUSTER: F.coalesce(CLUSTER, ID),
            "representative_name": F.coalesce(f"representative.{NAME}", NAME),
            "representative_country": F.coalesce(f"representative.{COUNTRY}", COUNTRY),
            "is_representative": F.col("representative").isNull() | is_representative,
        }
    ).select(*RESULT_COLUMNS, *keep)


def attach_representatives(
    members: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Flag one representative per cluster and add its name and country to every member.

    members: cleaned records with a ``cluster_id``.
    tie_breakers: columns that distinguish members with the same id.
    """
    return format_result(with_representatives(members, tie_breakers), tie_breakers)


def sort_result(result: DataFrame) -> DataFrame:
    """Sort by cluster, descending name length and id, putting each cluster's representative first."""
    return result.orderBy(
        CLUSTER, F.length(NAME).desc(), ID, F.desc("is_representative")
    )
