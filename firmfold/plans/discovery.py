"""Find companies that are mentioned in a feed but missing from the company table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.columns import CLUSTER, COUNTRY, ID, ID_L, NAME, RECORDS
from firmfold.graph.components import assign_clusters, connected_components
from firmfold.model import Model
from firmfold.operators.cleaning import distinct_spellings
from firmfold.operators.matching import find_best_matches, match_links
from firmfold.operators.representatives import representative
from firmfold.operators.scoring import matching_columns
from firmfold.settings import DEFAULT_THRESHOLD, Settings
from firmfold.storage.scratch import materialize


def unknown_companies(
    mentions: DataFrame,
    records: DataFrame,
    model: Model,
    settings: Settings,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return one row per cluster of cleaned mentions where no spelling matches a cleaned record.

    Filtering at the cluster level avoids reporting a badly misspelled mention of a known company.
    """
    columns = matching_columns(mentions, settings)
    rules = settings.blocking_rules
    comparisons = settings.comparisons
    passing_patterns = model.passing(comparisons, threshold)
    mention_spellings = materialize(distinct_spellings(mentions, columns))
    known_spellings = materialize(distinct_spellings(records, columns))

    links = match_links(mention_spellings, rules, comparisons, passing_patterns)
    members = assign_clusters(
        mention_spellings, connected_components(links, already_stars=True)
    )
    best_matches = find_best_matches(
        mention_spellings, rules, comparisons, passing_patterns, others=known_spellings
    )
    representative_expr = representative(NAME, COUNTRY)
    return (
        members.join(best_matches.select(ID_L), F.col(ID) == F.col(ID_L), "left")
        .groupBy(F.col(CLUSTER).alias("first_mention_id"))
        .agg(
            representative_expr[NAME].alias("representative_name"),
            representative_expr[COUNTRY].alias("representative_country"),
            F.sum(RECORDS).alias("mentions"),
            F.count("*").alias("spellings"),
            F.count(ID_L).alias("recognised"),
        )
        .filter("recognised = 0")
        .drop("recognised")
    )
