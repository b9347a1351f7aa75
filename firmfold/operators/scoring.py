"""Convert comparison levels to match probabilities, and find matches and best candidates."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.columns import ID, ID_L, ID_R, PROBABILITY, RECORDS, REQUIRED_COLUMNS
from firmfold.conditions import get_referenced_columns
from firmfold.functions.rows import create_local_dataframe
from firmfold.functions.similarity import register_sql_functions
from firmfold.joins.skew import join_lookup
from firmfold.joins.tiles import join_blocks
from firmfold.limits import TILE_ROWS
from firmfold.model import Model
from firmfold.operators.blocking import match_key, filter_to_shared_blocks
from firmfold.operators.cleaning import distinct_spellings, require_columns
from firmfold.operators.comparison import pattern_index
from firmfold.operators.matching import find_best_matches, graded_pairs
from firmfold.settings import DEFAULT_SETTINGS, DEFAULT_THRESHOLD, Settings
from firmfold.storage.scratch import materialize

_IDS = "_ids"

# Expected number of sampled records for a spelling whose record count equals the tile row limit.
_SAMPLED_AT_LIMIT = 128


def matching_columns(records: DataFrame, settings: Settings) -> list[str]:
    """Return the name and country columns, plus any other record columns the settings reference.

    Fails fast if the settings reference an unknown column or contain invalid SQL.
    """
    rules = settings.blocking_rules
    comparisons = settings.comparisons
    require_columns(records, [ID, *REQUIRED_COLUMNS, *(c.column for c in comparisons)])
    referenced_columns = get_referenced_columns(rules, comparisons, records.columns)
    if reserved := {ID, RECORDS}.intersection(referenced_columns):
        raise ValueError(f"The settings may not match on the column {reserved.pop()}")
    columns = list(dict.fromkeys([*REQUIRED_COLUMNS, *referenced_columns]))

    levels = [level for comparison in comparisons for level in comparison.levels]
    conditions = [item.condition for item in (*rules, *levels) if item.condition]
    register_sql_functions(
        records.sparkSession, *conditions, *(rule.overlap for rule in rules)
    )
    try:
        records.select(*columns).selectExpr(
            *(key for rule in rules for key in rule.join_keys)
        )
        if conditions:
            pair_columns = (
                F.col(name).alias(f"{name}_{side}") for name in columns for side in "lr"
            )
            records.select(*pair_columns).filter(
                " AND ".join(f"({condition})" for condition in conditions)
            )
    except AnalysisException as error:
        reason = str(error).strip().splitlines()[0]
        raise ValueError(f"The settings do not fit the records: {reason}") from error
    return columns


def score(
    compared_pairs: DataFrame, model: Model, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``match_weight``, ``match_probability`` and, if configured, Bayes factors to the pairs."""
    comparisons = settings.comparisons
    index = pattern_index(comparisons)
    columns = {
        f"bf_{c.name}": F.lit(model.bayes_factors(c))[F.col(c.gamma_column)]
        for c in (comparisons if settings.retain_bayes_factors else ())
    }
    columns["match_weight"] = F.lit(list(model.weights(comparisons).values()))[index]
    columns[PROBABILITY] = F.lit(list(model.probabilities(comparisons).values()))[index]
    return compared_pairs.withColumns(columns)


def predict(
    records: DataFrame,
    model: Model,
    settings: Settings = DEFAULT_SETTINGS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the candidate pairs of cleaned records whose match probability meets the threshold.

    The probability depends only on a pair's levels, so the threshold is converted to a set of level
    patterns up front and other pairs are filtered out as early as possible. Only distinct spellings
    are compared. Each holds its record ids, so a match is expanded to record pairs in the task that
    finds it. This avoids writing the matches, which can far outnumber the records, to disk.
    """
    columns = matching_columns(records, settings)
    rules = settings.blocking_rules
    comparisons = settings.comparisons
    passing_patterns = model.passing(comparisons, threshold)
    records = records.select(ID, *columns)
    spellings, hot_records = _spellings_with_ids(records, columns)
    output_columns = [ID, *columns] if settings.retain_matching_columns else [ID]
    spelling_matches = graded_pairs(
        spellings, rules, comparisons, passing_patterns
    ).select(
        *(f"{name}_{side}" for name in (*output_columns, _IDS) for side in "lr"),
        match_key(rules, columns),
        *(comparison.gamma_column for comparison in comparisons),
    )
    pairs = _expand_to_record_pairs(spelling_matches, spellings, hot_records)
    canonical_columns = {
        f"{name}_{side}": F.expr(
            f"if({ID_L} < {ID_R}, `{name}_{side}`, `{name}_{other_side}`)"
        )
        for name in output_columns
        for side, other_side in ("lr", "rl")
    }
    return score(pairs.withColumns(canonical_columns), model, settings)


def _spellings_with_ids(
    records: DataFrame, columns: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return materialized spellings with their record ``_ids``, and the records of any hot spellings.

    A hot spelling, detected by sampling, has too many duplicates for one task to generate its pairs.
    Its ``_ids`` array is empty and its records are returned as (spelling id, record id) rows instead.
    """
    limit = TILE_ROWS.of(records.sparkSession)
    fraction = min(1.0, _SAMPLED_AT_LIMIT / limit)
    sampled = distinct_spellings(records.sample(fraction, seed=0), columns)
    hot_keys = sampled.filter(F.col(RECORDS) > limit * fraction).drop(ID)
    if hot_keys.isEmpty():
        return (
            materialize(
                distinct_spellings(records, columns, **{_IDS: F.collect_list(ID)})
            ),
            None,
        )
    flagged_records = join_lookup(
        records, materialize(hot_keys), columns, "left", nulls_match=True
    )
    ids = F.collect_list(F.when(F.isnull(RECORDS), F.col(ID)))
    spellings = materialize(distinct_spellings(flagged_records, columns, **{_IDS: ids}))
    hot_spellings = spellings.filter(F.size(_IDS) == 0).select(
        *columns, F.col(ID).alias("_crowd")
    )
    return spellings, join_lookup(
        records, hot_spellings, columns, nulls_match=True
    ).select("_crowd", ID)


def _expand_to_record_pairs(
    matches: DataFrame, spellings: DataFrame, hot_records: DataFrame | None
) -> DataFrame:
    """Expand each spelling match, including self-matches, to one row per record pair.

    Matches involving hot spellings are selected in a separate pass and expanded with tiled joins.
    """
    id_array_columns = [f"{_IDS}_{side}" for side in "lr"]
    pairs = matches
    for id_array_col, record_id_col in zip(id_array_columns, ("_copy_l", "_copy_r")):
        pairs = pairs.withColumn(record_id_col, F.explode(id_array_col)).drop(
            id_array_col
        )
    if hot_records is not None:
        id_mapping = materialize(
            hot_records.union(spellings.select(ID, F.explode(_IDS)))
        )
        hot_matches = materialize(
            matches.filter(F.least(*map(F.size, id_array_columns)) == 0).drop(
                *id_array_columns
            )
        )
        for join_key, record_id_col in ((ID_L, "_copy_l"), (ID_R, "_copy_r")):
            hot_matches = join_blocks(
                hot_matches, id_mapping.toDF(join_key, record_id_col), [join_key]
            )
        pairs = pairs.unionByName(hot_matches)
    unique_pairs = pairs.filter(f"{ID_L} <> {ID_R} OR _copy_l < _copy_r")
    record_ids = {ID_L: F.col("_copy_l"), ID_R: F.col("_copy_r")}
    return unique_pairs.withColumns(record_ids).drop("_copy_l", "_copy_r")


def match_to_known(
    records: DataFrame,
    known_spellings: DataFrame,
    model: Model,
    settings: Settings = DEFAULT_SETTINGS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add each cleaned record's best known match as ``best_id``, with its gammas and probability.

    known_spellings: the ``distinct_spellings`` of the known records.

    Ties are broken by smallest id. The new columns are null if no candidate meets the threshold.
    """
    columns = matching_columns(records, settings)
    spellings = materialize(distinct_spellings(records, columns).drop(RECORDS))
    rules = settings.blocking_rules
    comparisons = settings.comparisons
    candidates = filter_to_shared_blocks(
        known_spellings.select(*spellings.columns), spellings, rules
    )
    passing_patterns = model.passing(comparisons, threshold)
    best_matches = find_best_matches(
        spellings, rules, comparisons, passing_patterns, others=candidates
    )
    match_lookup = spellings.join(
        best_matches.withColumnsRenamed({ID_L: ID, ID_R: "best_id"}), ID
    ).drop(ID)
    return join_lookup(
        records, materialize(match_lookup), columns, "left", nulls_match=True
    )


def best_candidates(records: DataFrame, model: Model, settings: Settings) -> DataFrame:
    """Add each cleaned record's best match other than itself as ``best_id``, with gammas and probability.

    Ties are broken by smallest id and no threshold applies. Only the first two records of a spelling
    can be a best candidate, and all later duplicates have the same result as the second, so only
    those two are compared, regardless of the number of duplicates.
    """
    columns = matching_columns(records, settings)
    first_ids = records.groupBy(*columns).agg(F.min(ID).alias("_first"))
    flagged_records = materialize(
        join_lookup(records, first_ids, columns, nulls_match=True).withColumn(
            "_is_copy", F.col(ID) != F.col("_first")
        )
    )
    group_keys = ["_first", "_is_copy"]
    candidates = materialize(
        flagged_records.groupBy(*group_keys, *columns).agg(F.min(ID).alias(ID))
    )
    best_matches = find_best_matches(
        candidates.select(ID, *columns),
        settings.blocking_rules,
        settings.comparisons,
        model.probabilities(settings.comparisons),
    ).withColumnsRenamed({ID_L: ID, ID_R: "best_id"})
    match_lookup = candidates.select(ID, *group_keys).join(best_matches, ID).drop(ID)
    return join_lookup(flagged_records, match_lookup, group_keys, "left").drop(
        *group_keys
    )


def parameter_table(
    spark: SparkSession, model: Model, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per level with its label, m, u and ``weight`` = log2(m/u), null if m is 0."""
    rows = [
        (
            c.name,
            gamma,
            label,
            float(model.m[c.name][gamma]),
            float(model.u[c.name][gamma]),
        )
        for c in settings.comparisons
        for gamma, label in enumerate(c.labels)
    ]
    schema = "comparison string, gamma int, label string, m double, u double"
    return create_local_dataframe(spark, rows, schema).withColumn(
        "weight", F.expr("log2(m / u)")
    )
