"""Run the pipeline as four checkpointed stages so that long jobs can be resumed."""

from functools import cached_property

from pyspark.sql import DataFrame

from firmfold.columns import ID
from firmfold.model import Model
from firmfold.operators.cleaning import clean_records, distinct_spellings
from firmfold.operators.clustering import cluster_spellings, label_records
from firmfold.operators.matching import graded_pairs
from firmfold.operators.representatives import attach_representatives
from firmfold.operators.scoring import matching_columns, score
from firmfold.settings import DEFAULT_SETTINGS, DEFAULT_THRESHOLD, Settings
from firmfold.storage.scratch import scratch_scope
from firmfold.storage.stores import StageStore, hash_parameters, fingerprint_rows


class StagedRun:
    """A deduplication run whose stages are checkpointed in ``folder``.

    Each method returns its stage's output, computing only the missing stages. Checkpoints are keyed
    by a hash of the input rows and every parameter that affects the stage, so they are never reused
    for different input or settings. A checkpoint is valid only once it is fully written.
    """

    def __init__(
        self,
        raw: DataFrame,
        folder: str,
        model: Model,
        settings: Settings = DEFAULT_SETTINGS,
        threshold: float = DEFAULT_THRESHOLD,
    ):
        self._columns = matching_columns(raw, settings)
        self._raw = raw.select(ID, *self._columns)
        self._store = StageStore(raw.sparkSession, folder)
        self._model = model
        self._settings = settings
        self._passing = model.passing(settings.comparisons, threshold)

    def cleaned_records(self) -> DataFrame:
        name = f"cleaned-{self._input_digest}"
        return self._store.stage(name, lambda: clean_records(self._raw, self._columns))

    def scored_pairs(self) -> DataFrame:
        """Return the matching spelling pairs, identifying each spelling by its first record id."""
        rules = self._settings.blocking_rules
        comparisons = self._settings.comparisons

        def build() -> DataFrame:
            pairs = graded_pairs(self._spellings(), rules, comparisons, self._passing)
            return score(pairs, self._model, self._settings)

        return self._stage("scored-pairs", build)

    def clusters(self) -> DataFrame:
        """Return the cleaned records with their ``cluster_id``."""

        def build() -> DataFrame:
            clustered = cluster_spellings(self._spellings(), self.scored_pairs())
            return label_records(self.cleaned_records(), clustered)

        return self._stage("clusters", build)

    def result(self) -> DataFrame:
        """Return the records with their clusters and representatives."""
        return self._stage("result", lambda: attach_representatives(self.clusters()))

    @cached_property
    def _input_digest(self) -> str:
        return fingerprint_rows(self._raw)

    def _spellings(self) -> DataFrame:
        return self._store.stage(
            f"spellings-{self._input_digest}",
            lambda: distinct_spellings(self.cleaned_records(), self._columns),
        )

    def _stage(self, name: str, build) -> DataFrame:
        version = hash_parameters(
            self._input_digest, self._settings, self._model, self._passing
        )
        with scratch_scope(self._raw.sparkSession):
            return self._store.stage(f"{name}-{version}", build)
