"""Probabilistic deduplication of company records on Spark."""

import sys

from pyspark import cloudpickle

from firmfold.model import HAND_SET_MODEL, Model
from firmfold.operators.cleaning import clean_records
from firmfold.operators.clustering import cluster_records
from firmfold.operators.representatives import attach_representatives
from firmfold.operators.scoring import predict
from firmfold.operators.training import train
from firmfold.plans.dedupe import Run, dedupe_csv, dedupe_table, deduplicate, load_csv
from firmfold.plans.summary import RunSummary
from firmfold.settings import (
    STRICT_SETTINGS,
    BlockingRule,
    Comparison,
    Level,
    Settings,
    edit_rule,
    minhash_rule,
    name_comparison,
    prefix_rule,
)
from firmfold.sources.documents import (
    bundled_settings,
    load_model,
    load_settings,
    save_model,
)
from firmfold.storage.scratch import name_local_folder, scratch_scope

# Pickle functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "HAND_SET_MODEL",
    "STRICT_SETTINGS",
    "BlockingRule",
    "Comparison",
    "Level",
    "Model",
    "Run",
    "RunSummary",
    "Settings",
    "attach_representatives",
    "bundled_settings",
    "clean_records",
    "cluster_records",
    "dedupe_csv",
    "dedupe_table",
    "deduplicate",
    "edit_rule",
    "load_csv",
    "load_model",
    "load_settings",
    "minhash_rule",
    "name_comparison",
    "name_local_folder",
    "predict",
    "prefix_rule",
    "save_model",
    "scratch_scope",
    "train",
]
