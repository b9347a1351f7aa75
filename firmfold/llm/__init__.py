"""Operators that prepare text, web pages, conversations and vectors as language-model data."""

from firmfold.llm.chat.linking import link_tool_calls
from firmfold.llm.chat.records import format_conversations
from firmfold.llm.decontamination import ErrorBudget, drop_contaminated, find_leaks
from firmfold.llm.mixing import document_sizes, draw_mix, plan_mix
from firmfold.llm.near_duplicates import (
    NEAR_COPIES,
    drop_near_duplicates,
    near_duplicate_classes,
)
from firmfold.llm.pages.extraction import extract_main_text, infer_wrappers
from firmfold.llm.pages.reputation import UrlRule, host_reputation, judge_urls
from firmfold.llm.repeated_passages import SIMILAR_PARAGRAPHS, remove_repeated_passages
from firmfold.llm.search import quantized_vectors, top_k
from firmfold.llm.secret_scan import SecretRules, find_secrets, redact_secrets
from firmfold.llm.toxicity.learning import learn_lexicon
from firmfold.llm.toxicity.lexicon import Lexicon, drop_toxic, score_toxicity

__all__ = [
    "NEAR_COPIES",
    "SIMILAR_PARAGRAPHS",
    "ErrorBudget",
    "Lexicon",
    "SecretRules",
    "UrlRule",
    "document_sizes",
    "draw_mix",
    "drop_contaminated",
    "drop_near_duplicates",
    "drop_toxic",
    "extract_main_text",
    "find_leaks",
    "find_secrets",
    "format_conversations",
    "host_reputation",
    "infer_wrappers",
    "judge_urls",
    "learn_lexicon",
    "link_tool_calls",
    "near_duplicate_classes",
    "plan_mix",
    "quantized_vectors",
    "redact_secrets",
    "remove_repeated_passages",
    "score_toxicity",
    "top_k",
]
