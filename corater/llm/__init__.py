"""Text preprocessing for language model training. Nothing else in corater depends on this package."""

from corater.llm.chunks import read_tokenizer
from corater.llm.decontamination import MatchRule, drop_contaminated, find_leaks
from corater.llm.language import identify_languages, train_language_classifier
from corater.llm.licenses import scan_licenses
from corater.llm.packing import assemble_sequences, pack_documents
from corater.llm.personal_data import Trust, find_personal_data
from corater.llm.prefix_trie import build_prefix_trie
from corater.llm.quality import filter_quality, judge_quality, learn_quality_rules
from corater.llm.redaction import redact_personal_data
from corater.llm.repair import (
    repair_conversations,
    repaired_messages,
    summarise_repairs,
)
from corater.llm.repeats import find_repeats, remove_repeats
from corater.llm.simhash import drop_near_duplicates, near_duplicates
from corater.llm.threads import format_chats, thread_messages
from corater.llm.token_counts import count_tokens
from corater.llm.urls import SiteRule, judge_urls, mine_block_rules
from corater.llm.viterbi import EditCosts

__all__ = [
    "EditCosts",
    "MatchRule",
    "SiteRule",
    "Trust",
    "assemble_sequences",
    "build_prefix_trie",
    "count_tokens",
    "drop_contaminated",
    "drop_near_duplicates",
    "filter_quality",
    "find_leaks",
    "find_personal_data",
    "find_repeats",
    "format_chats",
    "identify_languages",
    "judge_quality",
    "judge_urls",
    "learn_quality_rules",
    "mine_block_rules",
    "near_duplicates",
    "pack_documents",
    "read_tokenizer",
    "redact_personal_data",
    "remove_repeats",
    "repair_conversations",
    "repaired_messages",
    "scan_licenses",
    "summarise_repairs",
    "thread_messages",
    "train_language_classifier",
]
