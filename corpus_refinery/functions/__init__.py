"""Column builders: text normalization, URL domain, token counts, gate rules and time parsing."""

from corpus_refinery.functions.rules import Rule, default_rules, failed_rules, verdict
from corpus_refinery.functions.text import approx_tokens, char_length, clean_text, url_domain

__all__ = [
    "Rule",
    "approx_tokens",
    "char_length",
    "clean_text",
    "default_rules",
    "failed_rules",
    "url_domain",
    "verdict",
]
