"""PII detection in text, using exact rules for common formats and a trained model for cases the rules miss."""

from marquee.llm.pii.detection import find_personal_data, redact
from marquee.llm.pii.examples import weak_examples
from marquee.llm.pii.model import KINDS, Example, SpanModel, fit
from marquee.llm.pii.rules import RULES

__all__ = [
    "KINDS",
    "RULES",
    "Example",
    "SpanModel",
    "find_personal_data",
    "fit",
    "redact",
    "weak_examples",
]
