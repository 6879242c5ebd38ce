"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

Loose patterns generate overlapping spans (`candidates`). Gradient-boosted trees score each span on its format and
context (`model`). Spans above a calibrated threshold are redacted, along with those confirmed by a strict rule
(`redaction`). Everything runs as one SQL expression per row, with no Python on the executors and no shuffle.
"""

from tallybin.llm.pii.candidates import KINDS
from tallybin.llm.pii.model import PiiModel, train_pii_model
from tallybin.llm.pii.practice import practice_texts
from tallybin.llm.pii.redaction import redact_pii

__all__ = ["KINDS", "PiiModel", "practice_texts", "redact_pii", "train_pii_model"]
