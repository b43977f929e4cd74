"""Replace PII and credentials with surrogates using only built-in DataFrame functions."""

from curbhouse.llm.pii.replacement import replace_personal_data

__all__ = ["replace_personal_data"]
