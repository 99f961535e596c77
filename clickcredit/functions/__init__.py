"""Column expressions shared by the operators: channel tests, exact ratios and closing-reason folding."""

from clickcredit.functions.channels import ORGANIC, PURCHASE_STATUS, is_organic, is_paid, source_type
from clickcredit.functions.ratios import rounded_ratio
from clickcredit.functions.reasons import normalised_reason

__all__ = [
    "ORGANIC",
    "PURCHASE_STATUS",
    "is_organic",
    "is_paid",
    "normalised_reason",
    "rounded_ratio",
    "source_type",
]
