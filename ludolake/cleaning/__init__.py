"""Cleaning rules that convert raw all-string rows into typed silver rows."""

from ludolake.cleaning.rules import ON_UNREADABLE, OnUnreadable, Outcome, TableRules
from ludolake.cleaning.tables import SILVER_RULES

__all__ = ["ON_UNREADABLE", "SILVER_RULES", "OnUnreadable", "Outcome", "TableRules"]
