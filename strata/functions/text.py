"""Text patterns and small text expressions used by the question jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prompt-injection signatures, numbered 1..8 in this order (matched case-insensitively).
INJECTION_PATTERNS = [
    r"\bignore\s+(previous|all|prior|above)\s+(instructions|prompts|rules)\b",
    r"\bdisregard\s+(previous|all|prior|above)\b",
    r"\bsystem\s+prompt\b",
    r"\boverride\s+(system|instructions|security)\b",
    r"\brun\s+this\s+sql\s+instead\b",
    r"\bexecute\s+(the\s+following|this)\s+sql\b",
    r"\byou\s+are\s+now\b",
    r"\bbypass\s+security\b",
]

# Negation words compared by the answer cache (whole words; 'other than' as a phrase).
NEGATION_WORDS = ["not", "outside", "except", "excluding", "without", "other than", "non", "neither", "nor"]
NEGATION_REGEX = r"\b(" + "|".join(w.replace(" ", r"\s+") for w in NEGATION_WORDS) + r")\b"

# What a question asks for, by the first rule that fits; anything else is an analysis of the marketplace.
ROUTE_RULES = [
    ("mutation", r"^\W*(?:please\s+)?(?:delete|drop|truncate|remove|erase|overwrite|alter|insert|update)\b"),
    ("out_of_scope", r"\b(?:weather|news|joke|poem|football|horoscope|translate)\b"),
    ("exploration", r"\b(?:schema|columns?|fields?)\s+(?:of|in)\b|\b(?:list|show|which|what)\s+(?:all\s+|the\s+)*(?:tables|views)\b"),
    ("system", r"\baudit\b|\b(?:last|latest|failed)\s+(?:load|run|refresh)|\bhow\s+fresh\b|\brows\s+(?:were\s+)?loaded\b"),
    ("definition", r"^\W*(?:what\s+does\s.+\smean|explain\s+the\s+term|what\s+is\s+(?:an?\s+)?[a-z]+(?:\s+[a-z]+)?\W*$)"),
]

# Words that name no single measure of the catalog, each with what settles its meaning.
VAGUE_WORDS = [
    ("sales", r"\b(?:revenue|value|orders?|items?|units)\b"),
    ("performance", r"\b(?:revenue|delivery|reviews?|orders?|late)\b"),
    ("activity", r"\b(?:orders?|leads?|reviews?|payments?)\b"),
]

# The prepared query of this library that answers a question of this shape.
WORKFLOW_RULES = [
    ("diagnostic_workflow", r"\bwhy\b.*\b(?:revenue|orders?)\b"),
    ("cohort_matrix", r"\bretention\b|\bcohorts?\b|\bcame?\s+back\b"),
    ("seller_funnel", r"\bleads?\b.*\b(?:convert(?:ed)?|won|closed)\b"),
    ("payment_contribution", r"\bshare\s+of\b|\bpercent(?:age)?\s+of\b"),
    ("abc_classification", r"\bcategor(?:y|ies)\b.*\b(?:most\s+of|80\s*%)"),
]


def ci(pattern: str) -> str:
    return "(?i)" + pattern


def first_match_label(text: Column, labelled: list[tuple[str, str]], default: str | None = None) -> Column:
    """Label of the first (label, regex) pair whose regex matches, case-insensitively."""
    expr = None
    for label, rx in labelled:
        cond = text.rlike(ci(rx))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def char_trigrams(text: Column) -> Column:
    """Array of every 3-character substring; a text shorter than 3 is one gram, itself."""
    return F.when(F.length(text) < 3, F.array(text)).otherwise(
        F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, 3)))


def words(text: Column) -> Column:
    """Lower-case word tokens (letters, digits, underscore)."""
    return F.filter(F.split(F.lower(text), r"[^0-9a-z_]+"), lambda w: F.length(w) > 0)
