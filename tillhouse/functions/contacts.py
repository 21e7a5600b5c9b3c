"""Validation and normalization of email addresses and phone numbers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, translate, trim

# A local part, one @, then two or more dot-separated labels, with no ASCII whitespace anywhere.
_EMAIL_PATTERN = r"^[^@\s]++@[^@\s.]++(?:\.[^@\s.]++)++\z"


def is_email(text: Column) -> Column:
    """Return whether the trimmed text is a well-formed email address; false for null."""
    return coalesce(trim(text).rlike(_EMAIL_PATTERN), lit(False))


def normalize_email(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters only, as other case mappings vary by locale."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def normalize_phone(text: Column) -> Column:
    """Remove all non-digit characters."""
    return regexp_replace(text, "[^0-9]", "")
