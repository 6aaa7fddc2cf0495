"""Normalization and merging of names, emails and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters between multiple contacts in a single field.
SEPARATORS = ",;/"

# A valid email has a dot in its domain. A valid phone number has 10 to 15 digits that are not
# all the same.
VALID_EMAIL_PATTERN = r"\A[^@\s:]++@[^@\s:.]*+\.[^@\s:]*+\z"
VALID_PHONE_PATTERN = r"\A(?!(\d)\1*+\z)\d{10,15}\z"


def coalesce_to_empty_array(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def is_filled(text: Column) -> Column:
    """Return whether the text contains a non-space character, or null for null input."""
    return F.trim(text) != ""


def blank_to_null(text: Column) -> Column:
    """Trim spaces (but no other whitespace) and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def _sorted_distinct(values: Column) -> Column:
    return coalesce_to_empty_array(
        F.sort_array(F.array_distinct(F.array_remove(values, "")))
    )


def normalize_emails(field: Column) -> Column:
    """Split a free-text field into sorted, distinct, lowercase emails.

    Values are not validated, so `N/A` yields `a` and `n`. Fingerprints depend on this behaviour.
    """
    return _sorted_distinct(F.split(F.lower(F.trim(field)), rf"\s*[{SEPARATORS}]\s*"))


def normalize_phones(field: Column) -> Column:
    """Split a free-text field into sorted, distinct, digits-only phone numbers.

    Everything from an `x` to the next separator is treated as an extension and dropped. This also
    drops numbers labelled `Fax`.
    """
    digits = F.regexp_replace(field, f"[xX][^{SEPARATORS}]*|[^0-9{SEPARATORS}]", "")
    return _sorted_distinct(F.split(digits, f"[{SEPARATORS}]"))


NORMALIZERS = {"email": normalize_emails, "phone": normalize_phones}


def merge_contacts(*arrays: Column) -> Column:
    """Return the sorted union of contact arrays, without nulls or blanks. Values are unchanged."""
    values = F.concat(*(coalesce_to_empty_array(array) for array in arrays))
    return F.sort_array(F.array_distinct(F.filter(values, is_filled)))


def tag_contacts(emails: Column, phones: Column) -> Column:
    """Return the distinct non-null contacts as (kind, contact) structs, for use with `inline`."""

    def tag(kind: str, values: Column) -> Column:
        return F.transform(
            F.array_compact(F.array_distinct(coalesce_to_empty_array(values))),
            lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("contact")),
        )

    return F.concat(tag("email", emails), tag("phone", phones))


def is_valid_contact(kind: Column, contact: Column) -> Column:
    """Return whether the contact is a well-formed email or phone number, depending on `kind`."""
    is_email = contact.rlike(VALID_EMAIL_PATTERN)
    is_phone = contact.rlike(VALID_PHONE_PATTERN)
    return F.when(kind == "email", is_email).otherwise(is_phone)
