"""Validation and filtering of a film's persons, represented as structs of ``id``, ``name`` and ``role``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, transform, when

from reeldex.schema import ROLES


def credited_person(person_id: Column, name: Column, role: Column) -> Column:
    """Build the person struct used by the other functions in this module."""
    return struct(person_id.alias("id"), name.alias("name"), role.alias("role"))


def is_complete(person: Column) -> Column:
    """Return whether id, name and role are all non-null. Empty strings count as present."""
    return (
        person["id"].isNotNull()
        & person["name"].isNotNull()
        & person["role"].isNotNull()
    )


def skip_reason(person: Column) -> Column:
    """Return the reason a person is excluded from the document, or null if they are included."""
    return when(~is_complete(person), "incomplete").when(
        ~person["role"].isin(ROLES), "unknown_role"
    )


def persons_in_role(persons: Column, role: str) -> Column:
    """Return the id and name of each complete person whose role equals ``role``, preserving order."""
    matching_persons = F.filter(
        persons, lambda person: (person["role"] == role) & is_complete(person)
    )
    return transform(
        matching_persons,
        lambda person: struct(person["id"].alias("id"), person["name"].alias("name")),
    )
