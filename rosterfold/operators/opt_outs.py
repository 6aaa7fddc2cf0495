"""Remove opted-out emails and phone numbers from every table that stores them.

A stored *value* is an element of a contact array, or a contact field of a person on a roster. It is
normalized like a roster field, so it may yield several contacts. The whole value is removed if any
of them has an opt-out request.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.contacts import NORMALIZERS, coalesce_to_empty_array
from rosterfold.functions.json_text import (
    json_array,
    json_elements,
    json_entries,
    json_list,
    json_object,
    json_objects,
)
from rosterfold.operators.joins import lookup, make_key_prefilter
from rosterfold.operators.lookups import CONTACT_KEY
from rosterfold.operators.members import parse_person_fields
from rosterfold.runtime.scratch import materialize
from rosterfold.schemas import AGENTS, GOLDEN, MEMBERS, ROSTERS, Table

Test = Callable[[Column], Column]


@dataclass(frozen=True)
class _ContactArrayColumn:
    """An array column containing values of one contact kind."""

    column: str
    kind: str

    def values(self) -> Column:
        return F.col(self.column)

    def without(self, should_remove: Test) -> Column:
        return F.filter(self.column, lambda value: ~should_remove(value))


class _ContactJsonColumn(_ContactArrayColumn):
    """A contact column stored as a JSON array."""

    def values(self) -> Column:
        return json_array(F.col(self.column))

    def without(self, should_remove: Test) -> Column:
        raw_elements = json_elements(F.col(self.column))
        retained = F.zip_with(
            self.values(),
            raw_elements,
            lambda value, text: F.when(~should_remove(value), text),
        )
        return json_list(F.array_compact(retained))


class _PeopleJsonColumn(_ContactArrayColumn):
    """A JSON array of person objects, each with one contact value in the field named by `kind`."""

    def values(self) -> Column:
        return F.transform(
            json_objects(F.col(self.column)),
            lambda e: parse_person_fields(e)[self.kind],
        )

    def without(self, should_remove: Test) -> Column:
        def nullify_contact(key: Column, value: Column) -> Column:
            return F.when(key == self.kind, "null").otherwise(value)

        def redact_person(element: Column) -> Column:
            redacted = json_object(
                F.transform_values(json_entries(element), nullify_contact)
            )
            return F.when(
                should_remove(parse_person_fields(element)[self.kind]), redacted
            ).otherwise(element)

        return json_list(F.transform(json_elements(F.col(self.column)), redact_person))


_CONTACT_COLUMNS = {
    GOLDEN: (
        _ContactArrayColumn("emails", "email"),
        _ContactArrayColumn("phone_numbers", "phone"),
    ),
    MEMBERS: (
        _ContactArrayColumn("email_normalized", "email"),
        _ContactArrayColumn("phone_normalized", "phone"),
    ),
    AGENTS: (
        _ContactJsonColumn("email", "email"),
        _ContactJsonColumn("email_clean", "email"),
        _ContactJsonColumn("phone", "phone"),
        _ContactJsonColumn("phone_digits", "phone"),
    ),
    ROSTERS: (
        _PeopleJsonColumn("team_members", "email"),
        _PeopleJsonColumn("team_members", "phone"),
    ),
}
PURGED_TABLES = tuple(_CONTACT_COLUMNS)


def find_affected_rows(df: DataFrame, table: Table, requests: DataFrame) -> DataFrame:
    """Return rows containing any contact in `requests`, with the matches by kind in `opt_outs`."""
    key = table.primary_key
    kind_structs = (
        F.struct(F.lit(kind), _collect_contacts(table, kind)) for kind in NORMALIZERS
    )
    contacts = df.select(
        key, F.inline(F.array(*kind_structs)).alias("kind", "contacts")
    )
    contacts = contacts.withColumn("contact", F.explode("contacts")).drop("contacts")
    matches = lookup(
        contacts.transform(make_key_prefilter(requests, CONTACT_KEY)),
        requests,
        CONTACT_KEY,
        "left_semi",
    )
    contact_sets = (
        F.expr(f"collect_set(IF(kind = '{k}', contact, NULL)) AS {k}")
        for k in NORMALIZERS
    )
    opt_outs = materialize(
        matches.groupBy(key).agg(F.struct(*contact_sets).alias("opt_outs"))
    )
    return df.transform(make_key_prefilter(opt_outs, [key])).join(opt_outs, key)


def remove_requested_contacts(affected: DataFrame, table: Table) -> DataFrame:
    """Remove opted-out values from `find_affected_rows` output, counting them by kind in `removed`."""

    def make_opt_out_predicate(kind: str) -> Test:
        return lambda value: F.arrays_overlap(
            NORMALIZERS[kind](value), F.col("opt_outs")[kind]
        )

    counts = (
        F.size(F.filter(_values(table, k), make_opt_out_predicate(k))).alias(k)
        for k in NORMALIZERS
    )
    df = affected.withColumn("removed", F.struct(*counts))
    for spec in _CONTACT_COLUMNS[table]:
        should_remove = make_opt_out_predicate(spec.kind)
        redacted = F.when(
            F.exists(spec.values(), should_remove), spec.without(should_remove)
        )
        df = df.withColumn(spec.column, redacted.otherwise(F.col(spec.column)))
    return df


def build_purge_report(purged: DataFrame, table: Table) -> DataFrame:
    """Report the `removed_values` count and `remaining` contacts per purged row and contact kind."""
    kind_structs = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.col("removed")[kind].cast("long").alias("removed_values"),
            _collect_contacts(table, kind).alias("remaining"),
        )
        for kind in NORMALIZERS
    )
    return purged.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.primary_key).alias("record_id"),
        F.inline(F.array(*kind_structs)),
    ).where("removed_values > 0")


def _values(table: Table, kind: str) -> Column:
    return F.concat(
        *(
            coalesce_to_empty_array(spec.values())
            for spec in _CONTACT_COLUMNS[table]
            if spec.kind == kind
        )
    )


def _collect_contacts(table: Table, kind: str) -> Column:
    normalized = F.transform(_values(table, kind), NORMALIZERS[kind])
    return F.sort_array(F.array_distinct(F.flatten(normalized)))
