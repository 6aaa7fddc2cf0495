import json
import random
from fractions import Fraction
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from rosterfold.functions import contacts, identifiers, json_text, trigrams, websites
from tests import plain
from tests.awkward import METADATA, NAMES, INVALID_JSON_ARRAYS, EDGE_CASE_ELEMENTS
from tests.build import df_from_tuples
from tests.compare import evaluate

CASES = {
    contacts.normalize_emails: {
        " B@X.example ; a@x.example,b@x.example/": ["a@x.example", "b@x.example"],
        "N/A": ["a", "n"],
        "a@x.example b@x.example": ["a@x.example b@x.example"],
        "\ta@x.example\t,\tÉ@x.example": ["\ta@x.example", "é@x.example"],
        " ; ": [],
        None: [],
    },
    contacts.normalize_phones: {
        "(555) 010-0002 ext. 9": ["5550100002"],
        "555-010-0002, ext 9": ["5550100002"],
        "555.010.0002 X12; 555-010-0002": ["5550100002"],
        "5550100002 x1\n5550100003": ["5550100002"],
        "+1 555 010 0002": ["15550100002"],
        "555/010-0002": ["0100002", "555"],
        "Fax: 555-010-0099": [],
        "Text 555-010-0002": [],
        "٥٥٥": [],
        None: [],
    },
    contacts.blank_to_null: {" a ": "a", "  ": None, "\t": "\t", " ": " ", None: None},
    websites.domain: {
        "https://x.example/a": "https:",
        " X.example/a": " x.example",
        "": "",
        None: None,
    },
    websites.host: {
        " HTTPS://www.X.example:80/a ": "x.example",
        "www.www.x.example?a.b": "www.x.example",
        "www.example": None,
        "h2://x.example": None,
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_cleaning_edge_cases(spark, function):
    assert evaluate(spark, function, list(CASES[function])) == list(
        CASES[function].values()
    )


def test_merge_contacts_drops_nulls_and_blanks_without_normalizing(spark):
    contacts_df = df_from_tuples(
        spark,
        "a array<string>, b array<string>",
        [(["b", None, " ", " a"], ["a", "b", "B"]), (None, None)],
    )
    merged_df = contacts_df.select(contacts.merge_contacts(F.col("a"), F.col("b")))
    assert [row[0] for row in merged_df.collect()] == [[" a", "B", "a", "b"], []]


def test_only_strict_fingerprint_distinguishes_value_boundaries(spark):
    people_df = df_from_tuples(
        spark,
        "emails array<string>, phones array<string>, name string",
        [
            (["aj@home.example", "alice@acme.example"], [], "Alice J."),
            ([], ["12", "34"], "A"),
            ([], ["1234"], "A"),
        ],
    )
    columns = [F.col(name) for name in people_df.columns]
    reference_row, split_row, concatenated_row = people_df.select(
        identifiers.fingerprint(*columns), identifiers.strict_fingerprint(*columns)
    ).collect()
    assert reference_row[0] == "cded15ac9541b49007225b57e14436dd"
    assert split_row[0] == concatenated_row[0]
    assert split_row[1] != concatenated_row[1]


def test_surrogate_ids_are_deterministic_uuids(spark):
    first_id, other_id, repeated_id = evaluate(
        spark, identifiers.surrogate_id, ["a", "b", "a"]
    )
    assert first_id == repeated_id != other_id
    assert str(UUID(first_id)) == first_id
    assert UUID(first_id).version == 8


def test_trigrams_match_python(spark):
    names = [*NAMES, None, "aaaa aa a", "x² ½ ٣"]
    actual = evaluate(
        spark, lambda name: trigrams.trigrams(trigrams.name_key(name)), names
    )
    assert [sorted(name_trigrams) for name_trigrams in actual] == [
        sorted(plain.trigrams(name)) for name in names
    ]


def test_fuzzy_threshold_is_inclusive(spark):
    expected = {
        ("Daniel Brown", "Brown, Daniel"): (13, 13, True),
        ("John Smith", "John A. Smith"): (11, 13, True),
        ("Ann Lee", "Ann B Lee"): (8, 10, True),
        ("Pat O'Brien", "Pat OBrien"): (9, 14, False),
        ("José Díaz", "Jose Diaz"): (5, 15, False),
        ("---", "---"): (0, 0, False),
        (None, "Ann"): (0, 4, False),
    }
    count_columns = trigrams.trigram_counts(
        trigrams.name_key(F.col("a")), trigrams.name_key(F.col("b"))
    )
    pairs_df = df_from_tuples(spark, "a string, b string", list(expected)).withColumns(
        count_columns
    )
    assert pairs_df.select(
        *count_columns, trigrams.meets_threshold(Fraction(4, 5))
    ).collect() == list(expected.values())


@pytest.fixture(scope="module")
def documents() -> list[str]:
    """Return valid JSON documents plus intentionally malformed and randomly corrupted ones."""
    rng = random.Random(0)
    valid_documents = [
        *METADATA,
        *EDGE_CASE_ELEMENTS,
        f"[{', '.join(EDGE_CASE_ELEMENTS)}]",
        r'["{}", "", {"": ""}]',
    ]

    def corrupt(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", *'[]{},:"\\ 0\n', "],["])
            + text[position + rng.randrange(2) :]
        )

    return [
        *valid_documents,
        *INVALID_JSON_ARRAYS[1:],
        "[1],[2]",
        *(corrupt(rng.choice(valid_documents)) for _ in range(600)),
    ]


def test_json_validity_matches_python(spark, documents):
    expected = [
        plain.parse_json_or_none(text, object) is not None or text.strip() == "null"
        for text in documents
    ]
    assert evaluate(spark, json_text.is_json, documents) == expected


def test_json_elements_preserve_types(spark, documents):
    actual = evaluate(spark, json_text.json_elements, documents)
    decoded = [items and [json.loads(item) for item in items] for items in actual]
    assert decoded == [plain.parse_json_or_none(text, list) for text in documents]


def test_json_strings_are_not_parsed_as_objects(spark, documents):
    actual = evaluate(spark, json_text.json_objects, documents)
    expected = (plain.parse_json_or_none(text, list) or [] for text in documents)
    assert [
        [(item or "").startswith("{") for item in items or []] for items in actual
    ] == [[isinstance(item, dict) for item in items] for items in expected]


def test_json_objects_round_trip_through_entries(spark, documents):
    actual = evaluate(
        spark,
        lambda text: json_text.json_object(json_text.json_entries(text)),
        documents,
    )
    assert [text and json.loads(text) for text in actual] == [
        plain.parse_json_or_none(text, dict) for text in documents
    ]
