"""Match keys (the `clues` column) that the match model uses to identify a person.

They are more lenient than the four matching rules: accents, country codes, word order, quoted
nicknames and credentials are ignored, and weaker levels cover typos, initials and changed domains.
A match key is a 64-bit integer: a hash of its text, with the level index in the lowest bits.
"""

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.operators.matching import agents_as_people, members_as_people

# Agreement levels for each field, strongest first.
LEVELS_BY_FIELD = {
    "email": ("own_address", "address", "mailbox"),
    "phone": ("number",),
    "name": ("full", "close", "initial", "incomparable", "given"),
}
LEVELS = tuple(level for levels in LEVELS_BY_FIELD.values() for level in levels)
_LEVEL_BITS = (len(LEVELS) - 1).bit_length()

# Name tokens that do not identify a person: generational suffixes, credentials and particles.
_NAME_STOP_WORDS = "jr|sr|ii|iii|iv|pa|llc|assn|licensed|broker|realtor|de|la|van|von"
# Maps Latin letters with diacritics to their ASCII base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}

# SQL for each level's array of key strings, over the columns from `_parse_person_fields`.
_COMMON_KEY_EXPRS = {
    "address": "addresses",
    "mailbox": r"transform(addresses, a -> regexp_replace(a, r'@.*|\P{L}', ''))",
    "number": "numbers",
    "full": "transform(surnames, s -> given || ' ' || s)",
    # One full name part plus a prefix or suffix of the other tolerates a typo or a shortened given
    # name. Concatenating all words tolerates a misplaced space.
    "close": """array(concat_ws('', words)) || flatten(transform(surnames, s -> array(
        given || ' ' || left(s, 3) || '-', given || ' -' || right(s, 4),
        left(given, 2) || '- ' || s, '-' || right(given, 2) || ' ' || s)))""",
    "given": "array(given)",
}
_MEMBER_KEY_EXPRS = _COMMON_KEY_EXPRS | {
    # An address containing part of the member's name is personal, not an office's or a colleague's.
    "own_address": """filter(addresses, a -> exists(words,
        w -> length(w) > 2 AND contains(substring_index(a, '@', 1), left(w, 4))))""",
    "initial": f"IF(length(given) = 1, {_COMMON_KEY_EXPRS['full']}, array())",
    "incomparable": "array(script)",
}
_AGENT_KEY_EXPRS = _COMMON_KEY_EXPRS | {
    "own_address": "addresses",
    # The agent's known email local parts, plus common corporate patterns derived from the name.
    "mailbox": f"""{_COMMON_KEY_EXPRS["mailbox"]} || array(given, given || get(surnames, 0),
        left(given, 1) || get(surnames, 0), given || left(get(surnames, 0), 1))""",
    "initial": "transform(surnames, s -> left(given, 1) || ' ' || s)",
    # A name that is missing or written in a different script does not count as a mismatch.
    "incomparable": "array_remove(array('latin', 'other'), script) || array('none')",
}


def level_index_sql(key_expr: str) -> str:
    """Return the SQL expression for a match key's index in `LEVELS`."""
    return f"int({key_expr} & {2**_LEVEL_BITS - 1})"


def extract_member_match_keys(members: DataFrame) -> DataFrame:
    """Return each member's `person_id`, `team_id` and match keys (`clues`)."""
    return _extract_match_keys(members_as_people(members), _MEMBER_KEY_EXPRS)


def extract_agent_match_keys(agents: DataFrame) -> DataFrame:
    """Return each agent's `person_id`, `team_id` and match keys (`clues`)."""
    return _extract_match_keys(agents_as_people(agents), _AGENT_KEY_EXPRS)


def _extract_match_keys(people: DataFrame, key_exprs: dict[str, str]) -> DataFrame:
    hashed_exprs = (
        f"transform({key_exprs[level]}, t -> IF(t != '', xxhash64(t) << {_LEVEL_BITS} | {index}, NULL))"
        for index, level in enumerate(LEVELS)
    )
    match_keys_expr = (
        f"array_distinct(array_compact({' || '.join(hashed_exprs)})) AS clues"
    )
    return _parse_person_fields(people).selectExpr(
        "person_id", "team_id", match_keys_expr
    )


def _parse_person_fields(people: DataFrame) -> DataFrame:
    """Parse each person's `given` name, `surnames`, `script`, email `addresses` and phone `numbers`."""
    name = F.lower(F.coalesce("name", F.lit("")))
    unaccented = F.translate(
        name, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    normalized = F.when(
        F.octet_length("name") > F.length("name"), unaccented
    ).otherwise(name)
    cleaned = F.regexp_replace(
        normalized, rf"""[\p{{M}}']|["(].*?[")]|\b({_NAME_STOP_WORDS})\b""", ""
    )
    given_first = F.regexp_replace(cleaned, r"(?s)\A([^,]*),(.*)", "$2 $1")
    digits = F.regexp_replace(F.concat_ws(",", "phones"), "[^0-9,]", "")
    extraction_specs = {
        "words": (given_first, r"\p{L}+"),
        "addresses": (F.lower(F.concat_ws(" ", "emails")), r"[^\s:@]+@[^\s:@]+"),
        "numbers": (digits, r"(?!(\d)\1{9})\d{10}\b"),
    }
    return people.withColumns(
        {
            col_name: F.regexp_extract_all(text, F.lit(pattern), 0)
            for col_name, (text, pattern) in extraction_specs.items()
        }
    ).selectExpr(
        "*",
        "get(words, 0) AS given",
        "filter(words, (word, place) -> place > 0 AND length(word) > 1) AS surnames",
        "IF(size(words) = 0, 'none', IF(words[0] RLIKE '[a-z]', 'latin', 'other')) AS script",
    )
