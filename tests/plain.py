"""Brute-force reference implementations of the operators in pure Python."""

import json
import unicodedata


def trigrams(name: str | None) -> set[str]:
    def alnum_or_space(char: str) -> str:
        category = unicodedata.category(char)
        return char if category.startswith("L") or category == "Nd" else " "

    words = "".join(map(alnum_or_space, (name or "").lower())).split()
    return {f"  {word} "[i : i + 3] for word in words for i in range(len(word) + 1)}


def parse_json_or_none(text: str | None, expected_type: type):
    """Parse strict JSON, returning None if it is invalid or not of the expected type."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def components(nodes: list[str], edges: list[tuple[str, str]]) -> dict[str, set[str]]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def split_csv_records(text: str) -> list[tuple[int, str]]:
    """Split CSV text into (starting line number, record text) pairs. It must end with a newline."""

    def find_record_end(start: int) -> int | None:
        state = "fresh"
        for pos, char in enumerate(text[start:], start):
            if state == "quoted":
                state = "closed" if char == '"' else state
            elif char == "\n":
                return pos
            elif char == ",":
                state = "fresh"
            elif state == ("bare" if char == '"' else "closed"):
                return None
            else:
                state = "quoted" if char == '"' else "bare"
        return None

    records, start = [], 0
    while start < len(text):
        end = (start and find_record_end(start)) or text.index("\n", start)
        records.append((text.count("\n", 0, start) + 1, text[start:end]))
        start = end + 1
    return records
