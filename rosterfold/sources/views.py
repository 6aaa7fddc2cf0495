"""Spark SQL access to the warehouse: table views and SQL functions for matching."""

from rosterfold.schemas import WAREHOUSE_TABLES
from rosterfold.sources.warehouse import Warehouse

_SQL_FUNCTIONS = {
    "merge_contacts(a ARRAY<STRING>, b ARRAY<STRING>)": """sort_array(array_distinct(
        filter(coalesce(a, array()) || coalesce(b, array()), value -> trim(value) != '')))""",
    "trigrams(name STRING)": r"""array_distinct(regexp_extract_all(
        '  ' || regexp_replace(lower(coalesce(name, '')), r'[^\p{L}\p{Nd}]+', '  ') || ' ',
        r'(?=(  \S|.\S.)).', 1))""",
    "similarity(a STRING, b STRING)": """size(array_intersect(trigrams(a), trigrams(b)))
        / greatest(size(array_union(trigrams(a), trigrams(b))), 1)""",
}


def register_views(warehouse: Warehouse) -> None:
    """Register the current tables as temporary views and the helpers as temporary functions."""
    snapshot = warehouse.snapshot()
    for table in WAREHOUSE_TABLES:
        snapshot.read(table).createOrReplaceTempView(table.name)
    for signature, body in _SQL_FUNCTIONS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}"
        )
