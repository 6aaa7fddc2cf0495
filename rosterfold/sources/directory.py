"""Team directory export: golden records as paginated JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rosterfold.operators.windows import OrderedGroups
from rosterfold.schemas import GOLDEN
from rosterfold.sources.editions import get_current_version, new_edition

PAGE_SIZE = 100

_SORT_COLUMNS = ("full_name", "agent_id")
_PERSON_COLUMNS = (
    *_SORT_COLUMNS,
    "designation",
    "emails",
    "phone_numbers",
    "needs_review",
)
_PAGE_SCHEMA = (
    StructType()
    .add("source_team_id", "string")
    .add("page_no", "integer")
    .add(
        "people",
        ArrayType(StructType([GOLDEN.schema[name] for name in _PERSON_COLUMNS])),
    )
)


def build_directory_pages(golden: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each team's `people` in name order, from page 1. Skip records without a team."""
    people = golden.where("source_team_id IS NOT NULL").select(
        "source_team_id", *_PERSON_COLUMNS
    )
    return (
        OrderedGroups.of(people, ["source_team_id"], _SORT_COLUMNS)
        .with_position("position")
        .rows.groupBy(
            "source_team_id",
            F.expr(f"int((position - 1) DIV {page_size} + 1) AS page_no"),
        )
        .agg(F.sort_array(F.collect_list(F.struct(*_PERSON_COLUMNS))).alias("people"))
    )


def write_directory(pages: DataFrame, root: str) -> str:
    """Write a new export version under `root`, one JSON line per page, and return its path."""
    with new_edition(pages.sparkSession, root) as version_path:
        pages.write.json(version_path, ignoreNullFields=False)
    return version_path


def read_directory(spark: SparkSession, root: str) -> DataFrame:
    """Read the pages of the current export version."""
    return spark.read.json(
        get_current_version(spark, root), _PAGE_SCHEMA, mode="FAILFAST"
    )
