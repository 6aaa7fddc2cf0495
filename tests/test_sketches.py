from collections import Counter, defaultdict

import pytest

from rosterfold.operators import sketches
from rosterfold.operators.members import extract_listings
from rosterfold.runtime.session import overridden
from rosterfold.schemas import ROSTERS
from rosterfold.sources.warehouse import read_table
from tests import plain
from tests.compare import rows


@pytest.fixture(scope="module")
def rosters(spark, awkward_dir):
    """Yield the edge-case rosters plus enough synthetic rows to make every sketch approximate."""
    synthetic_df = spark.range(3_000, numPartitions=5).selectExpr(
        "string(id) AS research_uuid",
        "IF(id % 3 = 0, 'Acme', string(id % 7)) AS master_brokerage_name",
        "timestamp_seconds(1735689600 + id * 1500) AS ingested_at",
        """to_json(transform(sequence(0, id % 61), i -> named_struct(
            'name', 'Person ' || i,
            'email', id || '.' || i || '@x.example',
            'phone', string(bigint(1 / pow((pmod(hash(id, i), 99991) + 1) / 99991, 2)))))
        ) AS team_members""",
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield read_table(spark, awkward_dir, ROSTERS).unionByName(
            synthetic_df.to(ROSTERS.schema)
        )


@pytest.fixture(scope="module")
def listed(rosters) -> list[dict]:
    columns = (
        "master_brokerage_name",
        "record_hash",
        "email_normalized",
        "phone_normalized",
    )
    return rows(extract_listings(rosters).select(*columns))


def test_distinct_counts_are_within_five_percent(rosters, listed):
    groups = defaultdict(list, {"(all)": listed})
    for row in listed:
        groups[
            (row["master_brokerage_name"] or "").strip(" ").lower() or "(none)"
        ].append(row)
    estimates = sketches.contact_reach(rosters).collect()
    assert sorted(row.brokerage for row in estimates) == sorted(groups)
    for brokerage, count, *approx_counts in estimates:
        group = groups[brokerage]
        distinct_values = (
            {row["record_hash"] for row in group},
            {email for row in group for email in row["email_normalized"]},
            {phone for row in group for phone in row["phone_normalized"]},
        )
        assert count == len(group)
        assert approx_counts == pytest.approx(
            [len(values) for values in distinct_values], rel=0.05
        )


def test_frequent_contacts_includes_all_heavy_hitters_and_no_rare_contacts(
    rosters, listed
):
    exact_counts = Counter(
        (kind, value)
        for row in listed
        for kind in ("email", "phone")
        for value in row[f"{kind}_normalized"]
    )
    error_bound = exact_counts.total() / 2000
    approx_counts = {
        (kind, value): count
        for kind, value, count in sketches.frequent_contacts(rosters).collect()
    }
    heavy_hitters = {
        contact for contact, count in exact_counts.items() if count >= 2 * error_bound
    }
    assert len(heavy_hitters) > 10
    assert heavy_hitters <= approx_counts.keys()
    assert all(
        error_bound
        <= exact_counts[contact]
        <= count
        <= exact_counts[contact] + error_bound
        for contact, count in approx_counts.items()
    )


def test_roster_size_percentiles_are_within_rank_error(rosters):
    sizes_by_month = defaultdict(list)
    for row in rows(rosters.select("ingested_at", "team_members")):
        if (members := plain.parse_json_or_none(row["team_members"], list)) is not None:
            sizes_by_month[row["ingested_at"].date().replace(day=1)].append(
                len(members)
            )
    percentiles = sketches.roster_sizes(rosters).collect()
    assert len(percentiles) == 4 * len(sizes_by_month)
    for month, pct, count, size in percentiles:
        ranked = enumerate(sorted(sizes_by_month[month]), 1)
        assert count == len(sizes_by_month[month])
        assert size in {
            value
            for rank, value in ranked
            if abs(rank - count * pct / 100) <= count / 200 + 1
        }


@pytest.mark.parametrize(
    "sketch",
    [sketches.contact_reach, sketches.frequent_contacts, sketches.roster_sizes],
)
def test_returns_no_rows_without_listings(rosters, sketch):
    assert sketch(rosters.where("team_members IS NULL")).collect() == []
