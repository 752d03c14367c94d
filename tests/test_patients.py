"""Test patient and funnel analyses with no SQL definition against brute force or exact values."""

from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from leadmill.definitions import build_sql_query
from leadmill.plans.funnel.win_chances import (
    stage_win_probability,
    compute_win_probabilities,
)
from leadmill.plans.patients.identity import (
    patient_identity_clusters,
    related_party_groups,
)
from leadmill.plans.revenue.breakdowns import QUANTILES, approx_payment_quantiles
from leadmill.settings import LOST_STATUS_ID, SOURCES, WON_STATUS_ID
from leadmill.sources.landed import read_table
from tests.odd_tables import write_tables
from tests.support import brute_force_components, connect_duckdb, collect_sorted_rows


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_party_groups_match_brute_force_pairwise_linking(
    spark, request, small_keys_are_hot, folder
):
    data_dir = request.getfixturevalue(folder)

    def fetch_rows(query_name: str, columns: str) -> list[tuple]:
        return (
            connect_duckdb(data_dir)
            .sql(f"SELECT {columns} FROM ({build_sql_query(query_name)})")
            .fetchall()
        )

    def to_nodes(entity: str, source: str, links: list | None) -> list[tuple]:
        return [(entity, source, link["id"]) for link in links or [] if link]

    companies_by_party = {
        row[:3]: row[3]
        for row in fetch_rows("current_parties", "entity, source, id, companies")
    }
    edges = [(party, party) for party in companies_by_party]
    edges += [
        (party, company)
        for party, company_links in companies_by_party.items()
        for company in to_nodes("company", party[1], company_links)
    ]
    for source, contacts, companies in fetch_rows(
        "newest_leads", "source, contacts, companies"
    ):
        edges += combinations(
            to_nodes("contact", source, contacts)
            + to_nodes("company", source, companies),
            2,
        )
    groups = brute_force_components(
        edge for edge in edges if set(edge) <= companies_by_party.keys()
    )

    expected = [
        (*party, min(group)[0], min(group)[2], len(group))
        for party, group in groups.items()
    ]
    assert collect_sorted_rows(related_party_groups(spark, data_dir)) == sorted(
        expected
    )


def test_shared_phone_links_at_most_twenty_contacts(spark, tmp_path):
    # Synthetic phone numbers.
    phones = ['"70000000020"'] * 20 + ['"70000000021"'] * 21
    phone_fields = [
        [{"field_code": "PHONE", "vals": [{"value_json": phone}]}] for phone in phones
    ]
    contacts = [
        {"doc_id": n, "source": SOURCES[n % 2], "id": n, "custom_fields_values": fields}
        for n, fields in enumerate(phone_fields)
    ]
    clusters_df = patient_identity_clusters(
        spark, write_tables(tmp_path, crm_contacts=contacts)
    )
    assert Counter(collect_sorted_rows(clusters_df, "cluster_size")) == {
        (20,): 20,
        (1,): 21,
    }


def test_win_probabilities_are_exact_for_slowly_converging_cycles_and_long_funnels(
    spark,
):
    def make_lead_history(
        lead_id: int, steps: int, status_expr: str, final_status: int
    ):
        return spark.range(steps + 1).selectExpr(
            "'msc' as source",
            "id as doc_id",
            "id as updated_at",
            f"if(id = {steps}, {final_status}, {status_expr}) as status_id",
            f"{lead_id} as id",
            "1L as pipeline_id",
            "0.0D as price",
        )

    cycle_expr, funnel_expr = "id % 2", "1000 + id"
    docs_df = make_lead_history(1, 100_000, cycle_expr, WON_STATUS_ID).union(
        make_lead_history(2, 100_000, cycle_expr, LOST_STATUS_ID)
    )
    docs_df = docs_df.union(
        make_lead_history(3, 5_000, funnel_expr, WON_STATUS_ID)
    ).union(make_lead_history(4, 2_500, funnel_expr, LOST_STATUS_ID))
    probabilities = dict(
        collect_sorted_rows(
            compute_win_probabilities(docs_df), "status_id", "win_probability"
        )
    )
    actual = [probabilities[status] for status in (0, 1, 1000, 3499, 3500, 5999)]
    assert actual == pytest.approx([0.5, 0.5, 0.5, 0.5, 1, 1], abs=1e-12)


def test_closed_cycle_has_zero_win_probability(spark, tmp_path):
    statuses_by_lead = {1: [1, 2, 1, 2], 2: [3, 1], 3: [3, WON_STATUS_ID]}
    docs = [
        {
            "source": "msc",
            "id": lead_id,
            "doc_id": step,
            "updated_at": step,
            "status_id": status,
        }
        for lead_id, statuses in statuses_by_lead.items()
        for step, status in enumerate(statuses)
    ]
    probabilities_df = stage_win_probability(
        spark, write_tables(tmp_path, lead_docs=docs)
    )
    assert dict(
        collect_sorted_rows(probabilities_df, "status_id", "win_probability")
    ) == {1: 0, 2: 0, 3: 0.5, WON_STATUS_ID: 1}


@pytest.mark.parametrize("folder", ["large_tables", "odd_tables"])
def test_payment_quantiles_are_within_rank_error_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = connect_duckdb(data_dir).sql(f"""
        SELECT source, lead_klinika, list(amount::DOUBLE)
        FROM ({build_sql_query("lead_payments")})
        JOIN (SELECT DISTINCT source, id, lead_klinika FROM wide_leads) USING (source, id)
        WHERE amount > 0 GROUP BY ALL
    """)
    amounts_by_group = {row[:2]: np.array(row[2]) for row in groups.fetchall()}
    actual = approx_payment_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in actual} == set(amounts_by_group)
    for row, (column, quantile) in product(actual, QUANTILES.items()):
        amounts = amounts_by_group[row[:2]]
        assert row.payments == len(amounts)
        assert row[column] in amounts
        assert (amounts < row[column]).sum() <= (quantile + 0.001) * len(amounts) + 1
        assert (amounts <= row[column]).sum() >= (quantile - 0.001) * len(amounts) - 1
