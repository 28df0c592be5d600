"""Evaluate heuristic jobs, which have no single correct output, against held-out ground truth."""

import random
from homeledger.plans.identity.agents import agent_identity_resolution
from tests.support import make_record, rows, select


def test_merges_name_variants_and_office_changes_but_not_distinct_agents_with_same_name(
    spark, data_folder
):
    # The agents, email addresses and corrupted spellings are synthetic. Each inner list is one person.
    persons = [
        [
            ("José", "Peña", "Acorn Realty", None, 1),
            ("JosÃ©Â\xa0", "PEÑA", "Acorn Realty, Inc.", None, 1),
            ("Jose", "Pena", "Acorn Realt", None, 4),
        ],
        [
            ("Robin", "Moss", "Acorn Realty", None, 1),
            ("Robin", "Moss", "Birch Homes", None, 7),
            (None, "Moss", "Birch Homes", None, 7),
        ],
        [
            ("Sam", "Reed", "Acorn Realty", "sam@mail.example", 1),
            ("Samuel", "Reed", "Cedar Group", "SAM@mail.example", 7),
        ],
        [("Sam", "Reed", "Acorn Realty", "reed@mail.example", 1)],
        [("Kim", "Lake", "Acorn Realty", None, month) for month in (1, 4, 7)],
        [("Kim", "Lake", "Birch Homes", None, month) for month in (1, 4, 7)],
        [("Ann", "Fern", "Cedar Group", "team@mail.example", 1)],
        [("Bo", "Fern", "Cedar Group", "team@mail.example", 1)],
    ]
    fields = (
        "listagentfirstname",
        "listagentlastname",
        "listofficename",
        "listagentemail",
    )
    sales = [
        make_record(
            10 * person_index + deal_index,
            listingcontractdate=f"2024-{month}-1",
            **dict(zip(fields, agent_values)),
        )
        for person_index, deals in enumerate(persons)
        for deal_index, (*agent_values, month) in enumerate(deals)
    ]
    resolved = agent_identity_resolution(
        spark, data_folder(sold_history=sales, listing_history=sales)
    ).collect()

    assert sorted(row[:2] for row in resolved) == [
        (sale["listingkey"], "listing") for sale in sales
    ]
    matches = {(row.listingkey // 10, row.person_id) for row in resolved}
    assert len(matches) == len({row.person_id for row in resolved}) == len(persons)


def test_matches_listing_and_buyer_agents_with_high_precision_and_recall(
    spark, large_sample_dir
):
    """Use the numeric suffix shared by a sample agent's email and member ID as ground truth; the job ignores it."""
    query = r"""
        SELECT listingkey, unnest(['listing', 'buyer']) AS side, try_cast(unnest([
            regexp_extract(listagentemail, 'agent(\d+)@', 1), regexp_extract(upper(buyeragentmlsid), 'AG1(\d+)', 1)
        ]) AS INT) AS number
        FROM sold WHERE is_latest
    """
    ground_truth = {
        (row["listingkey"], row["side"]): row["number"]
        for row in select(large_sample_dir, query)
    }
    resolved = agent_identity_resolution(spark, large_sample_dir).collect()
    assert len({row[:2] for row in resolved}) == len(resolved)
    listing_agents, buyer_agents = (
        {
            (row.person_id, ground_truth[row[:2]])
            for row in resolved
            if row.side == side and ground_truth.get(row[:2])
        }
        for side in ("listing", "buyer")
    )
    predicted_matches = sum(
        person_id == other_id
        for person_id, _ in listing_agents
        for other_id, _ in buyer_agents
    )
    true_matches = sum(
        true_id == other_id
        for _, true_id in listing_agents
        for _, other_id in buyer_agents
    )
    true_positives = len(listing_agents & buyer_agents)
    assert (
        true_matches > 500
        and true_positives / predicted_matches > 0.99
        and true_positives / true_matches > 0.99
    )
