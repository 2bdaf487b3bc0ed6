"""Test the reports on return requests and their documents against hand-computed rows."""

from collections import Counter

import pytest

from tests.support import TODAY, receipt, rows, write_dataset
from tillcraft.plans.analytics.returns import return_request_state, returns_review
from tillcraft.plans.documents.flow import document_flow, document_lineage

ORDER = "order"
REQUEST = "return_request"
NOTE = "credit_note"
REFUND = "refund_payment"
RECEIPT = "return_receipt"
SHIPMENT = "replacement_shipment"
LINKS = [
    (ORDER, 1, REQUEST, 1),
    (ORDER, 1, REQUEST, 2),
    (REQUEST, 1, RECEIPT, 1),
    (REQUEST, 1, RECEIPT, 2),
    (REQUEST, 1, NOTE, 1),
    (REQUEST, 2, NOTE, 1),
    (REQUEST, 3, SHIPMENT, 1),
    (NOTE, 1, REFUND, 1),
]


@pytest.fixture(scope="module")
def requests(tmp_path_factory):
    """Write a dataset of three return requests.

    Two belong to the same order and share a credit note; the third has no order. IDs repeat across document types.
    """
    refund_fields = {
        "cn_credit_note_id": 1,
        "rp_payment_id": 1,
        "receipts": [receipt(1), receipt(1, day=None, number=2)],
    }
    lines = [
        {"rl_state": "closed", "rl_quantity": 2, **refund_fields},
        {"rl_state": "not_returned", "receipts": []},
        {"rl_request_number": 2, "rl_state": "settling", "cn_credit_note_id": 1},
        {
            "rl_request_number": 2,
            "rl_state": "rejected",
            "rl_item_sk": 9,
            "rp_payment_id": 2,
        },
        {
            "rl_request_number": 3,
            "rr_order_number": None,
            "rl_state": "closed",
            "rs_shipment_id": 1,
        },
        {"rl_request_number": 3, "rr_order_number": None, "rl_unit_price": 5},
    ]
    tables = {"return_request_line": lines, "item_dim": [{"i_category": "Toys"}]}
    return write_dataset(tmp_path_factory.mktemp("requests"), tables)


def test_request_state_follows_least_advanced_line(spark, requests):
    expected = [(1, "closed", 2, 60), (2, "decided", 2, 40), (3, "received", 2, 25)]
    assert rows(return_request_state(spark, requests)) == expected


def test_returns_review_left_joins_receipts_and_excludes_unknown_items(spark, requests):
    assert rows(
        returns_review(spark, requests),
        "line_id",
        "category",
        "amount",
        "receipt_id",
        "received",
    ) == [
        (1, "Toys", 40, 1, TODAY),
        (1, "Toys", 40, 2, None),
        *[(line_id, "Toys", 20, None, None) for line_id in (2, 3, 5)],
        (6, "Toys", 5, None, None),
    ]


def test_document_flow_has_distinct_links_without_null_endpoints(spark, requests):
    assert rows(document_flow(spark, requests)) == sorted(LINKS)


def test_lineage_joins_links_across_lines_and_deduplicates_paths(spark, requests):
    indirect_links = [
        (ORDER, 1, RECEIPT, 1, 2),
        (ORDER, 1, RECEIPT, 2, 2),
        (ORDER, 1, NOTE, 1, 2),
        (ORDER, 1, REFUND, 1, 3),
    ]
    indirect_links += [(REQUEST, 1, REFUND, 1, 2), (REQUEST, 2, REFUND, 1, 2)]
    assert Counter(rows(document_lineage(spark, requests))) == Counter(
        [(*link, 1) for link in LINKS] + indirect_links
    )
