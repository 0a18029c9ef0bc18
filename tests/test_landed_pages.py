"""Landed API responses become flat tables."""

from __future__ import annotations

import json
import os

import pytest

from churnscope.operators.census import column_profile
from churnscope.sources.bronze import API_TABLES, load_api_responses
from churnscope.sources.extracts import read_erp_pages

# Made-up records with empty text, line breaks, nulls and a repeated row.
ITEMS = [[{"name": "A", "item_group": "", "standard_rate": 1.5}, {"name": "B", "description": "two\nlines "}],
         [{"name": "B", "description": "two\nlines "}, {"name": None, "standard_rate": 2.0}]]
CASES = [{"attributes": {"type": "Case"}, "Id": "1", "ContactId": "7", "ClosedDate": None}]


def _land(folder, table, responses):
    os.makedirs(os.path.join(folder, table))
    with open(os.path.join(folder, table, "part.json"), "w") as f:
        f.writelines(json.dumps(r) + "\n" for r in responses)


@pytest.fixture
def landing(scratch):
    for table in API_TABLES:
        _land(f"{scratch}/landed", table, {"erp_items": [{"data": p} for p in ITEMS], "crm_cases": [{"records": CASES}]}.get(table, []))
    return f"{scratch}/landed"


def test_records_of_all_pages_are_loaded(spark, landing, scratch):
    loaded = load_api_responses(spark, landing, f"{scratch}/bronze", fields={"erp_items": ["name", "description", "item_group"]},
                                where={"erp_items": "standard_rate is null or standard_rate < 2"})
    assert sorted(map(tuple, loaded["erp_items"].collect())) == [("A", None, ""), ("B", "two\nlines ", None), ("B", "two\nlines ", None)]
    case = loaded["crm_cases"].first()
    assert (case["sf_case_id"], case["sf_contact_id"], case["closed_date"]) == ("1", "7", None)
    assert loaded["crm_tasks"].count() == 0
    profile = {(r[0], r[1]): tuple(r[2:]) for r in column_profile(loaded).collect()}
    assert profile["erp_items", "name"] == (3, 3, 2) and profile["crm_tasks", "subject"] == (0, 0, 0)


def test_a_broken_page_fails_the_read(spark, landing):
    with open(os.path.join(landing, "erp_items", "part.json"), "a") as f:
        f.write('{"data": [{"name": \n')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_erp_pages(spark, landing + "/erp_items", "erp_items").collect()
