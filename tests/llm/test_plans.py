"""Test the physical plan properties that keep the corpus operators efficient at scale."""

import re

import pytest

from claimloom.llm import queries
from tests.support import get_executed_plan


@pytest.mark.parametrize("query", [queries.license_scan, queries.bpe_round_trip])
def test_scans_read_two_columns_once_without_shuffle(spark, sample, query):
    plan = get_executed_plan(query(spark, sample))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<doc_id:bigint,text:string>"
    ]
    assert (plan.count("MapInArrow"), plan.count("Exchange")) == (1, 0)


def test_vector_search_avoids_broadcast_and_cartesian_joins(spark, sample):
    plan = get_executed_plan(queries.top_inner_products(spark, sample))
    assert not re.search("Broadcast|Cartesian", plan)
    assert "WindowGroupLimit" in plan
