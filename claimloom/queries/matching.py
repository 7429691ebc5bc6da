"""Queries for duplicate claim detection and member record linkage."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.matching.groups import (
    cluster_claims,
    group_members_by_policy,
    find_same_service_claims,
)
from claimloom.matching.near_duplicates import find_near_duplicate_claims
from claimloom.operators.versions import get_latest_claims
from claimloom.queries import sql_parts as sql
from claimloom.schemas import CLAIM_ID
from claimloom.sources.datasets import Dataset

# Expects a ``pairs`` CTE of (item, link). Defines ``labelled``: each item and its component's minimum.
_CONNECTED_COMPONENTS_SQL = """
edges AS (
    SELECT item, min(item) OVER (PARTITION BY link) AS other FROM pairs WHERE link IS NOT NULL),
reached (item, lowest) USING KEY (item) AS (
    SELECT DISTINCT item, item FROM pairs
    UNION ALL
    SELECT e.other, min(r.lowest)
    FROM reached r
    JOIN (FROM edges UNION SELECT other, item FROM edges) e ON e.item = r.item
    JOIN recurring.reached known ON known.item = e.other
    WHERE r.lowest < known.lowest GROUP BY e.other),
labelled AS (SELECT item, lowest, count(*) OVER (PARTITION BY lowest) AS items FROM reached)
"""


def same_service_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current claims that bill the same service under different ids."""
    return find_same_service_claims(
        get_latest_claims(Dataset(spark, data_dir).staged())
    )


SAME_SERVICE_DUPLICATES_SQL = f"""
WITH services AS (
    SELECT *, upper(trim(member_id, ' ')) AS member, upper(trim(provider_npi, ' ')) AS provider,
        list_sort(list_distinct(regexp_extract_all(upper(procedure_codes), '[^| ]([^|]*[^| ])?')))
            AS codes
    FROM {sql.CURRENT_CLAIMS})
SELECT claim_submission_id, min(claim_submission_id) OVER service AS group_id,
    count(*) OVER service AS group_size, total_billed_amount_usd
FROM services
WHERE member <> '' AND provider <> '' AND date_of_service IS NOT NULL AND len(codes) > 0
WINDOW service AS (PARTITION BY member, provider, date_of_service, codes)
QUALIFY group_size > 1
"""


def duplicate_claim_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster claim ids that are transitively linked by versions billing the same service."""
    return cluster_claims(Dataset(spark, data_dir).staged())


DUPLICATE_CLAIM_CLUSTERS_SQL = f"""
WITH RECURSIVE pairs AS (
    SELECT claim_submission_id AS item,
        CASE WHEN member_id <> '' AND provider_npi <> '' AND procedure_codes <> ''
            AND date_of_service IS NOT NULL
        THEN [member_id, provider_npi, procedure_codes, CAST(date_of_service AS VARCHAR)]
        END AS link
    FROM staged_claims WHERE upper(trim(claim_submission_id, ' ')) NOT IN ('', 'PENDING')),
{_CONNECTED_COMPONENTS_SQL}
SELECT item AS claim_submission_id, lowest AS cluster_id, items AS cluster_size FROM labelled
"""


def member_policy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members that are transitively linked by shared policy numbers."""
    return group_members_by_policy(Dataset(spark, data_dir).staged())


MEMBER_POLICY_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS (
    SELECT upper(trim(member_id, ' ')) AS item, nullif(upper(trim(policy_number, ' ')), '') AS link
    FROM staged_claims WHERE item <> ''),
{_CONNECTED_COMPONENTS_SQL},
policies AS (
    SELECT lowest, count(DISTINCT link) AS links FROM labelled JOIN pairs USING (item) GROUP BY 1)
SELECT item AS member_id, lowest AS group_id, items AS group_members, links AS group_policies
FROM labelled JOIN policies USING (lowest)
"""


def near_duplicate_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicates among staged and processed claims, with their scored matches."""
    return find_near_duplicate_claims(
        get_latest_claims(_read_staged_and_processed(Dataset(spark, data_dir)))
    )


def rebilled_claim_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rebilled claim with its cluster and best match, or nulls if unmatched."""
    dataset = Dataset(spark, data_dir)
    rebilled_df = dataset.read("rebilled_claims")
    matches_df = find_near_duplicate_claims(
        get_latest_claims(_read_staged_and_processed(dataset).unionByName(rebilled_df))
    )
    return rebilled_df.select(CLAIM_ID).distinct().join(matches_df, CLAIM_ID, "left")


def _read_staged_and_processed(dataset: Dataset) -> DataFrame:
    return dataset.staged().unionByName(dataset.processed().drop("source_date"))
