"""Main-text extraction from web pages using site-level template removal.

Each element's subtree is hashed, and Spark counts the pages per host that contain each hash.
Frequent subtrees are treated as the site's template, regardless of their markup. Boilerplate that
varies between pages, such as adverts and comments, is detected by tag, role and class name.
Only hashes are aggregated, so even a host with a third of all pages does not cause data skew.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from claimloom.llm.batches import map_text_batches, split_batches
from claimloom.llm.html_outline import PageOutline
from claimloom.operators.skew import join_per_key
from claimloom.scratch import materialise_lookup, materialise

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


class TemplateThreshold(NamedTuple):
    """Minimum number and fraction of a host's pages that must contain a template subtree."""

    pages: int
    share: float


def extract_main_text(
    pages: DataFrame,
    template: TemplateThreshold = TemplateThreshold(3, 0.5),
    template_in_article: TemplateThreshold = TemplateThreshold(10, 0.8),
) -> DataFrame:
    """Extract the main text from ``pages`` (``page_id``, ``url``, ``html``).

    A subtree is removed if its frequency meets the ``template`` threshold. Because articles can
    quote each other, the stricter ``template_in_article`` threshold applies inside content marked
    up as an article. Pages with identical content are counted once, so duplicates of an article
    never cause it to be classified as a template.

    Returns one row per input row: ``page_id``, ``url`` and ``text``. Character references are
    decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.

    Null or empty html produces empty text, and malformed markup is parsed on a best-effort basis.
    Template removal is skipped if the url is null or has no host. Duplicate rows get the same text.
    Pages are never truncated, ids are passed through, other columns are ignored, and empty input
    produces an empty result.
    """
    host = F.nullif(
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")
    ).alias("host")
    pages_with_host = pages.select("page_id", "url", "html", host)
    templates = materialise_lookup(
        find_site_templates(pages_with_host, template, template_in_article)
    )

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            columns = (
                batch[name].to_pylist() for name in ("html", "anywhere", "in_article")
            )
            texts = pa.array(map(_extract_page_text, *columns), pa.string())
            yield batch.select(["page_id", "url"]).append_column("text", texts)

    schema = pages_with_host.select(
        "page_id", "url", F.lit("").alias("text")
    ).schema.toNullable()
    return join_per_key(pages_with_host, templates, ["host"], "left").mapInArrow(
        extract_partition, schema
    )


def find_site_templates(
    pages: DataFrame, template: TemplateThreshold, in_article: TemplateThreshold
) -> DataFrame:
    """Return the template subtree digests for each ``host`` in ``pages``.

    The ``anywhere`` and ``in_article`` columns list the digests that meet each threshold. A list's
    length is bounded by the host's mean subtree count per page divided by the threshold's ``share``.
    """

    def hash_subtrees(htmls: pa.Array) -> tuple:
        outlines = [PageOutline(html) for html in htmls.to_pylist()]
        contents = ("\n".join(outline.content()).encode() for outline in outlines)
        return (
            [xxh3_64_intdigest(content) - 2**63 for content in contents],
            [list({tree.digest for tree in outline.subtrees}) for outline in outlines],
        )

    def meets_threshold(threshold: TemplateThreshold) -> Column:
        return (F.col("count") >= threshold.pages) & (
            F.col("count") / F.col("pages") >= threshold.share
        )

    pages_with_host = pages.filter(F.col("host").isNotNull()).select("host", "html")
    page_hashes = materialise(
        map_text_batches(
            pages_with_host, hash_subtrees, "page long, digests array<long>", "html"
        )
    )
    page_counts = page_hashes.groupBy("host").agg(
        F.count_distinct("page").alias("pages")
    )
    digest_counts = (
        page_hashes.select("host", "page", F.explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .agg(F.count_distinct("page").alias("count"))
        .filter(F.col("count") >= min(template.pages, in_article.pages))
    )
    return (
        join_per_key(digest_counts, page_counts, ["host"])
        .filter(meets_threshold(template) | meets_threshold(in_article))
        .groupBy("host")
        .agg(
            F.collect_list(F.when(meets_threshold(template), F.col("digest"))).alias(
                "anywhere"
            ),
            F.collect_list(F.when(meets_threshold(in_article), F.col("digest"))).alias(
                "in_article"
            ),
        )
    )


def _extract_page_text(
    html: str | None, anywhere: list[int] | None, in_article: list[int] | None
) -> str:
    return "\n\n".join(
        PageOutline(html or "").content(set(anywhere or ()), set(in_article or ()))
    )
