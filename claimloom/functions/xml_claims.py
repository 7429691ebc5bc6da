"""Parse claims from legacy hospital XML documents.

Spark's XML functions cannot extract a repeated element at arbitrary depth from a string while
keeping each element's children grouped, so documents are traversed in a vectorised Arrow UDF. The
UDF only extracts text; defaults and casts are applied in Spark.
"""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.fields import billed_amount
from claimloom.schemas import AMOUNT, CLAIM_ID, UNKNOWN

# Maps each claim field to its XML child element.
XML_ELEMENTS = {
    CLAIM_ID: "ClaimID",
    "claim_type": "ClaimType",
    "provider_npi": "ProviderNPI",
    "member_id": "MemberID",
    "policy_number": "PolicyNumber",
    "date_of_service": "DateOfService",
    AMOUNT: "BilledAmount",
    "diagnosis_codes": "DiagnosisCodes",
    "procedure_codes": "ProcedureCodes",
    "network_status": "NetworkStatus",
}

# Default values for missing elements. Fields not listed here default to null.
_XML_DEFAULTS = {
    AMOUNT: "0",
    "diagnosis_codes": "",
    "procedure_codes": "",
    "network_status": UNKNOWN,
}

# Identifies claims converted from XML in the raw zone.
XML_SOURCE_FORMAT = "xml_v1"


def parse_claim_elements(document: Column) -> Column:
    """Return the ``Claim`` elements below the root in document order, or null for malformed XML.

    Each claim is an array of child element texts, ordered as in ``XML_ELEMENTS``. Documents that
    do not start with a tag are not sent to the Python worker.
    """
    parse_udf = F.arrow_udf(_parse_xml_batch, "array<array<string>>")
    # Mark as nondeterministic so Spark does not inline the UDF into filters and parse twice.
    return parse_udf.asNondeterministic()(
        F.when(document.rlike(r"^\x{FEFF}?\s*<"), document)
    )


def get_element_text(element: Column, field: str) -> Column:
    """Return the text of the child element for ``field``: ``""`` if empty, null if missing."""
    return element[list(XML_ELEMENTS).index(field)]


def claim_record(element: Column) -> Column:
    """Convert an element from ``parse_claim_elements`` to a struct with JSON feed field names."""
    values = {field: get_element_text(element, field) for field in XML_ELEMENTS}
    for field, default in _XML_DEFAULTS.items():
        values[field] = F.coalesce(values[field], F.lit(default))
    values[AMOUNT] = billed_amount(values[AMOUNT])
    values["_source_format"] = F.lit(XML_SOURCE_FORMAT)
    return F.struct(*(value.alias(field) for field, value in values.items()))


def _parse_xml_batch(documents: pa.Array) -> pa.Array:
    parsed = [_parse_xml_document(document) for document in documents.to_pylist()]
    return pa.array(parsed, pa.list_(pa.list_(pa.string())))


def _parse_xml_document(document: str | None) -> list[list[str | None]] | None:
    if document is None:
        return None
    try:
        root = ElementTree.fromstring(document)
    except ElementTree.ParseError:
        return None
    return [
        [element.findtext(tag) for tag in XML_ELEMENTS.values()]
        for element in root.iter("Claim")
        if element is not root
    ]
