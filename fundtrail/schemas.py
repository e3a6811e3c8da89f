"""Schemas for the raw files and tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)

# All other columns are strings, which preserves leading zeros in IDs and ZIP codes.
_COLUMN_TYPES = {
    "row_no": LongType(),
    "line_id": LongType(),
    "cycle_year": IntegerType(),
    "amount": AMOUNT_TYPE,
    "received_at": TimestampNTZType(),
    "raw_bytes": BinaryType(),
}


def build_schema(columns: str) -> StructType:
    """Build a schema from whitespace-separated column names."""
    return StructType(
        [
            StructField(name, _COLUMN_TYPES.get(name, StringType()))
            for name in columns.split()
        ]
    )


# The schema of each raw file type, with fields in file order.
RAW_FILE_SCHEMAS = {
    "candidates": build_schema(
        """cycle_year fec_cand_id cid first_last_p party dist_id_run_for dist_id_curr curr_cand
        cycle_cand incumbency recip_code no_pacs"""
    ),
    "committees": build_schema(
        """cycle_year cmte_id pac_short affiliate ult_org recip_id recip_code fec_cand_id party
        prim_code code_source is_sensitive is_foreign is_active"""
    ),
    "pac_gifts": build_schema(
        """cycle_year fec_rec_no pac_id cid amount trans_date real_code trans_type direct_indirect
        fec_cand_id"""
    ),
    "transfers": build_schema(
        """cycle_year fec_rec_no filer_id donor_cmte contrib_lend_trans city state_code zip_code
        fec_occ_emp prim_code trans_date amount recip_id party other_id recip_code recip_prim_code
        amend report_code primary_general microfilm trans_type real_code code_source"""
    ),
    "individual_gifts": build_schema(
        """cycle_year fec_trans_id contrib_id contrib recip_id org_name ult_org real_code trans_date
        amount street city state_code zip_code recip_code trans_type cmte_id other_id gender microfilm
        occupation employer code_source"""
    ),
    "org527_committees": build_schema("committee_id committee_name industry"),
    "org527_expenditures": build_schema(
        "committee_name candidate_id expenditure_code amount trans_date payee purpose"
    ),
    "org527_receipts": build_schema(
        "committee_id industry amount trans_date contributor"
    ),
}


def _build_schema_with_row_no(table: str) -> StructType:
    return StructType(build_schema("row_no").fields + RAW_FILE_SCHEMAS[table].fields)


TABLE_SCHEMAS = {
    "candidates": _build_schema_with_row_no("candidates"),
    "committees": _build_schema_with_row_no("committees"),
    "pac_gifts": _build_schema_with_row_no("pac_gifts"),
    "transfers": _build_schema_with_row_no("transfers"),
    "individual_gifts": _build_schema_with_row_no("individual_gifts"),
    "industry_codes": build_schema("catcode catname sector"),
    "org527_committees": _build_schema_with_row_no("org527_committees"),
    "org527_expenditures": RAW_FILE_SCHEMAS["org527_expenditures"],
    "org527_receipts": RAW_FILE_SCHEMAS["org527_receipts"],
    "lobbying_filings": build_schema("file_path received_at raw_bytes"),
    "bulk_lines": build_schema("line_id file_name raw_bytes"),
}

# Maps each of the three transaction tables to its recipient ID column.
RECIPIENT_COLUMNS = {
    "pac_gifts": "cid",
    "transfers": "recip_id",
    "individual_gifts": "recip_id",
}
