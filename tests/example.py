"""A synthetic election cycle covering every direction rule and route, with hand-calculated expected results."""

from __future__ import annotations

from pathlib import Path

from fundtrail.schemas import RAW_FILE_SCHEMAS
from fundtrail.sources.delivery import CYCLE_FILE_STEMS, cycle_file_name
from tests.tables import make_records

EXAMPLE_TABLES = {
    "industry_codes": [
        {"catcode": code}
        for code in "E1100 E1100 F2100 H1100 Z5100 Z5100 Z5200 Z9999".split()
    ],
    "candidates": make_records(
        "cid fec_cand_id party dist_id_run_for",
        ("N01", "H01", "D", "CA01"),
        ("N01", "S01", "D", "CAS1"),  # duplicate ID; the first row is kept
        ("N02", "H02", "R", "CA01"),
        ("N02", "H02", "R", "CA01"),
        ("N03", "H03", "D", "NY02"),
    ),
    "committees": make_records(
        "cmte_id recip_id prim_code",
        ("C01", "N01", None),
        ("C02", "N02", None),
        ("C03", "N02", None),  # a second committee of N02
        ("C10", "C10", "E1100"),
        ("C50", "C50", "Z5100"),
        ("C51", "C51", "Z5200"),
        ("C52", "C52", "Z5200"),  # outflows only
        ("C53", "C53", "Z5100"),  # receipts only
    ),
    "pac_gifts": make_records(
        "pac_id cid amount real_code trans_type",
        ("C10", "N01", 1000, "e1100", "24K"),
        ("C10", "N02", 500, "E1100", "24K"),
        ("C10", "N02", 700, "E1100", "24A"),  # expenditure against N02
        ("C50", "N01", 400, "Z5100", "24K"),
        ("C52", "N01", 90, "Z5200", "24K"),  # can't be traced to a source
        (None, "N03", 30, None, "24K"),
        ("C10", None, 11, "E1100", "24K"),
    ),
    "transfers": make_records(
        "filer_id other_id recip_id amount real_code trans_type",
        ("C10", None, "N01", 13, "E1100", "24K"),
        ("C50", "C10", "C50", 300, "E1100", "18K"),
        ("C50", "C51", "C51", 200, "Z5100", "24G"),  # both an outflow and a receipt
        ("C10", "H01", "N01", 50, "e1100", "24K"),
        ("C51", "C02", "N02", 100, "Z5200", "24K"),
        ("C01", "C10", "N01", 70, "E1100", "18K"),
        ("C10", "S01", "N01", 17, "E1100", "24K"),  # S01 is not in the first row of N01
        ("C10", "H03", "N03", 19, None, "24K"),
    ),
    "individual_gifts": make_records(
        "recip_id real_code amount trans_type",
        ("C50", "F2100", 900, "15 "),
        ("C51", "h1100", 200, "15 "),
        ("N01", "F2100", 250, "15 "),
        ("N01", "F2100", -50, "22Y"),
        ("C02", "H1100", 40, "15E"),
        ("C03", "H1100", 60, "15E"),
        ("C10", "E1100", 80, "15 "),  # recipient is not a candidate
        ("C53", "F2100", 25, "15 "),
        ("N03", "Z9999", 5, "15 "),
        (
            "N03",
            "F2100",
            7,
            "18L",
        ),  # these two types are near misses for the support type list
        ("N03", "F2100", 3, "19 "),
    ),
}

EXAMPLE_TOTALS = [
    (2016, "N01", "E1100", 1170),
    (2016, "N01", "e1100", 50),
    (2016, "N01", "F2100", 500),
    (2016, "N02", "E1100", 500),
    (2016, "N02", "H1100", 150),
    (2016, "N02", "Z5100", 50),
    (2016, "N03", "NAN", 30),
    (2016, "N03", "Z9999", 5),
]


def make_party_fanout_tables(candidates: int, industries: int) -> dict[str, list[dict]]:
    """Build tables where one party committee receives $n from the nth industry and pays the total to each candidate."""
    receipts = [(f"A{i}", i) for i in range(1, industries + 1)]
    payments = [
        (f"N{i}", sum(amount for _, amount in receipts)) for i in range(candidates)
    ]
    return {
        "industry_codes": [{"catcode": "Z5100"}],
        "committees": [{"cmte_id": "C50", "prim_code": "Z5100"}],
        "individual_gifts": make_records(
            "real_code amount", *receipts, recip_id="C50", trans_type="15 "
        ),
        "pac_gifts": make_records(
            "cid amount", *payments, pac_id="C50", trans_type="24K"
        ),
    }


def format_raw_line(table: str, row: dict) -> str:
    fields = (row.get(name) for name in RAW_FILE_SCHEMAS[table].names)
    return ",".join(
        "" if field is None else "|" + str(field).replace("|", "||") + "|"
        for field in fields
    )


def write_example_files(folder: Path, year: int = 2016) -> str:
    """Write the example tables as the five raw files for `year`, leaving each line's cycle field empty."""
    folder.mkdir(exist_ok=True)
    for table in CYCLE_FILE_STEMS:
        lines = [format_raw_line(table, row) + "\n" for row in EXAMPLE_TABLES[table]]
        (folder / cycle_file_name(table, year)).write_text(
            "".join(lines), encoding="latin-1"
        )
    return str(folder)
