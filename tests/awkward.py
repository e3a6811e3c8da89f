"""Small, randomly generated test tables with many nulls, duplicates, ties and edge-case values."""

from __future__ import annotations

import random
from datetime import datetime

from fundtrail.schemas import RAW_FILE_SCHEMAS, TABLE_SCHEMAS
from fundtrail.sources.delivery import CYCLE_FILE_STEMS, ORG527_FILES, cycle_file_name
from tests.example import format_raw_line

_CANDIDATES = ["N0", "N1", "N2", "N3", "N4", "N5", "Né", "n1", "N1 "]
_COMMITTEES = ["C0", "C1", "C2", "C3", "C4", "C5", "C6", "C7", "c1", "", "N1"]
_CODES = [
    "A1",
    "A1",
    "B1",
    "B2",
    "a1",
    "Z5100",
    "z5100",
    "Z5999",
    "Z9999",
    "NAN",
    "nan",
    " ",
    "",
    "X.`1",
]
_NAMES = [
    "Oak Fund",
    " OAK FUND ",
    "Oak Fnd",
    "Élm, Ann",
    "élm, ann",
    'a|b"\\',
    " ",
    "",
    "NA",
    "long " * 300,
]
_VALUES_BY_COLUMN_GROUP = {
    "cycle_year": [2016, 2016, 2016, 2014, 2014, 2015, 1988],
    "cid candidate_id": _CANDIDATES + ["C1"],
    "cmte_id pac_id filer_id": _COMMITTEES,
    "recip_id": _CANDIDATES + _COMMITTEES,
    "other_id": _COMMITTEES + ["H1", "H2"],
    "fec_cand_id": ["H1", "H2", "C1"],
    "real_code prim_code industry": _CODES,
    "trans_type": [
        "15 ",
        "15 ",
        "24K",
        "24K",
        "15E",
        "22Y",
        "16C",
        "24A",
        "15",
        "18L",
        "18L,",
        " 24K",
        "24k",
        "20 ",
    ],
    "amount": [0, 100, 100, 100, -100, 200, 0.01, 3000, 5400, -37.11],
    "trans_date": [
        "01/04/2016",
        "01/10/2016",
        "01/25/2016",
        "02/03/2016",
        "02/04/2016",
        "02/30/2016",
        "01/01/1900",
    ],
    "contrib_id fec_trans_id": [
        "d1 ",
        "d1A",
        "d2 ",
        "d3 ",
        "d4 ",
        "d5 ",
        "D1 ",
        "  ",
        "",
    ],
    "contrib org_name ult_org employer occupation pac_short first_last_p committee_name contributor": _NAMES,
    "party": ["D", "R", "d", "I"],
    "dist_id_run_for": ["CA01", "CAS1", "NY02", "PRES", "    ", "", "ca01"],
    "incumbency": ["I", "C", "i"],
    "state_code": ["CA", "ca ", "NY", "TX", " "],
    "zip_code": ["01234", "012345678", "99999", "1234"],
    "committee_id": ["01", "1", "02", "03"],
    "expenditure_code": ["C10", "R50", "c10", "W10"],
}
_VALUES_BY_COLUMN = {
    column: values
    for columns, values in _VALUES_BY_COLUMN_GROUP.items()
    for column in columns.split()
}
_ROW_COUNTS = {
    "candidates": 40,
    "committees": 50,
    "org527_committees": 6,
    "org527_receipts": 15,
}

# Possible text values for each child element of a filing.
_FILING_TEXTS = {
    "registrantId": ["01", "1", " 01\n", ""],
    "clientName": [
        "Oak Fund",
        "\tOAK FUND ",
        "élm, ann",
        "A &amp; B",
        "<![CDATA[A & B]]>",
        " ",
    ],
    "reportYear": ["2015", "2016", "2016", "16"],
    "reportQuarter": ["Q1", "q1", "Q2"],
    "income": ["100", "-0.01", "1<!-- note -->0", "$5", "", "<part>7</part>8"],
    "expenses": ["3.5", "3.555"],
    "amended": ["Y", "y"],
}


def _random_filing(rng: random.Random, filing_id: int) -> dict:
    def elements(tag: str, texts: list[str]) -> str:
        return "".join(
            f"<{tag}>{text}</{tag}>"
            for text in rng.choices(texts, k=rng.choice([0, 1, 1, 1, 1, 1, 2, 3]))
        )

    activities = [
        elements("issueCode", ["TAX", " tax", "OIL", ""])
        + elements("lobbyist", ["Al", "AL ", ""])
        for _ in range(3)
    ]
    children = [elements(tag, texts) for tag, texts in _FILING_TEXTS.items()]
    children.append(
        elements("activities", [elements("activity", activities) for _ in range(2)])
    )
    document = f"<report>{''.join(children)}</report>".encode(
        rng.choice(["utf-8", "utf-8-sig", "utf-16"])
    )
    return {
        "file_path": rng.choice(
            ["q/{}.xml"] * 8 + ["q/{}.xml.bak", "q/old/{}.xml", "q.xml/{}"]
        ).format(filing_id),
        "received_at": datetime(2016, 1, rng.randint(1, 3)),
        "raw_bytes": (
            document[: rng.randrange(len(document))] if rng.random() < 0.1 else document
        ),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_row(table: str) -> dict:
        populated = (
            name
            for name in RAW_FILE_SCHEMAS[table].names
            if name == "cycle_year" or rng.random() > 0.1
        )
        row = {
            name: rng.choice(_VALUES_BY_COLUMN[name])
            for name in populated
            if name in _VALUES_BY_COLUMN
        }
        if table == "transfers" and rng.random() < 0.4:
            row["recip_id"] = row.get(rng.choice(["filer_id", "other_id"]))
        return row

    tables = {}
    for table in RAW_FILE_SCHEMAS:
        rows = [random_row(table) for _ in range(_ROW_COUNTS.get(table, 600))]
        tables[table] = rows + rng.sample(rows, len(rows) // 5)

    files = {cycle_file_name(table, 1990): table for table in CYCLE_FILE_STEMS}
    files |= {name: table for table, name in ORG527_FILES.items()}
    files |= {
        "pac_other00.txt": "transfers",
        "cands00.txt": "candidates",
        "Pacs 90%.txt": "pac_gifts",
    }
    lines = [
        (name, format_raw_line(table, row))
        for name, table in files.items()
        for row in tables[table]
    ]
    fuzzed_lines = [
        (name, line[: rng.randrange(len(line))] if rng.random() < 0.1 else line)
        for name, line in lines
    ]
    rng.shuffle(fuzzed_lines)
    tables["bulk_lines"] = [
        {"file_name": name, "raw_bytes": line.encode("latin-1")}
        for name, line in fuzzed_lines
    ]
    tables["industry_codes"] = [
        {
            "catcode": code,
            "catname": rng.choice(_NAMES),
            "sector": rng.choice(["Farm", "Oil,\ngas", "", None]),
        }
        for code in ["A1", "B1", "B2", "Z5100", "Z9999", " ", ""] * 2
    ]
    tables["lobbying_filings"] = [
        _random_filing(rng, filing_id) for filing_id in range(400)
    ]
    for table, rows in tables.items():
        order_col = TABLE_SCHEMAS[table].names[0]
        if order_col in ("row_no", "line_id"):
            rows[:] = [
                {**row, order_col: position**3 - 1000}
                for position, row in enumerate(rows)
            ]
            rng.shuffle(rows)
    return tables
