"""Code lists used to filter transactions, and the supported election cycles."""

from __future__ import annotations

from collections.abc import Sequence

# Transaction types that support the recipient. Matching is exact: most two-digit types have a trailing
# space, and the comma in "18L," is part of the value.
SUPPORT_TYPES = (
    "10 ",
    "10J",
    "11 ",
    "11J",
    "12 ",
    "13 ",
    "15 ",
    "15C",
    "15E",
    "15J",
    "15Z",
    "16C",
    "16F",
    "16G",
    "16H",
    "18G",
    "18H",
    "18J",
    "18K",
    "18L,",
    "18U",
    "19",
    "19J",
    "21Y",
    "22H",
    "22Y",
    "22Z",
    "23Y",
    "24C",
    "24E",
    "24F",
    "24G",
    "24H",
    "24I",
    "24K",
    "24P",
    "24R",
    "24T",
    "24Z",
    "28L",
    "29 ",
    "30 ",
    "30F",
    "30G",
    "30J",
    "30K",
    "30T",
    "31 ",
    "31F",
    "31G",
    "31J",
    "31K",
    "31T",
    "32",
    "32F",
    "32G",
    "32J",
    "32K",
    "32T",
    "40 ",
    "40T",
    "40Y",
    "40Z",
    "41 ",
    "41T",
    "41Y",
    "41Z",
    "42 ",
    "42T",
    "42Y",
    "42Z",
)

# Transaction types for money spent to defeat the recipient.
OPPOSE_TYPES = ("24A", "24N")

# Support types for loans, refunds, and contributions earmarked through an intermediary.
LOAN_TYPES = ("16C", "16F", "16G", "16H")
REFUND_TYPES = ("21Y", "22Y", "22Z", "23Y")
EARMARK_TYPE = "15E"

# Alternative filter for comparing totals: excludes loans and includes non-federal spending.
COMPARISON_TYPES = (*(code for code in SUPPORT_TYPES if code not in LOAN_TYPES), "20 ")

# Transaction type lists by name. None disables filtering.
TYPE_LISTS = {
    "support": SUPPORT_TYPES,
    "oppose": OPPOSE_TYPES,
    "loan": LOAN_TYPES,
    "comparison": COMPARISON_TYPES,
    "unfiltered": None,
}

# Expenditure codes for 527 group payments that benefit a federal candidate.
CANDIDATE_EXPENDITURE_CODES = ("C10", "C30", "R00", "R10", "R30", "R35", "R50")

# Industry codes for internal transfers between political entities.
EXCLUDED_CODES = (
    "Z1000",
    "Z1100",
    "Z1200",
    "Z1300",
    "Z1400",
    "Z4100",
    "Z4200",
    "Z4300",
    "Z4400",
    "Z4500",
    "Z5000",
    "Z5100",
    "Z5200",
    "Z5300",
    "Z9000",
    "Z9100",
    "Z9500",
    "Z9600",
    "Z9700",
    "Z9800",
    "Z9999",
)

POLITICAL_CODE_PREFIX = "Z"
PARTY_CODE_PREFIX = "Z5"
CANDIDATE_ID_PREFIX = "N"

# Placeholder used to aggregate contributions with no industry code.
NO_INDUSTRY = "NAN"

# Two-year cycles with bulk files available. Pass `cycles` to a reader to extend the range.
VALID_CYCLES = range(1990, 2017, 2)


def validate_cycle(year: int | str, cycles: Sequence[int] = VALID_CYCLES) -> int:
    """Return `year` as an int, or raise ValueError if it is not in `cycles`."""
    if int(year) not in cycles:
        raise ValueError(
            f"{year} is not a cycle: expected an even year from {cycles[0]} to {cycles[-1]}"
        )
    return int(year)
