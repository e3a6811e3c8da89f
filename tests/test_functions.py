import csv
import itertools
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundtrail.functions import names, values
from fundtrail.functions.fields import split_fields
from fundtrail.operators.frames import create_local_df

# All names below are fictional.
CASES = {
    values.filed_day: {
        "02/29/2016": date(2016, 2, 29),
        "01/01/1900": date(1900, 1, 1),
        "12/31/2099": date(2099, 12, 31),
        "02/29/2015": None,
        "00/00/0000": None,
        "1/2/2016": None,
        "03/22/0216": None,
        "2016-04-20": None,
        "01/01/2100": None,
        "01/02/2016\n": None,
    },
    values.plain_amount: {
        "5": 5,
        "-0.5": Decimal("-0.5"),
        "9" * 16 + ".99": Decimal("9" * 16 + ".99"),
        "9" * 17: None,
        "1.234": None,
        "$500": None,
        "5,000": None,
        "+5": None,
        "1e3": None,
        "5 ": None,
        "5\n": None,
    },
    values.plain_year: {
        "2016": 2016,
        "0016": 16,
        "16": None,
        "20166": None,
        "٢٠١٦": None,
    },
    values.zip5: {"01234": "01234", "012345678": "01234", "1234": None, "ABCDE": None},
    names.name_key: {
        "  Muñoz  & co ": "MUÑOZ  & CO",
        "\ta": "\tA",
        "   ": None,
        "": None,
    },
    names.person_name: {
        "Muñoz, Ana": "MUNOZANA",
        "MUNOZ,  ANA J. DR": "MUNOZANA",
        "O'Dell, Tom Jr": "ODELLTOM",
        "ANONYMOUS": None,
    },
    names.generation: {
        "O'Dell, Tom Jr.": "JR",
        "ODELL, TOM III": "III",
        "IVES, SRI": "",
    },
    names.organization_name: {
        "The Acme Co., Inc.": "ACME",
        "Bolt & Nut": "BOLT NUT",
        "BOLT AND NUT|BRANCH": "BOLT NUT",
        "Self-employed": None,
        "N/A": None,
        "--": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    expected = {**CASES[function], None: None}
    df = create_local_df(spark, [[text] for text in expected], "text string")
    assert dict(df.select("text", function("text")).collect()) == expected


def test_is_in_treats_values_as_literals(spark):
    allowed_values = ["it's", "back\\", "15 ", "a', 'b"]
    df = create_local_df(
        spark, [[text] for text in [*allowed_values, "15", "a", None]], "text string"
    )
    assert [
        text for [text] in df.filter(values.is_in("text", allowed_values)).collect()
    ] == allowed_values


def test_split_fields_matches_stdlib_csv_reader(spark):
    valid_line_pattern = re.compile(r"(, *(\|([^|]|\|\|)*(\||\Z)|[^|, ][^,]*|))+")
    combinations = (
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product("é |,\t", repeat=length)
    )
    lines = [line for line in combinations if valid_line_pattern.fullmatch(f",{line}")]
    lines += [
        '|a\\|,|say "hi"|',
        "#a,NA",
        "|" + "||" * 20_000 + "|,x,y",
        "|" + "z" * 50_000 + "|,x",
    ]

    df = create_local_df(spark, [[line] for line in lines], "line string").repartition(
        4
    )
    for line, fields in df.select("line", split_fields(F.col("line"), 2)).collect():
        [expected] = csv.reader([line], quotechar="|", skipinitialspace=True)
        assert fields == [field or None for field in expected], line
