"""Raw CSV feed reading: positional binding, lenient typing and line-level damage."""

from __future__ import annotations

import os
import tempfile

import pytest

from table_helpers import rows_of, spark_rows
from shoplake import schemas
from shoplake.sources import read_csv_feed

# Made-up damaged category lines for the test; the header uses swapped names on purpose.
CATEGORY_FILE = "parentid,categoryid\n3\n8,\n4,5,6\nbad,7\n1.5,9\n2147483648,11\n 2,10\n\n\"12\",\"\"\n-5,+6\n"
CATEGORY_ROWS = [(3, None), (8, None), (4, 5), (None, 7), (None, 9), (None, 11), (None, 10), (12, None), (-5, 6)]

# Made-up property lines: quoted commas, doubled quotes kept as written, an oversized time.
PROPERTY_FILE = (
    "TIMESTAMP,ITEMID,PROPERTY,VALUE\n"
    '1700000000000,1,"7,5",n1.000\n'
    '1700000000000,2,621,"say ""hi"""\n'
    "99999999999999999999,3,available,1\n"
    "1700000000000,4,categoryid\n"
)
PROPERTY_ROWS = [
    (1700000000000, 1, "7,5", "n1.000"),
    (1700000000000, 2, "621", '"say ""hi"""'),
    (None, 3, "available", "1"),
    (1700000000000, 4, "categoryid", None),
]


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write(text)
    return folder


def test_category_lines(spark):
    got = read_csv_feed(spark, _write(CATEGORY_FILE), schemas.RAW_CATEGORIES)
    assert spark_rows(got) == rows_of(CATEGORY_ROWS)


def test_property_lines(spark):
    got = read_csv_feed(spark, _write(PROPERTY_FILE), schemas.RAW_PROPERTIES)
    assert spark_rows(got) == rows_of(PROPERTY_ROWS)


def test_every_file_skips_its_own_header(spark):
    folder = _write(CATEGORY_FILE)
    with open(os.path.join(folder, "part-1.csv"), "w") as f:
        f.write("categoryid,parentid\n100,1\n")
    got = read_csv_feed(spark, folder, schemas.RAW_CATEGORIES)
    assert spark_rows(got) == rows_of(CATEGORY_ROWS + [(100, 1)])


def test_missing_folder_is_an_error(spark):
    with pytest.raises(Exception):
        read_csv_feed(spark, os.path.join(tempfile.mkdtemp(), "absent"), schemas.RAW_EVENTS).collect()
