"""Award files of the CSV export, made up for the test."""

import pytest

from incumbency.sources.tables import AWARD_RAW_SCHEMA, read_award_csv

FILES = {
    "a.csv": 'contract_award_unique_key,recipient_name,total_obligated_amount\nK1,"Smith, ""Bob""\nand Sons",10\n',
    "b.csv": "total_obligated_amount,contract_award_unique_key,unknown,source_fy_signed\n,K2,x,2024\n7,K3,y,n/a\n",
    "c.csv": "recipient_name,total_obligated_amount,contract_award_unique_key\nJones,5,K4\n",
    "empty.csv": "",
}


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    rows = read_award_csv(spark, str(tmp_path))
    assert rows.schema == AWARD_RAW_SCHEMA
    got = {r.contract_award_unique_key: (r.recipient_name, r.total_obligated_amount, r.source_fy_signed)
           for r in rows.collect()}
    assert got == {"K1": ('Smith, "Bob"\nand Sons', "10", None), "K2": (None, None, 2024), "K3": (None, "7", None),
                   "K4": ("Jones", "5", None)}


def test_no_file_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_award_csv(spark, str(tmp_path))
