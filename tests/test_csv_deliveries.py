"""Prices from CSV deliveries, and rows that come back from CSV exactly."""

import pytest

from hedonic.plans.common import Inputs
from hedonic.plans.modeling import elastic_net_submission, submit_from_csv
from hedonic.session import work_folder
from hedonic.sources.csv import read_csv, write_csv
from hedonic.sources.tables import KEY, LABEL, SALES, SCORING, SPEC, read_table


def test_lines_hold_whole_rows_and_come_back(spark):
    texts = [None, "", " ", "a\nb", "a\\nb", "\\", "\\\n\r\n", "\\s", 'say "x", \\"', "NA", "NULL", "\u2028", " edge "]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    folder = f"{work_folder(spark, 'test_csv')}/rows"
    write_csv(rows.coalesce(1), folder)
    assert spark.read.text(folder).count() == len(texts) + 1
    assert sorted(read_csv(spark, folder, rows.schema).collect()) == sorted(rows.collect())


def test_quoted_line_breaks_of_other_files(spark, tmp_path):
    (tmp_path / "delivery.csv").write_text('id,text\n1,"two\nlines"\n2,back\\slash\n')
    found = read_csv(spark, str(tmp_path), spark.createDataFrame([], "id int, text string").schema, quoted_breaks=True)
    assert sorted(map(tuple, found.collect())) == [(1, "two\nlines"), (2, "back\\slash")]


def test_prices_from_csv_equal_those_from_tables(spark, small_dir):
    inp, root = Inputs(spark, small_dir), work_folder(spark, "test_csv")
    for name in (SALES, SCORING):
        write_csv(inp.table(name).repartition(3, KEY), f"{root}/{name}")
    found = submit_from_csv(spark, f"{root}/{SALES}", f"{root}/{SCORING}", inp.table(SPEC), f"{root}/run")
    for name in (SALES, SCORING):
        landed, given = read_table(spark, f"{root}/run/tables", name), inp.table(name)
        assert landed.schema == given.schema
        assert landed.exceptAll(given).isEmpty() and given.exceptAll(landed).isEmpty()
    prices = {r[KEY]: r[LABEL] for r in found.predictions.collect()}
    assert prices == pytest.approx({r[KEY]: r[LABEL] for r in elastic_net_submission(spark, small_dir).collect()}, rel=1e-4)
    assert spark.read.parquet(f"{root}/run/profile").count() == len(given.columns) + 1
