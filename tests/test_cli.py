"""The command line runs a report into the catalog and prints what it wrote."""

from __future__ import annotations

import os

from orderlens.plans import cli


def test_report_command(spark, data_dir, capsys):
    code = cli.main(["report", "courier_success_rate", "--raw", os.path.join(data_dir, "sf0.001"),
                     "--database", "cli_test"])
    assert code == 0
    name, count = capsys.readouterr().out.strip().split()
    assert name == "courier_success_rate" and int(count) == spark.table("cli_test.courier_success_rate").count()
