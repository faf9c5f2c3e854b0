from datetime import date
from pathlib import Path

import pytest

from tallyhouse.cli import build_parser, main
from tallyhouse.registry import get_all_jobs


def test_help_lists_jobs():
    assert "monthly_sales" in build_parser().format_help()


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


def test_prints_or_saves_result(spark, small_dir, output_dir, capsys, monkeypatch):
    monkeypatch.setattr("tallyhouse.cli.build_session", lambda: spark)
    main(["latest_orders", small_dir, "--show", "1"])
    assert "salesperson_name" in capsys.readouterr().out
    main(["latest_orders", small_dir, "--n", "3", "--save", output_dir])
    assert spark.read.parquet(output_dir).count() == 3


def test_sql_command_registers_tables_and_functions(
    spark, small_dir, capsys, monkeypatch
):
    monkeypatch.setattr("tallyhouse.cli.build_session", spark.newSession)
    main(
        [
            "sql",
            small_dir,
            "SELECT count(*) FROM customer_accounts WHERE customer_id = largest_invoice_customer_id()",
        ]
    )
    assert " 1|" in capsys.readouterr().out
