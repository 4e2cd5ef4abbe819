"""Tests for the command-line interface."""

import inspect
import re
from pathlib import Path

import pytest

from addrforge import Warehouse, cli
from addrforge.plans import AS_OF
from tests.support import to_sorted_tuples, write_rows, write_tables, write_tree


def test_every_job_and_query_has_docstring_and_readme_entry():
    readme = (Path(cli.__file__).parent.parent / "README.md").read_text("utf-8")
    documented_names = set(re.findall(r"`([\w-]+)`", readme))
    for name, function in (cli.JOBS | cli.find_queries()).items():
        assert inspect.getdoc(function) and name in documented_names, name


def test_jobs_and_queries_run_end_to_end_on_shared_warehouse(spark, tmp_path, capsys):
    source = write_tables(tmp_path / "source", cities=[{"id": 1, "external_code": 7}])
    files = {
        "postal/AA/cepaberto.csv": b"1|Rua Um||Centro|7|1",
        "postal/BB/cepaberto.csv": b"2|||x|7|1",
    }
    root = write_tree(tmp_path / "in", files)
    target = str(tmp_path / "target")
    options = f"--warehouse {target} --root {root} --ufs aa,cc --delimiter | --as-of 2026-07-01"
    write_rows(
        tmp_path / "inbox" / "a.parquet",
        "postal_rows",
        [{"row_no": 1, "cep": "3", "city_code": "7"}],
    )
    for command in (
        f"load-postal --source {source} {options} --files-per-commit 1",
        f"load-streets {options}",
        f"publish-postal --warehouse {target} --to {tmp_path}/published",
        f"stream-postal --warehouse {target} --inbox {tmp_path}/inbox",
        f"show --warehouse {target} --table postal_load_report --folder {tmp_path}/report",
        f"query postal_ranges --data {target} --output {tmp_path}/ranges",
        f"query canonical_neighborhoods --data {target}",
    ):
        assert cli.main(command.split()) == 0

    published = Warehouse(spark, f"{tmp_path}/published").read("postal_codes")
    assert to_sorted_tuples(published) == [("00000001", 1, 1, "Centro", None, AS_OF)]
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/ranges")) == [
        ("00000001", "00000003", 1, 2)
    ]
    assert ("TOTAL", 1, 1, 1, 1) in to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/report")
    )
    assert "Centro" in capsys.readouterr().out


def test_job_with_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        cli.main(f"load-faces --warehouse {tmp_path}/target --root {tmp_path}".split())
        == 1
    )
    assert "there are no face files" in capsys.readouterr().err


def test_unsupported_query_option_is_rejected(capsys):
    with pytest.raises(SystemExit):
        cli.main("query postal_ranges --data somewhere --strict".split())
    assert "no use for strict" in capsys.readouterr().err
