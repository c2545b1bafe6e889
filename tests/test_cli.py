import pytest

from tallywright.catalog import get_jobs
from tallywright.cli import main
from tests.running import rows


def test_list_and_describe_commands(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_jobs()
    )
    main(["describe", "receivables_aging"])
    assert "as_of = 2026-05-31" in capsys.readouterr().out


def test_loaded_data_appears_in_reports_and_marts_of_same_store(
    spark, business, store, tmp_path
):
    source = business(load_entry=[dict(kind="expense", type_name="Rent", amount=5)])

    def run_job(job: str, *args: str):
        main(
            [
                "run",
                job,
                source,
                "--store",
                store,
                "--output",
                str(tmp_path / job),
                *args,
            ]
        )
        return spark.read.parquet(str(tmp_path / job))

    run_job("load_expenses", "--set", "run_time=2026-04-01T00:00:00Z")
    assert rows(run_job("monthly_summary"), "expenses") == [(5,)]
    run_job("warehouse_build")
    assert rows(
        run_job("expenses_by_kind", "--from-marts", "--set", 'where={"year": [2026]}'),
        "expenses",
    ) == [(5,)]


@pytest.mark.parametrize(
    "arguments", [["--set", "colour=red"], ["--set", "colour"], ["--from-marts"]]
)
def test_rejects_unsupported_job_arguments(arguments):
    with pytest.raises(SystemExit):
        main(["run", "sales_by_product", "anywhere", *arguments])
