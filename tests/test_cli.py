import pyarrow.parquet as pq
import pytest

from tests.batches import FIRST_BATCH, SECOND_BATCH, MALFORMED_BATCH, make_csv_text
from tripstar.catalog import JOBS
from tripstar.cli import main


def test_loads_and_queries_csv_files_end_to_end(spark, tmp_path, root, capsys):
    def run_cli(*args):
        exit_code = main([str(arg) for arg in args])
        return exit_code, capsys.readouterr().out.replace(" ", "")

    (tmp_path / "a.csv").write_text(make_csv_text(FIRST_BATCH))
    (tmp_path / "c.csv").write_text(make_csv_text(MALFORMED_BATCH))
    non_iso_line = SECOND_BATCH[1].replace("2021-03-30 12:00:00", "30/03/2021")
    (tmp_path / "b.csv").write_text(make_csv_text([SECOND_BATCH[0], non_iso_line]))

    assert run_cli("screen", tmp_path / "*.csv")[0] == 0
    assert (
        run_cli("load", root, tmp_path / "*.csv", "--time-format", "dd/MM/yyyy")[0] == 1
    )
    assert "|rejected|2|1|" in run_cli("status", root)[1]
    ask_output = run_cli("ask", root, "--datasource", "tram")[1]
    assert "|latest_datasource|Alder|kiosk|1|2021-03-30|" in ask_output
    assert "|datasource_regions|Dogwood|tram|4|" in ask_output
    dated_trip_count_sql = (
        "SELECT count(*) FROM fact_trips JOIN dim_time ON date(datetime) = full_date"
    )
    assert "|7|" in run_cli("sql", root, dated_trip_count_sql)[1]

    run_cli("compact", root)
    run_cli("undo", root, 1, 3)
    assert "|2|" in run_cli("sql", root, dated_trip_count_sql)[1]
    upload_statuses = run_cli(
        "sql", root, "SELECT upload_id, status FROM upload_log ORDER BY 1"
    )[1]
    assert "|1|withdrawn|\n|2|loaded|\n|3|rejected|" in upload_statuses
    assert "/fact_trips/" in run_cli("unused", root)[1]


def test_run_accepts_job_options_and_writes_output(spark, plain_star, tmp_path):
    job_args = ["run", "latest_datasource_top_regions", plain_star]
    assert main([*job_args, "regions=3", "--output", str(tmp_path / "answer")]) == 0
    assert pq.read_table(tmp_path / "answer")["latest_datasource"].to_pylist() == [
        "tram"
    ]


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["ask", "nowhere"], "There is no warehouse at nowhere"),
        (["screen", "nothing.csv"], "Path does not exist"),
        (["run", "stage_trips", "anywhere", "colour=red"], "has no option 'colour'"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, message):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert message in capsys.readouterr().err


def test_all_jobs_are_listed(capsys):
    main(["jobs"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())
