from wearline.cli import JOBS, build_parser, main


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert len(JOBS) > 80 and all(name in help_text for name in JOBS)


def test_save_option_writes_result_to_parquet(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "horizon_balance",
                small_dir,
                "--horizons",
                "6",
                "48",
                "--save",
                f"{tmp_path}/balance",
            ]
        )
        == 0
    )
    assert {
        row.label_name for row in spark.read.parquet(f"{tmp_path}/balance").collect()
    } == {"fail_next_6h", "fail_next_2d"}


def test_invalid_input_exits_with_one_line_error(spark, small_dir, capsys):
    assert main(["range_guard", small_dir, "--strict"]) == 1
    assert capsys.readouterr().err.startswith(
        "range_guard: Sensors are missing or out of range"
    )
