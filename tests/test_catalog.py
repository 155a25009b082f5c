"""The command-line runner knows every job."""


def test_cli_runs_a_job(spark, small_root, capsys):
    from salesmart.__main__ import main

    assert main(["sales_overview", small_root, "--show", "1"]) == 0
    assert "total_orders" in capsys.readouterr().out
