from shopline.__main__ import main, report_names


def test_report_command_prints_a_report(spark, data_dir, capsys):
    assert "revenue_by_day" in report_names() and "models" not in report_names()
    main(["report", "best_customer_segment", f"{data_dir}/sf0.001", "--rows", "5"])
    out = capsys.readouterr().out
    assert "customer_segment" in out and "average_order_value" in out
