"""The command line runs the jobs and named queries in the current session."""

from __future__ import annotations

import json
import os

from cartwheel import cli


def test_query_command(spark, data_root, capsys):
    assert cli.main(["query", "health_status_counts", "--tables", os.path.join(data_root, "sf0.001")]) == 0
    assert "overall_status" in capsys.readouterr().out


def test_unknown_query(spark, data_root, capsys):
    assert cli.main(["query", "no_such_query", "--tables", os.path.join(data_root, "sf0.001")]) == 2


def test_ingest_keeps_quoted_line_breaks(spark, scratch, capsys):
    path = os.path.join(scratch, "multi.csv")
    with open(path, "w", encoding="utf-8") as f:
        # A made-up brand name with a line break inside quotes.
        f.write("event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
                '2024-01-05 10:00:00 UTC,view,1,2,a.b,"first\nsecond",1.50,3,s1\n')
    for flags, sent in (([], 1), (["--no-multiline"], 0)):
        assert cli.main(["ingest", "--csv", path, "--log", os.path.join(scratch, f"log{sent}"), *flags]) == 0
        assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["sent"] == sent
