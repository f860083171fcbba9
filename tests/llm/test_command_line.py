"""Tests for publishing a corpus report from the CLI."""

from deedwright.llm.__main__ import main
from deedwright.llm.tables import read_table
from deedwright.sources.store import Store


def test_cli_publishes_report(spark, data_dir, tmp_path):
    main(["secret_spans", data_dir, str(tmp_path)])
    published = Store(spark, str(tmp_path)).latest("secret_spans")
    assert published.count() == read_table(spark, data_dir, "documents").count()
