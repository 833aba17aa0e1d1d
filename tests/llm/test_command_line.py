import pytest

from cofferlake.llm.__main__ import main
from tests.llm.corpus import read_table_records


def test_extract_command_writes_all_rows(spark, small_extracts, tmp_path):
    main(["extract", small_extracts, str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).count() == len(
        read_table_records(small_extracts, "pages")
    )


def test_help_describes_commands(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "main text" in capsys.readouterr().out
