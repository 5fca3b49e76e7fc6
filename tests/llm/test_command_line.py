import pyarrow.parquet as pq
import pytest

from rackledger.llm.__main__ import main


def test_command_writes_query_result(spark, small_sample, tmp_path):
    main(["formatted_conversations", small_sample, str(tmp_path / "chats")])
    turns = pq.read_table(f"{small_sample}/conversations.parquet")
    assert sum(pq.read_table(tmp_path / "chats")["n_turns"].to_pylist()) == len(turns)


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {"page_texts", "source_mix", "benchmark_leaks"} <= set(
        capsys.readouterr().out.split()
    )
