import pytest

from questframe.llm import __main__ as command_line
from tests.helpers import collect_tuples
from tests.llm.corpora import corpus, random_text


def test_writes_result_to_directory_named_after_query(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    corpus(
        spark, [random_text(1, 50), random_text(2, 50), random_text(1, 50)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    command_line.main(
        [
            "simhash-groups",
            "--data-dir",
            str(tmp_path),
            "--output",
            f"{tmp_path}/results",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/results/simhash_groups")
    assert collect_tuples(result_df.select("doc_id", "component_id")) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_output_argument_is_required(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["quality-scores", "--data-dir", "tables"])
    assert "--output" in capsys.readouterr().err
