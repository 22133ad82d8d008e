import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import create_documents_df
from tests.support import collect_sorted_rows
from tunemart.llm.__main__ import JOBS, main


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    create_documents_df(spark, ["one", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = ["source_mix", str(tmp_path), f"{tmp_path}/result"]
    main(argv, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv, spark)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "doc_id", "kept"
    ) == [(0, True), (1, True)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
