from types import SimpleNamespace

from logflow.llm import __main__ as command_line


def test_job_writes_all_result_rows(spark, sample_dir, tmp_path, monkeypatch, capsys):
    builder = SimpleNamespace(getOrCreate=lambda: spark)
    monkeypatch.setattr(command_line, "session_builder", lambda name: builder)
    command_line.main(["license_labels", sample_dir, f"{tmp_path}/labels"])
    doc_count = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert capsys.readouterr().out == f"{doc_count} rows in {tmp_path}/labels\n"
