from wattledger.llm.__main__ import main


def test_cli_runs_query_and_writes_parquet(spark, sample_dir, tmp_path):
    main(["token_counts", sample_dir, str(tmp_path / "counts")], spark)
    counts_df = spark.read.parquet(str(tmp_path / "counts")).where("n_tokens > 0")
    assert (
        counts_df.count()
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
