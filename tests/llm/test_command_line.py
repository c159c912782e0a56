import pyarrow.parquet as pq
import pytest

from viewledger.llm.__main__ import main


@pytest.mark.parametrize(
    "job, column", [("fingerprints", "fingerprint"), ("packed_sequences", "input_ids")]
)
def test_job_writes_parquet_output(spark, data_dir, tmp_path, job, column):
    main(
        [
            job,
            "--tables",
            str(data_dir / "sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    output_column = pq.read_table(tmp_path / "result")[column]
    assert len(output_column) > 50 and output_column.null_count == 0
