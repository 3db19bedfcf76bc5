"""The intake on a stream of files in a real folder."""

from __future__ import annotations

import datetime as dt
import os

from sluice.jobs.folders import run_folder_intake, run_folder_stream


def test_stream_takes_new_files_and_a_run_takes_the_rest(spark, scratch_dir):
    landing, *outputs = (f"{scratch_dir}/{name}" for name in ("landing", "curated", "raw", "log", "ledger"))
    os.makedirs(landing)
    os.makedirs(outputs[0])

    def upload(name: str, text: str, at: int) -> None:
        with open(f"{landing}/{name}", "w", encoding="utf-8") as out:
            out.write(text)
        os.utime(f"{landing}/{name}", (at, at))

    def stream() -> None:
        run_folder_stream(spark, landing, *outputs, f"{scratch_dir}/stream").awaitTermination()

    def outcomes() -> list:
        rows = spark.read.parquet(outputs[3]).orderBy("modified_at").collect()
        return [(r.path.rsplit("/", 1)[1], r.outcome) for r in rows]

    upload("a b.csv", "Time;Vпр\n1;2\n", 1_770_000_000)
    stream()
    assert outcomes() == [("a b.csv", "converted")]
    stream()
    assert len(outcomes()) == 1

    # A new upload under the same name and an empty file are left to the batch run.
    upload("a b.csv", "Time;Vпр\n1;3\n", 1_770_000_100)
    upload("none.csv", "", 1_770_000_200)
    run_folder_intake(spark, landing, *outputs)
    assert outcomes() == [("a b.csv", "converted"), ("a b.csv", "overwritten"), ("none.csv", "empty")]
    assert [r["Vпр"] for r in spark.read.parquet(f"{outputs[0]}/a_b.parquet").collect()] == ["3"]
