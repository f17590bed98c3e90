"""Folders of real files with awkward names and bytes, built by the test."""

import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from lexiweight.plans import stage_jobs
from lexiweight.session import fresh_folder


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)


def test_stages_start_from_text_folders(spark, tmp_path):
    run = tmp_path / "counts" / "run_id=7 a"
    run.mkdir(parents=True)
    # Made up: a repeated pair, a name with marks of the format, a broken line, an empty document.
    (run / "part-0").write_bytes(b"a#x#1\t2\r\na#x#1\t1\nb#x#1\t1\rbroken\na#y\t4\nb#z\t0")
    freqs, report = fresh_folder(spark, "t-freqs"), fresh_folder(spark, "t-report")
    stage_jobs.store_folder_frequencies(spark, str(tmp_path / "counts"), freqs)
    scores = stage_jobs.store_folder_report(spark, freqs, report, 4).collect()
    assert {(r.run_id, r.doc, r.term, r.tf, r.idf) for r in scores} == {("7 a", "x#1", "a", 0.75, 2.0), ("7 a", "x#1", "b", 0.25, 4.0), ("7 a", "y", "a", 1.0, 2.0)}
    assert spark.read.text(report).count() == 3
    for again in (lambda: stage_jobs.store_folder_frequencies(spark, str(tmp_path / "counts"), freqs), lambda: stage_jobs.store_folder_report(spark, freqs, report, 4)):
        with pytest.raises(AnalysisException):
            again()
    with pytest.raises(ValueError):
        stage_jobs.store_folder_report(spark, freqs, fresh_folder(spark, "t-report"), 0)
