"""Headed CSV files: a lossless round trip, and header-checked loading with quarantine."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from crashrisk.plans import jobs


def _scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_export_of_prepared_rows_reads_back_equal(spark, odd_dir):
    back = jobs.export_cleaned_csv_job(spark, odd_dir)
    prepared = jobs.prepare_records_job(spark, odd_dir)
    assert back.schema == prepared.schema
    assert back.exceptAll(prepared).count() == 0 and prepared.exceptAll(back).count() == 0


def _write_headed(path, header, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for line in lines:
            fh.write(line + "\n")
