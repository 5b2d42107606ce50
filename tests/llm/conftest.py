from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """SparkSession with automatic broadcast joins disabled, as large inputs could not use them."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return session


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
