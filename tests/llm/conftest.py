import pytest

from ringlake.llm.exchange import BUCKET_RECORDS, FAN_OUT
from ringlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from ringlake.llm.tokenizing import TokenizerFile


@pytest.fixture(scope="session")
def crowded(spark):
    """Return a session that simulates large corpora by disabling broadcast joins and forcing multi-stage shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    session.conf.set(BUCKET_RECORDS, "4000")
    session.conf.set(FAN_OUT, "4")
    return session


@pytest.fixture(scope="session")
def byte_tokenizer(spark):
    return TokenizerFile.named(spark, BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer(spark):
    return TokenizerFile.named(spark, WORD_TOKENIZER)
