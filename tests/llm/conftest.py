import pytest

from rollcall.llm.tally import BLOCK_BYTES_SETTING
from rollcall.session import session_settings


@pytest.fixture
def tiny_blocks(spark):
    """Lower the block size so that even a small corpus is split into many blocks and buckets."""
    with session_settings(spark, {BLOCK_BYTES_SETTING: "4000"}):
        yield
