import pytest

from tallypress.support.session import using_settings
from tests.llm.corpus import LARGE_INPUT_SETTINGS


@pytest.fixture
def as_if_large(spark):
    with using_settings(spark, LARGE_INPUT_SETTINGS):
        yield
