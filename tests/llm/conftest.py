import os

import pytest

from recolab.llm.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, content int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (id, text) pairs, with extra columns whose names the operators also use."""

    def build(rows):
        return spark.createDataFrame([(i, t, None, "web", None if t is None else len(t), "extra", 7) for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def labels(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="session")
def real(spark, data_root):
    """A table of the smallest data set."""
    return lambda name: read_table(spark, os.path.join(data_root, "sf0.001"), name)
